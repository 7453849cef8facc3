"""fraudwatch: card-fraud detection jobs on Spark.

Subpackages:

- ``sources``: Parquet table readers; CSV readers and writers.
- ``functions``: column functions (strict parsing, age, calendar parts, plausibility rules).
- ``operators``: DataFrame operators (cleaning, reports, encoders, sampling, metrics, oversampling).
- ``ml``: pipeline stages, classifier presets and the store of training runs.
- ``plans``: jobs of a session and the folder holding the tables.
- ``streaming``: jobs over a folder where scoring files arrive.

Run a job from the command line with ``python -m fraudwatch <job> <tables> <output>``.
"""
