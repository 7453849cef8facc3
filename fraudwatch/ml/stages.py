"""Pipeline stages that turn transactions into the 32 model features.

``TransactionEncoder`` fits the lookups (per-value fraud rates of merchant,
city, state, job and zip, and the gender vocabulary) and the category levels on
labelled rows; its model attaches them with left joins, so an unseen or null
value gives a null feature instead of an error, and one row's features never
depend on the other rows of its batch. The lookups are a DataFrame that the
model checkpoints when fitted and saves as Parquet, never a driver-side map.

``MissingValueFiller`` replaces null and NaN features with values fitted on the
training rows: the mean of each plain feature, and the training fraud rate for
the rate features.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudwatch.functions.dates import calendar_parts, holder_age, parse_birth_date, parse_transaction_time
from fraudwatch.operators import encoding
from fraudwatch.schema import DEFAULT_AS_OF, FEATURE_COLUMNS, LABEL, RATE_COLUMNS, RATE_KEYS
from fraudwatch.session import shared_dir


def parsed_inputs(df: DataFrame) -> DataFrame:
    """Parse dob and transaction time when they still arrive as text."""
    out = df
    if isinstance(df.schema["dob"].dataType, T.StringType):
        out = out.withColumn("_dob_date", parse_birth_date("dob"))
    else:
        out = out.withColumn("_dob_date", F.col("dob"))
    if isinstance(df.schema["trans_date_trans_time"].dataType, T.StringType):
        out = out.withColumn("_trans_time", parse_transaction_time("trans_date_trans_time"))
    else:
        out = out.withColumn("_trans_time", F.col("trans_date_trans_time"))
    return out


class _EncoderParams(Params):
    asOf = Param(Params._dummy(), "asOf", "date ages are measured at (yyyy-MM-dd)", TypeConverters.toString)
    categoryLevels = Param(Params._dummy(), "categoryLevels", "fitted category levels, sorted",
                           TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(asOf=DEFAULT_AS_OF, categoryLevels=[])


class TransactionEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the lookups and category levels that map a transaction to the 32 features."""

    @keyword_only
    def __init__(self, *, asOf: str = DEFAULT_AS_OF):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TransactionEncoderModel":
        rows = dataset.select(*RATE_KEYS, "gender", "category", LABEL)
        shared_dir(dataset.sparkSession)
        table = encoding.encoder_table(rows).checkpoint(eager=True)
        levels = encoding.category_levels(rows)
        model = TransactionEncoderModel(encoders=table, asOf=self.getOrDefault("asOf"), categoryLevels=levels)
        return model


class TransactionEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the 32 feature columns (rates and gender codes by lookup; others by expression)."""

    @keyword_only
    def __init__(self, *, encoders: DataFrame | None = None, asOf: str = DEFAULT_AS_OF,
                 categoryLevels: list[str] | None = None):
        super().__init__()
        kwargs = dict(self._input_kwargs)
        self.encoders = kwargs.pop("encoders", None)
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        as_of = self.getOrDefault("asOf")
        rows = parsed_inputs(dataset)
        rows = encoding.attach_rates(rows, encoding.rates_from_encoders(self.encoders))
        rows = encoding.attach_gender_code(rows, encoding.gender_from_encoders(self.encoders))
        derived = {
            "age": holder_age("_dob_date", as_of),
            **calendar_parts("_trans_time"),
            **encoding.one_hot_fixed(),
        }
        return rows.withColumns(derived).drop("_dob_date", "_trans_time")

    def write(self):
        return _EncoderModelWriter(self)

    @classmethod
    def read(cls):
        return _EncoderModelReader(cls)


class _EncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoders.write.mode("overwrite").parquet(f"{path}/encoders")


class _EncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> TransactionEncoderModel:
        model = super().load(path)
        model.encoders = self.sparkSession.read.parquet(f"{path}/encoders")
        return model


class _FillerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns to fill", TypeConverters.toListString)
    fillValues = Param(Params._dummy(), "fillValues", "fitted value per column", TypeConverters.toListFloat)
    rateFromLabel = Param(Params._dummy(), "rateFromLabel",
                          "fill rate features with the training fraud rate instead of their own mean",
                          TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=list(FEATURE_COLUMNS), fillValues=[], rateFromLabel=True)


class MissingValueFiller(Estimator, _FillerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fill values: training means, and the training fraud rate for rate features."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, rateFromLabel: bool | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "MissingValueFillerModel":
        cols = self.getOrDefault("inputCols")
        from_label = self.getOrDefault("rateFromLabel")
        aggs = [F.avg(F.col(LABEL).cast("double")).alias("_label_mean")]
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs.append(F.avg(F.when(~F.isnan(x), x)).alias(f"_m{i}"))
        # One row of one number per feature: bounded, fitted state.
        row = dataset.agg(*aggs).collect()[0]
        label_mean = row["_label_mean"] if row["_label_mean"] is not None else 0.0
        values = []
        for i, c in enumerate(cols):
            mean = row[f"_m{i}"]
            own = mean if mean is not None else 0.0
            values.append(float(label_mean if (from_label and c in RATE_COLUMNS) else own))
        return MissingValueFillerModel(inputCols=cols, fillValues=values)


class MissingValueFillerModel(Model, _FillerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null and NaN feature values with the fitted fill values, as doubles."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, fillValues: list[float] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault("inputCols")
        values = self.getOrDefault("fillValues")
        filled = {}
        for c, v in zip(cols, values):
            x = F.col(c).cast("double")
            filled[c] = F.when(x.isNull() | F.isnan(x), F.lit(float(v))).otherwise(x)
        return dataset.withColumns(filled)


class ProbabilityColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``fraud_probability`` (class-1 probability) and ``fraud_prediction`` (probability >= 0.5)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        p = vector_to_array("probability")[1]
        return dataset.withColumn("fraud_probability", p).withColumn(
            "fraud_prediction", (F.col("fraud_probability") >= 0.5).cast("int")
        )
