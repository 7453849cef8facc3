"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns the documents that go
on; the last returns the packed pieces with their token ids. Models are fitted on
the labelled documents of the tables folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudwatch.llm import jobs, langid, mixing, neardup, packing, toxicity
from fraudwatch.session import run_dir
from fraudwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier does not flag."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, sf_dir), name="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_SCORE).drop("_toxicity")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a language that the profiles know."""
    profiles, cutoffs = jobs.known_languages(spark, sf_dir)
    found = langid.identify_languages(docs, profiles, name="_guess")
    return found.where(langid.is_known("_guess", cutoffs)).drop("_guess")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return neardup.keep_one_of_each(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.repeat_documents(docs, jobs.word_count("text"), jobs.MIX_WEIGHTS, budget=1.5, repeats=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; each is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
