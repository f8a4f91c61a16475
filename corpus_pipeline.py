"""Prepares a text corpus for training: filter, deduplicate, decontaminate, mask and mix.

Every stage takes the documents that the one before it kept and the folder of
the other tables, and returns documents.  :func:`run` writes each stage's result
to the shared folder and reads it again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.llm import decontamination, mixing, personal_data, simhash, toxicity
from rateflow.llm.jobs import TOXIC_FROM, table
from rateflow.session import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels calls toxic."""
    return toxicity.score(docs, toxicity.train(docs, table(spark, base, "labels")), keep_below=TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_matches(docs, table(spark, base, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by its kind, such as [EMAIL]."""
    return personal_data.mask(docs, personal_data.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each document as often as its source's weight asks; column copy numbers the repeats."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The prepared corpus, from the documents table below ``base``."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base), spark, name)
    return docs
