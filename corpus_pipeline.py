"""Prepare a corpus for training: each stage works on what the one before kept.

``STAGES`` lists the stages in order. Each takes (spark, docs, root) and
returns a DataFrame; ``root`` is the dataset root with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.llm import decontamination, jaccard, line_rules, mixing, sharding
from txnflow.llm.jobs import SHARDS
from txnflow.tables import read_table, work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that their host repeats."""
    return line_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source's documents to its target."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to training shards."""
    return sharding.assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``, each written before the next."""
    docs = read_table(spark, root, "documents")
    folder = work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
