"""The identity of documents within a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import stored


def row_key(docs: DataFrame) -> Column:
    """A bigint for each document; only rows equal in id and text share it."""
    return F.xxhash64(docs["doc_id"], F.lit(0), docs["text"])


def without_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in the column ``key`` of ``keys``."""
    gone = broadcast_if_small(stored(keys.select(F.col("key").alias("_key")).distinct()))
    return docs.join(gone, row_key(docs) == gone["_key"], "left_anti")
