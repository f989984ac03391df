"""The per-account totals store: ``bank+account<TAB>total`` text lines.

One folder per direction (``in`` and ``out``) under the store root.  A
write replaces the folder; reads take every file of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIRECTIONS = ("in", "out")


def direction_path(root: str, direction: str) -> str:
    return f"{root.rstrip('/')}/{direction}"


def write_totals(lines: DataFrame, root: str, direction: str) -> None:
    """Replace one direction's folder with ``account_key<TAB>total`` lines."""
    (
        lines.select(F.concat_ws("\t", "account_key", "total").alias("value"))
        .write.mode("overwrite")
        .text(direction_path(root, direction))
    )


def read_totals(spark: SparkSession, root: str, direction: str) -> DataFrame:
    """Read every file of one direction's folder as ``account_key, total`` text.

    The total is what follows the last tab; the key may hold anything else.
    """
    text = spark.read.text(direction_path(root, direction))
    return text.select(
        F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1).alias("account_key"),
        F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2).alias("total"),
        F.lit(direction).alias("direction"),
    )
