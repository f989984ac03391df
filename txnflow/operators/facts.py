"""Reports over the loaded fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.schema import FACT_KEYS


def daily_pair_counts(facts: DataFrame) -> DataFrame:
    """Daily transfers per ordered account pair from sound fact rows."""
    sound = facts.where((F.col("soundness") == 1) & F.col("count").isNotNull())
    return sound.groupBy(utc_date("window_start").alias("day"), *FACT_KEYS).agg(F.sum("count").alias("transfers"))


def fact_quality_summary(facts: DataFrame) -> DataFrame:
    """Per UTC day: fact rows, sound and flagged rows, batches, transfers."""
    return facts.groupBy(utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("soundness") == 1).alias("sound_rows"),
        F.count_if(F.col("soundness") == 0).alias("flagged_rows"),
        F.countDistinct("batch_id").alias("batches"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("transfers"),
    )
