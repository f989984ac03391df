"""Ordering: event-time sort of feed files, positions, and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.tables import cut_lineage


def preview(df: DataFrame, keys: list[str], n: int = 20) -> None:
    """Print ``n`` rows ordered by key (a top-k, not a full sort)."""
    df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).show(n, truncate=False)


def sort_by_event_time(lines: DataFrame, time_col: str = "Timestamp", partitions: int | None = None) -> DataFrame:
    """Globally sort text lines by their time text (binary order, nulls last).

    A range shuffle: Spark samples the keys, gives each task one key range
    and sorts it with spilling, so no task holds the whole file.  The
    other columns break ties so equal times still spread over ranges.
    """
    order = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in lines.columns if c != time_col]
    if partitions is None:
        return lines.orderBy(*order)
    return lines.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def with_positions(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a sorted DataFrame 1..n in its order.

    ``monotonically_increasing_id`` encodes (partition, row in partition);
    the per-partition row counts (one small row per partition) give each
    partition its offset.  The sorted rows are checkpointed first so both
    steps see the same partitioning.
    """
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # one row per partition of the sorted data: bounded by the partition count
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    pos = F.coalesce(F.col("_off"), F.lit(0)) + local + 1
    return joined.select(*sorted_df.columns, pos.cast("long").alias(name))
