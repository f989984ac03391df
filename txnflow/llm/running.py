"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the order that a group is cut into; each is one sort of its own.
RANGES = 1024


def running_total(rows: DataFrame, group: str, order: str, value: str, into: str) -> DataFrame:
    """Add to each row the sum of ``value`` over its group's earlier rows.

    ``group`` and ``order`` are bigint columns without nulls, ``order`` a
    hash, so that its leading bits cut every group into ``RANGES`` like parts.
    The parts' sums come from one aggregation and give each part its start;
    a window then never sees more than one part. Rows equal in ``order`` follow
    each other in any order.
    """
    part = F.shiftright(order, 54)
    sums = rows.groupBy(F.col(group).alias("_g"), part.alias("_p")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_g", "_p", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_g", "_p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumns({"_g": F.col(group), "_p": part})
        .join(starts, ["_g", "_p"])
        .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_g", "_p", "_start")
    )
