"""Exact order statistics per group that survive a hot group.

``kth_smallest`` finds, per group, the value of rank ``k`` without putting a
group in one task: values are first counted per (group, value), then range
partitioned on (group, value), so a group holding a third of all rows is
spread over many tasks.  Each task's per-group counts (one small row per
task and group) give the rank at which its slice starts; the row whose
running count crosses ``k`` is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import cut_lineage


def _join_on(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str]) -> DataFrame:
    """Inner join where null keys match null keys; the right key columns are dropped."""
    cond = [left[a].eqNullSafe(right[b]) for a, b in zip(lkeys, rkeys)]
    return left.join(right, cond).drop(*rkeys)


def kth_smallest(values: DataFrame, keys: list[str], value: str, k: DataFrame, k_col: str = "k", out: str = "kth") -> DataFrame:
    """Per group of ``keys``: the ``k``-th smallest non-null ``value`` (1-based).

    ``k`` holds one row per wanted group with column ``k_col``; groups absent
    from it are skipped.  Returns ``keys`` and ``out``.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    wanted = k.select(*[F.col(c).alias(f"_k_{c}") for c in keys], F.col(k_col).alias("_k"))
    counted = _join_on(counted, wanted, keys, [f"_k_{c}" for c in keys])
    ranged = counted.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys], F.col(value).asc())
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    slices = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    before = slices.select(
        F.col("_pid").alias("_bpid"),
        *[F.col(c).alias(f"_b_{c}") for c in keys],
        F.coalesce(
            F.sum("_pc").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    j = _join_on(ranged, before, ["_pid", *keys], ["_bpid", *[f"_b_{c}" for c in keys]])
    run = F.sum("_c").over(Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = j.withColumn("_cum", F.col("_before") + run)
    hit = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    return hit.select(*keys, F.col(value).alias(out))


def outlier_transfers(transfers: DataFrame, min_rows: int = 5, factor: int = 10) -> DataFrame:
    """Transfers paying more than ``factor`` times their payer's median amount.

    The median of ``n`` amounts is the ``ceil(n/2)``-th smallest; only payers
    with at least ``min_rows`` amounts are judged.
    """
    acct = ["From_Bank", "From_Account"]
    rows = transfers.where(F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull() & F.col("Amount_Paid").isNotNull())
    n = rows.groupBy(*acct).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    k = n.select(*acct, F.ceil(F.col("n") / 2).cast("long").alias("k"))
    med = kth_smallest(rows.select(*acct, "Amount_Paid"), acct, "Amount_Paid", k, out="account_median")
    # one row per judged account: materialised, then broadcast when its size
    # allows, so a hot account's transfers are never gathered in one task
    med = cut_lineage(med)
    joined = rows.join(broadcast_if_small(med), acct)
    return joined.where(F.col("Amount_Paid") > F.col("account_median") * factor).select(*transfers.columns, "account_median")
