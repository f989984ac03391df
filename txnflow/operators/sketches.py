"""Estimates from mergeable sketches, plus exact heavy hitters.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it
keeps an exact list of hashed keys while a group is small and switches to
HLL registers when it grows, so small groups are counted exactly and large
ones within about 1% (``lgConfigK`` 14).  Sketches are built per task and
merged (``hll_union_agg`` merges stored ones), so every row counts and no
group is held whole.  Quantiles use ``percentile_approx``'s mergeable
summary.  Keys are hashed once with 64-bit xxHash, whose collisions are
negligible at any realistic number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.totals import both_sides

# Log2 of the number of HLL registers of the distinct-count sketches.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(*cols: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct value combinations of ``cols``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), lg_k)).cast("double")


def approx_distinct_receivers(transfers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    rows = transfers.where(F.col("From_Bank").isNotNull() & F.col("To_Bank").isNotNull() & F.col("To_Account").isNotNull())
    return rows.groupBy("From_Bank").agg(distinct_estimate("To_Bank", "To_Account", lg_k=lg_k).alias("receivers_estimate"))


def approx_daily_active_accounts(transfers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    timed = transfers.where(F.col("Timestamp").isNotNull())
    sides = both_sides(timed, extra=(utc_date("Timestamp").alias("day"),)).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull()
    )
    return sides.groupBy("day").agg(distinct_estimate("bank", "account", lg_k=lg_k).alias("active_estimate"))


def amount_quantiles_by_format(transfers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = transfers.where(F.col("Amount_Paid").isNotNull())
    q = F.percentile_approx(F.col("Amount_Paid").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("Payment_Format").agg(q.alias("q"))
    return agg.select("Payment_Format", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def frequent_account_pairs(transfers: DataFrame, share: float = 0.001) -> DataFrame:
    """Ordered account pairs carrying at least ``share`` of all transfers.

    Counts are exact: one scan, a partial count per task and pair, one
    shuffle of the partial counts.  The total is their sum and reuses that
    shuffle.
    """
    keys = ["From_Bank", "From_Account", "To_Bank", "To_Account"]
    rows = transfers.where(F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull() & F.col("To_Bank").isNotNull() & F.col("To_Account").isNotNull())
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("transfers"))
    total = counts.agg(F.sum("transfers").alias("n"))
    return counts.join(F.broadcast(total), F.col("transfers") >= F.lit(share) * F.col("n")).drop("n")
