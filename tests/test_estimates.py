"""Sketch estimates stay within their error bounds; heavy hitters are exact."""

from pyspark.sql import functions as F

from txnflow.operators import sketches
from txnflow.operators.totals import both_sides
from txnflow.schema import TYPED_SCHEMA
from txnflow.tables import read_table


def test_distinct_receivers_within_5pct(spark, sf001):
    arch = read_table(spark, sf001, "transfer_archive", TYPED_SCHEMA)
    rows = arch.where(F.col("From_Bank").isNotNull() & F.col("To_Bank").isNotNull() & F.col("To_Account").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("From_Bank").agg(F.countDistinct("To_Bank", "To_Account")).collect()}
    est = {r[0]: r[1] for r in sketches.approx_distinct_receivers(arch).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_active_within_5pct(spark, sf001):
    arch = read_table(spark, sf001, "transfer_archive", TYPED_SCHEMA)
    sides = both_sides(arch.where(F.col("Timestamp").isNotNull()), extra=(F.to_date("Timestamp").alias("day"),))
    sides = sides.where(F.col("bank").isNotNull() & F.col("account").isNotNull())
    exact = {r[0]: r[1] for r in sides.groupBy("day").agg(F.countDistinct("bank", "account")).collect()}
    est = {r[0]: r[1] for r in sketches.approx_daily_active_accounts(arch).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, sf001):
    arch = read_table(spark, sf001, "transfer_archive", TYPED_SCHEMA)
    got = {r["Payment_Format"]: r for r in sketches.amount_quantiles_by_format(arch).collect()}
    vals = {}
    for r in arch.where(F.col("Amount_Paid").isNotNull()).select("Payment_Format", "Amount_Paid").collect():
        vals.setdefault(r[0], []).append(float(r[1]))
    for fmt, xs in vals.items():
        xs.sort()
        n = len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fmt][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            exact = xs[max(0, -(-int(q * n * 1000) // 1000) - 1)]
            ok_rank = any((q - 0.01) * n <= r <= (q + 0.01) * n for r in ranks)
            assert ok_rank or abs(v - exact) <= 0.05 * abs(exact), (fmt, q, v)


def test_frequent_pairs(spark, sf001):
    arch = read_table(spark, sf001, "transfer_archive", TYPED_SCHEMA)
    keys = ["From_Bank", "From_Account", "To_Bank", "To_Account"]
    rows = arch.dropna(subset=keys)
    n = rows.count()
    exact = {tuple(r[:4]): r[4] for r in rows.groupBy(*keys).count().collect()}
    got = {tuple(r[:4]): r[4] for r in sketches.frequent_account_pairs(arch).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.0005 * n
