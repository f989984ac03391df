"""Money that accounts pass on soon and nearly whole, and the chains that such transfers form."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.patterns import is_self, transfer_edges
from txnflow.schema import TYPED_FIELDS
from txnflow.tables import stored, work_dir

HOUR = 3_600_000_000


def _step(amount: Column, least: int) -> Column:
    """Steps of an amount on a scale where ``least`` percent is one step down."""
    return F.log(amount.cast("double")) / -log(least / 100)


def passing_bands(at: Column, received: Column, hours: int, least: int) -> Column:
    """The bands of time and amount that hold every payment which passes ``received`` on.

    An array of (period, size) to explode. With :func:`payment_band` it turns the
    range conditions into equal keys, so that a busy account's transfers meet only the few near in time and amount.
    """
    period, top = F.floor(at / (hours * HOUR)), _step(received, least)
    # a margin for rounding; the exact amounts are compared afterwards
    sizes = F.sequence(F.floor(top - 1 - 1e-6), F.floor(top + 1e-6))
    both = lambda size: F.array(F.struct(period.alias("period"), size.alias("size")), F.struct((period + 1).alias("period"), size.alias("size")))
    return F.flatten(F.transform(sizes, both))


def payment_band(at: Column, paid: Column, hours: int, least: int) -> Column:
    """The band of time and amount that a payment is in."""
    return F.struct(F.floor(at / (hours * HOUR)).alias("period"), F.floor(_step(paid, least)).alias("size"))


def passes_on(received_at: Column, received: Column, paid_at: Column, paid: Column, hours: int, least: int) -> Column:
    """Whether a payment is later by at most ``hours`` and ``least`` to 100 percent of what was received."""
    soon = (paid_at > received_at) & (paid_at <= received_at + hours * HOUR)
    return soon & (paid <= received) & (paid * 100 >= received * least)


def _write_depths(links: DataFrame, source: str, target: str) -> DataFrame:
    """The most links in a row that end in each ``target``: (id, depth).

    Round k keeps the links whose source ends k - 1 others. They are fewer each time, and
    the rounds end after the longest chain.
    """
    folder, depth = work_dir(links.sparkSession, "chains"), 1
    while not links.isEmpty():
        ends = f"{folder}/depth={depth}"
        links.select(F.col(target).alias("id")).distinct().write.parquet(ends)
        reached = links.sparkSession.read.schema("id long").parquet(ends)
        links = stored(links.join(reached, links[source] == reached["id"], "left_semi"))
        depth += 1
    if depth == 1:
        return links.select(F.col(target).alias("id"), F.lit(0).alias("depth"))
    return links.sparkSession.read.schema("id long, depth int").parquet(folder).groupBy("id").agg(F.max("depth").alias("depth"))


def layering_chains(transfers: DataFrame, hours: int = 24, least: int = 90, length: int = 3) -> DataFrame:
    """Transfers on chains of at least ``length`` transfers, each passing on the one before.

    A transfer passes another on if the payee of the first pays within ``hours``, in the
    currency received, ``least`` to 100 percent of the amount. ``upstream`` and
    ``downstream`` are the most transfers before and after it on any chain. Identical rows
    are separate transfers; they are followed as one and returned as many times as they occur.
    """
    rows = transfer_edges(transfers, need_time=True).where(~is_self())
    nodes = stored(rows.groupBy(*TYPED_FIELDS).agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()))
    at = F.unix_micros("Timestamp")
    received = nodes.where("Amount_Received > 0 and Receiving_Currency is not null").select(
        F.col("id").alias("first"),
        F.col("To_Bank").alias("bank"),
        F.col("To_Account").alias("account"),
        F.col("Receiving_Currency").alias("currency"),
        at.alias("received_at"),
        F.col("Amount_Received").alias("received"),
        F.explode(passing_bands(at, F.col("Amount_Received"), hours, least)).alias("band"),
    )
    paid = nodes.where("Amount_Paid > 0 and Payment_Currency is not null").select(
        F.col("id").alias("second"),
        F.col("From_Bank").alias("bank"),
        F.col("From_Account").alias("account"),
        F.col("Payment_Currency").alias("currency"),
        at.alias("paid_at"),
        F.col("Amount_Paid").alias("paid"),
        payment_band(at, F.col("Amount_Paid"), hours, least).alias("band"),
    )
    meet = received.join(paid, ["bank", "account", "currency", "band"])
    near = passes_on(F.col("received_at"), F.col("received"), F.col("paid_at"), F.col("paid"), hours, least)
    links = stored(meet.where(near).select("first", "second"))
    before = _write_depths(links, "first", "second").withColumnRenamed("depth", "upstream")
    after = _write_depths(links, "second", "first").withColumnRenamed("depth", "downstream")
    depths = {c: F.coalesce(c, F.lit(0)) for c in ("upstream", "downstream")}
    found = nodes.join(before, "id", "left").join(after, "id", "left").withColumns(depths)
    kept = found.where(F.col("upstream") + F.col("downstream") + 1 >= length)
    return kept.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(*TYPED_FIELDS, "upstream", "downstream")


#: The same over the view transfer_archive, with one step along the chains at a time.
LAYERING_CHAINS_SQL = """
WITH RECURSIVE v AS MATERIALIZED (
    SELECT *, ROW_NUMBER() OVER () AS id FROM transfer_archive
    WHERE "Timestamp" IS NOT NULL AND From_Bank IS NOT NULL AND To_Bank IS NOT NULL AND From_Account <> '' AND To_Account <> ''
      AND NOT (From_Bank = To_Bank AND From_Account = To_Account)
), link AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM v a JOIN v b
      ON b.From_Bank = a.To_Bank AND b.From_Account = a.To_Account AND b.Payment_Currency = a.Receiving_Currency
     AND b."Timestamp" > a."Timestamp" AND b."Timestamp" <= a."Timestamp" + INTERVAL 24 HOUR
     AND a.Amount_Received > 0 AND b.Amount_Paid <= a.Amount_Received AND b.Amount_Paid * 100 >= a.Amount_Received * 90
), up(id, k) AS (
    SELECT b, 1 FROM link UNION SELECT l.b, u.k + 1 FROM up u JOIN link l ON l.a = u.id
), down(id, k) AS (
    SELECT a, 1 FROM link UNION SELECT l.a, d.k + 1 FROM down d JOIN link l ON l.b = d.id
)
SELECT v.* EXCLUDE (id), COALESCE(u.k, 0) AS upstream, COALESCE(d.k, 0) AS downstream FROM v
LEFT JOIN (SELECT id, MAX(k) AS k FROM up GROUP BY id) u ON u.id = v.id
LEFT JOIN (SELECT id, MAX(k) AS k FROM down GROUP BY id) d ON d.id = v.id
WHERE COALESCE(u.k, 0) + COALESCE(d.k, 0) >= 2
"""
