"""Bursts of payments: gap-based sessions per paying account.

A session continues while the next transfer comes less than ``gap`` after
the previous one (an equal gap starts a new session).  To keep a hot account
from landing in one task, sessions are built in two levels: first within
(account, UTC day) over transfers pre-aggregated per exact time, then the
per-day sessions of each account are merged across midnight with the same
rule.  The second level sees one row per day-session, far fewer than
transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date


def _merge_runs(df: DataFrame, keys: list[str], start: str, last: str, gap_seconds: int) -> DataFrame:
    """Assign a run id to intervals ordered by ``start`` within ``keys``: a new
    run starts when an interval begins ``gap`` or more after the latest end so far."""
    w = Window.partitionBy(*keys).orderBy(start, last)
    prev_last = F.max(last).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_last.isNull(), 1).when(
        F.unix_micros(F.col(start)) - F.unix_micros(prev_last) >= F.lit(gap_seconds * 1_000_000), 1
    ).otherwise(0)
    flagged = df.withColumn("_new", new)
    return flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def payment_bursts(transfers: DataFrame, gap_minutes: int = 15, min_transfers: int = 5) -> DataFrame:
    """Sessions of one payer's transfers with gaps under ``gap_minutes``, of at
    least ``min_transfers`` transfers: start, end (last + gap), count, money."""
    gap = gap_minutes * 60
    rows = transfers.where(
        F.col("Timestamp").isNotNull() & F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull()
    )
    acct = ["From_Bank", "From_Account"]
    per_time = rows.groupBy(*acct, "Timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount_Paid").alias("s"), F.count("Amount_Paid").alias("sn")
    )
    per_time = per_time.withColumn("_day", utc_date("Timestamp"))
    runs = _merge_runs(per_time.withColumn("_t", F.col("Timestamp")), acct + ["_day"], "Timestamp", "_t", gap)
    day_sessions = runs.groupBy(*acct, "_day", "_run").agg(
        F.min("Timestamp").alias("first"),
        F.max("Timestamp").alias("last"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.sum("sn").alias("sn"),
    )
    merged = _merge_runs(day_sessions, acct, "first", "last", gap)
    sessions = merged.groupBy(*acct, "_run").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last"),
        F.sum("n").alias("transfers"),
        F.when(F.sum("sn") > 0, F.sum("s")).cast("decimal(25,2)").alias("total_paid"),
    )
    return sessions.where(F.col("transfers") >= min_transfers).select(
        *acct,
        "session_start",
        (F.col("last") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")).alias("session_end"),
        F.col("transfers").cast("long"),
        "total_paid",
    )
