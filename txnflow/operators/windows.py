"""Hourly pair counts and fact rows.

Windows are one hour, half-open and aligned to UTC hours: 01:00 belongs to
``[01:00, 02:00)``.  A row without a time is in no window.  Pairs are
directed and self-transfers count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parse import blank_to_null
from txnflow.functions.time import hour_window

PAIR_KEYS = ("From_Bank", "From_Account", "To_Bank", "To_Account")


def window_bounds(df: DataFrame, window_col: str = "w") -> DataFrame:
    """Split a window struct into ``window_start`` and ``window_end`` columns, first."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end"), *rest
    )


def hourly_pair_counts(transfers: DataFrame) -> DataFrame:
    """Transfers per UTC hour and ordered account pair; null keys form groups."""
    grouped = (
        transfers.where(F.col("Timestamp").isNotNull())
        .groupBy(hour_window("Timestamp").alias("w"), *PAIR_KEYS)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return window_bounds(grouped)


def fact_rows(counts: DataFrame) -> DataFrame:
    """Hourly pair counts in fact-table form.

    Lower-case names in fact order; after grouping an empty account becomes
    null (a space is kept), so an empty-account group and a null-account
    group both come out with a null account, as two rows.
    """
    return counts.select(
        F.col("window_start"),
        F.col("window_end"),
        F.col("From_Bank").alias("from_bank"),
        blank_to_null("From_Account").alias("from_account"),
        F.col("To_Bank").alias("to_bank"),
        blank_to_null("To_Account").alias("to_account"),
        F.col("count"),
    )


def closed_before(window_end: Column | str, latest_event: datetime | Column, delay_hours: int = 1) -> Column:
    """Whether a window is closed under a watermark ``delay_hours`` behind the latest event."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    latest = F.lit(latest_event) if isinstance(latest_event, datetime) else latest_event
    return end <= latest - F.expr(f"INTERVAL {int(delay_hours)} HOURS")


def hourly_bank_pair_counts(transfers: DataFrame) -> DataFrame:
    """Transfers and money per UTC hour and ordered bank pair (null banks form groups)."""
    grouped = (
        transfers.where(F.col("Timestamp").isNotNull())
        .groupBy(hour_window("Timestamp").alias("w"), "From_Bank", "To_Bank")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("Amount_Paid").alias("total_paid"),
            F.sum("Amount_Received").alias("total_received"),
        )
    )
    return window_bounds(grouped)
