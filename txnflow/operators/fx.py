"""Euro conversion with daily rates.

The rate of a currency on a day is the row with the latest ``rate_date``
not after that day and, for that date, the latest ``published_at``
(corrections replace earlier rows).  Currency names match exactly.

The rate table does not grow with the transfers, but the join still checks
it: below ``broadcast_rows`` rows it is broadcast to every task, beyond
that both sides are shuffled on (currency, day).  Transfers are never
joined to more than one rate row: the rates are first expanded into one row
per currency and calendar day up to their last date, and days after it are
looked up as the last date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.joins import BROADCAST_ROWS, broadcast_if_small



def latest_rates(rates: DataFrame) -> DataFrame:
    """One row per (currency, rate_date): the latest published correction."""
    w = Window.partitionBy("currency", "rate_date").orderBy(F.col("published_at").desc())
    return rates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def daily_rates(rates: DataFrame) -> DataFrame:
    """Rates as of every calendar day from a currency's first to last rate date.

    Columns: ``currency, day, rate_date, eur_per_unit, last_day`` (the rate's
    own date, and the currency's last rate date for lookups beyond it).
    """
    latest = latest_rates(rates).select("currency", "rate_date", "eur_per_unit")
    w = Window.partitionBy("currency").orderBy("rate_date")
    spans = latest.select(
        "currency",
        "rate_date",
        "eur_per_unit",
        F.lead("rate_date").over(w).alias("next_date"),
        F.max("rate_date").over(Window.partitionBy("currency")).alias("last_day"),
    )
    until = F.coalesce(F.date_sub("next_date", 1), F.col("rate_date"))
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", until)).alias("day"),
        "rate_date",
        "eur_per_unit",
        "last_day",
    )


def _rate_lookup(daily: DataFrame, broadcast_rows: int) -> DataFrame:
    return broadcast_if_small(daily, broadcast_rows)


def with_eur(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    ts: str = "Timestamp",
    out: str = "eur",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``out``: ``amount`` times the as-of rate of ``currency`` on the UTC day of ``ts``.

    The product is exact (``decimal(34,10)``); it is null when the amount,
    time, currency or rate is missing.  One left join; row count unchanged.
    """
    daily = daily_rates(rates)
    last = daily.select(F.col("currency").alias("_c"), F.col("last_day").alias("_last")).distinct()
    lookup_last = _rate_lookup(last, broadcast_rows)
    d = utc_date(ts)
    keyed = df.join(lookup_last, df[currency] == F.col("_c"), "left").withColumn(
        "_day", F.when(d.isNotNull(), F.least(d, F.col("_last")))
    ).drop("_c", "_last")
    rates_by_day = daily.select(F.col("currency").alias("_c"), F.col("day").alias("_d"), F.col("eur_per_unit").alias("_rate"))
    lookup = _rate_lookup(rates_by_day, broadcast_rows)
    joined = keyed.join(lookup, (keyed[currency] == F.col("_c")) & (keyed["_day"] == F.col("_d")), "left")
    return joined.withColumn(out, F.col(amount) * F.col("_rate")).drop("_c", "_d", "_rate", "_day")


def _round2(c):
    return F.round(c, 2).cast("decimal(38,2)")


def account_totals_eur(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Received per account in euro; unconverted rows are counted, not summed."""
    rows = transfers.where(F.col("Amount_Received").isNotNull())
    conv = with_eur(rows, rates, "Amount_Received", "Receiving_Currency")
    return conv.groupBy("To_Bank", "To_Account").agg(
        _round2(F.coalesce(F.sum("eur"), F.lit(0))).alias("total_received_eur"),
        F.count_if(F.col("eur").isNull()).alias("unconverted"),
    )


def bank_totals_eur(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Paid and received per bank in euro, with the count of unconverted amounts.

    Every bank has a row, also one whose transfers have no amounts.
    """
    pair = F.array(
        F.struct(
            F.lit("out").alias("side"),
            F.col("From_Bank").alias("bank"),
            F.col("Amount_Paid").alias("amount"),
            F.col("Payment_Currency").alias("currency"),
        ),
        F.struct(
            F.lit("in").alias("side"),
            F.col("To_Bank").alias("bank"),
            F.col("Amount_Received").alias("amount"),
            F.col("Receiving_Currency").alias("currency"),
        ),
    )
    sides = transfers.select("Timestamp", F.inline(pair)).where(F.col("bank").isNotNull())
    conv = with_eur(sides, rates, "amount", "currency")
    is_out = F.col("side") == "out"
    return conv.groupBy("bank").agg(
        _round2(F.coalesce(F.sum(F.when(is_out, F.col("eur"))), F.lit(0))).alias("paid_eur"),
        _round2(F.coalesce(F.sum(F.when(~is_out, F.col("eur"))), F.lit(0))).alias("received_eur"),
        F.count_if(F.col("eur").isNull() & F.col("amount").isNotNull()).alias("unconverted"),
    )


def currency_rate_staleness(transfers: DataFrame, rates: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per currency and UTC day with transfers: the rate date a conversion uses
    and how many days back it reaches (null when no rate applies).

    Both sides of every transfer with a time, a currency and an amount count.
    Transfers are first reduced to one row per (currency, day), so the rate
    lookup joins a table of currencies times days, not transfers.
    """
    pair = F.array(
        F.struct(F.col("Payment_Currency").alias("currency"), F.col("Amount_Paid").alias("amount")),
        F.struct(F.col("Receiving_Currency").alias("currency"), F.col("Amount_Received").alias("amount")),
    )
    sides = transfers.where(F.col("Timestamp").isNotNull()).select(utc_date("Timestamp").alias("day"), F.inline(pair))
    per_day = (
        sides.where(F.col("currency").isNotNull() & F.col("amount").isNotNull())
        .groupBy("currency", "day")
        .agg(F.count(F.lit(1)).alias("amounts"))
    )
    daily = daily_rates(rates)
    last = _rate_lookup(daily.select(F.col("currency").alias("_c"), F.col("last_day").alias("_last")).distinct(), broadcast_rows)
    keyed = per_day.join(last, per_day["currency"] == F.col("_c"), "left").withColumn(
        "_d", F.least(F.col("day"), F.col("_last"))
    ).drop("_c", "_last")
    lookup = _rate_lookup(daily.select(F.col("currency").alias("_c"), F.col("day").alias("_k"), "rate_date"), broadcast_rows)
    joined = keyed.join(lookup, (keyed["currency"] == F.col("_c")) & (keyed["_d"] == F.col("_k")), "left")
    return joined.select(
        "currency", "day", "amounts", "rate_date", F.datediff("day", "rate_date").alias("days_back")
    )
