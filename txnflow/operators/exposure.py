"""Euro values by bank, account and payer: currency exposure, risk profiles and payments kept below a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date, utc_hour_of_day
from txnflow.operators.fx import with_eur
from txnflow.schema import TYPED_FIELDS
from txnflow.tables import stored

HOUR = 3_600_000_000


def _sides(transfers: DataFrame) -> DataFrame:
    """The payer's and payee's side of each transfer, with the amount in that side's currency."""
    side = lambda name, account, amount, currency: F.struct(
        F.lit(name).alias("side"),
        F.col(f"{account}_Bank").alias("bank"),
        F.col(f"{account}_Account").alias("account"),
        F.col(amount).alias("amount"),
        F.col(currency).alias("currency"),
    )
    both = F.array(side("out", "From", "Amount_Paid", "Payment_Currency"), side("in", "To", "Amount_Received", "Receiving_Currency"))
    return transfers.select("Timestamp", "Is_Laundering", F.inline(both))


def daily_currency_exposure(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Money each bank pays and receives per UTC day and currency, exactly and in euro.

    Amounts are summed before they are converted, so only one row per day, bank and currency
    meets the rates. Euro values are null without a rate of that day or before.
    """
    sides = _sides(transfers.where(F.col("Timestamp").isNotNull())).where(F.col("bank").isNotNull())
    total = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), F.lit(0)).cast("decimal(25,2)")
    sums = sides.groupBy(utc_date("Timestamp").alias("day"), "bank", "currency").agg(total("out").alias("paid"), total("in").alias("received"))
    timed = sums.withColumns({"noon": F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 + 43200), "one": F.lit(1).cast("decimal(1,0)")})
    rated = with_eur(timed, rates, "one", "currency", ts="noon", out="rate").withColumn("rate", F.col("rate").cast("decimal(18,8)"))

    def eur(name: str) -> Column:
        # up to 17 digits before the point the product is exact, so it is rounded only once
        exact = F.col(name).try_cast("decimal(19,2)") * F.col("rate")
        return F.round(F.coalesce(exact, F.col(name) * F.col("rate")), 2).cast("decimal(38,2)").alias(f"{name}_eur")

    return rated.select("day", "bank", "currency", "paid", "received", eur("paid"), eur("received"))


def account_risk_profile(transfers: DataFrame, rates: DataFrame, night_hours: int = 6, large: int = 10_000) -> DataFrame:
    """Transfers of each account as payer (``_out``) and payee (``_in``), and what share of them is suspicious.

    ``laundering_share`` is taken over labelled transfers, ``night_share`` (UTC hours before
    ``night_hours``) over those with a time, and ``large_share`` (at least ``large`` euro) over those with a euro
    value. A share of no transfers is null. Sides without a bank or account are left out.
    """
    sides = _sides(transfers).where("bank is not null and account is not null and account != ''")
    valued = with_eur(sides, rates, "amount", "currency")
    columns = []
    for side in ("out", "in"):
        here = F.col("side") == side
        share = lambda bad, known: F.try_divide(F.count_if(here & bad), F.count_if(here & known.isNotNull()))
        columns += [
            F.count_if(here).alias(f"transfers_{side}"),
            share(F.col("Is_Laundering"), F.col("Is_Laundering")).alias(f"laundering_share_{side}"),
            share(utc_hour_of_day("Timestamp") < night_hours, F.col("Timestamp")).alias(f"night_share_{side}"),
            share(F.col("eur") >= large, F.col("eur")).alias(f"large_share_{side}"),
        ]
    return valued.groupBy("bank", "account").agg(*columns)


def structured_payments(transfers: DataFrame, rates: DataFrame, low: int = 8_000, limit: int = 10_000, hours: int = 24) -> DataFrame:
    """Payments from ``low`` to just below ``limit`` euro whose payer makes another one within ``hours``.

    Adds ``value_eur``, rounded to cents. A payer's times are compared, one row for each
    different time, and the payments are looked up by payer and time again.
    """
    payer = transfers.where("Timestamp is not null and From_Bank is not null and From_Account is not null and From_Account != ''")
    valued = with_eur(payer, rates, "Amount_Paid", "Payment_Currency").where((F.col("eur") >= low) & (F.col("eur") < limit))
    near = stored(valued.select(*TYPED_FIELDS, F.round("eur", 2).cast("decimal(38,2)").alias("value_eur")))
    keys = ["From_Bank", "From_Account", "Timestamp"]
    order = Window.partitionBy("From_Bank", "From_Account").orderBy("Timestamp")
    at = F.unix_micros("Timestamp")
    close = lambda other: F.coalesce(F.abs(F.unix_micros(other) - at) <= hours * HOUR, F.lit(False))
    times = near.groupBy(*keys).agg(F.count("*").alias("n")).withColumns({"last": F.lag("Timestamp").over(order), "next": F.lead("Timestamp").over(order)})
    again = times.where((F.col("n") > 1) | close("last") | close("next")).select(*keys)
    return near.join(again, keys, "left_semi").select(*TYPED_FIELDS, "value_eur")
