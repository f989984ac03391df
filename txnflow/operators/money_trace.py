"""How much of the money that accounts receive stems from laundering, followed day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.fx import with_eur
from txnflow.operators.patterns import is_self, transfer_edges
from txnflow.tables import stored, work_dir


def _daily_links(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Euro value of each day's transfers from payer to payee, and of those labelled as laundering (``marked``)."""
    rows = transfer_edges(transfers, need_time=True).where(~is_self())
    valued = with_eur(rows, rates, "Amount_Received", "Receiving_Currency").where(F.col("eur") > 0)
    account = lambda side: F.struct(F.col(f"{side}_Bank").alias("bank"), F.col(f"{side}_Account").alias("account"))
    marked = F.coalesce(F.sum(F.when(F.col("Is_Laundering"), F.col("eur"))), F.lit(0))
    return valued.groupBy(utc_date("Timestamp").alias("day"), account("From").alias("payer"), account("To").alias("payee")).agg(
        F.sum("eur").cast("double").alias("value"), marked.cast("double").alias("marked")
    )


def _received_before(links: DataFrame) -> DataFrame:
    """What each payer had received before each day on which it pays."""
    entry = lambda account, value: F.struct(F.col(account).alias("payer"), "day", value.alias("received"))
    daily = links.select(F.inline(F.array(entry("payee", F.col("value")), entry("payer", F.lit(0.0))))).groupBy("payer", "day").agg(F.sum("received").alias("received"))
    earlier = Window.partitionBy("payer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("payer", "day", F.sum("received").over(earlier).alias("before"))


def trace_laundered_money(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Accounts with the euro value they received and the part of it that stems from laundering.

    A transfer labelled as laundering is tainted as a whole. Any other carries on the share that was
    tainted of all that its payer received on earlier days. ``first_tainted`` is the first day on which
    the account received a tainted part.

    Only the tainted sums depend on the day before. All else is computed for all days at once, so
    that a day's step reads its own links and one row for each account reached so far.
    """
    spark = transfers.sparkSession
    links = stored(_daily_links(transfers, rates))
    path = work_dir(spark, "money-trace")
    links.join(_received_before(links), ["payer", "day"]).write.partitionBy("day").parquet(path)
    days = [r["day"] for r in links.select("day").distinct().orderBy("day").collect()]  # as many as the calendar has
    tainted = spark.createDataFrame([], "account struct<bank: int, account: string>, tainted double, first_tainted date")
    for day in days:
        share = F.least(F.coalesce(F.try_divide("tainted", "before"), F.lit(0.0)), F.lit(1.0))
        today = spark.read.parquet(path).where(F.col("day") == F.lit(day))
        paid = today.join(tainted.select(F.col("account").alias("payer"), "tainted"), "payer", "left")
        part = F.col("marked") + (F.col("value") - F.col("marked")) * share
        new = paid.select(F.col("payee").alias("account"), part.alias("tainted"), F.lit(day).alias("first_tainted")).where(part > 0)
        sums = tainted.union(new).groupBy("account").agg(F.sum("tainted").alias("tainted"), F.min("first_tainted").alias("first_tainted"))
        tainted = stored(sums)
    received = links.groupBy(F.col("payee").alias("account")).agg(F.sum("value").alias("received_eur"))
    part = F.least(F.coalesce("tainted", F.lit(0.0)), F.col("received_eur"))
    return received.join(tainted, "account", "left").select(
        "account.*", "received_eur", part.alias("tainted_eur"), (part / F.col("received_eur")).alias("tainted_share"), "first_tainted"
    )
