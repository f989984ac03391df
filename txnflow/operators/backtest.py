"""What each detection rule finds among labelled transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.chains import layering_chains
from txnflow.operators.exposure import structured_payments
from txnflow.operators.patterns import fan_in_accounts, fan_out_accounts, transfer_edges
from txnflow.operators.quantiles import outlier_transfers
from txnflow.operators.sessions import payment_bursts
from txnflow.schema import TYPED_FIELDS

PAYER = ["From_Bank", "From_Account"]
PAYEE = ["To_Bank", "To_Account"]


def _burst_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers in a burst of payments. Bursts are looked up by payer and hour, of which each has few."""
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600)
    bursts = payment_bursts(transfers).select(
        *PAYER, "session_start", "session_end", F.explode(F.sequence(hour("session_start"), hour("session_end"))).alias("hour")
    )
    within = (F.col("Timestamp") >= F.col("session_start")) & (F.col("Timestamp") < F.col("session_end"))
    return transfers.withColumn("hour", hour("Timestamp")).join(bursts, [*PAYER, "hour"]).where(within)


def flagged_transfers(transfers: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """The transfers that each rule flags."""
    edges = transfer_edges(transfers, need_time=True).withColumn("day", utc_date("Timestamp"))
    return {
        "fan_out": edges.join(fan_out_accounts(transfers), ["day", *PAYER], "left_semi"),
        "fan_in": edges.join(fan_in_accounts(transfers), ["day", *PAYEE], "left_semi"),
        "outlier": outlier_transfers(transfers),
        "burst": _burst_transfers(transfers),
        "layering": layering_chains(transfers),
        "structuring": structured_payments(transfers, rates),
    }


def compare_rules(transfers: DataFrame, flagged: dict[str, DataFrame]) -> DataFrame:
    """One row per rule, and one for ``any`` of them: how many transfers it flags, how often it is right, and what only it finds.

    A rule flags all of several equal transfers or none, so equal ones are counted
    together, and a rule's rows meet the table's in one aggregation.
    """
    entry = lambda rows, rule: rows.select(*TYPED_FIELDS, F.lit(rule).alias("rule"))
    rows = entry(transfers, None)
    for rule, found in flagged.items():
        rows = rows.union(entry(found, rule))
    hits = [F.coalesce(F.max(F.col("rule") == rule), F.lit(False)).cast("int").alias(f"by_{rule}") for rule in flagged]
    groups = rows.groupBy(*TYPED_FIELDS).agg(F.count_if(F.col("rule").isNull()).alias("n"), *hits)
    by = {rule: F.col(f"by_{rule}") for rule in flagged}
    number = sum(by.values(), F.lit(0))
    bad = F.coalesce("Is_Laundering", F.lit(False))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            count(hit > 0).alias("flagged"),
            count((hit > 0) & F.col("Is_Laundering").isNotNull()).alias("labelled"),
            count((hit > 0) & bad).alias("laundering"),
            count((hit > 0) & bad & (number == 1)).alias("found_alone"),
        )
        for rule, hit in (by | {"any": number}).items()
    ]
    total = groups.agg(count(bad).alias("all_bad"), F.array(*sums).alias("rules"))
    return total.select("all_bad", F.inline("rules")).select(
        "rule",
        "flagged",
        "labelled",
        "laundering",
        F.try_divide("laundering", "labelled").alias("precision"),
        F.try_divide("laundering", "all_bad").alias("recall"),
        "found_alone",
    )
