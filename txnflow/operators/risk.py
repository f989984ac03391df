"""How close each account is to labelled laundering, spread through the network of transfers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.patterns import is_self, transfer_edges
from txnflow.tables import stored


def spread_risk(transfers: DataFrame, rounds: int = 10, own_share: float = 0.15) -> DataFrame:
    """Accounts with their ``transfers``, ``own_risk`` and ``risk`` after ``rounds`` rounds.

    An account's own risk is the share of labelled transfers on either side of it that are
    laundering. In each round its risk becomes ``own_share`` of that and otherwise
    the mean risk of the other accounts of its transfers, one for each transfer.

    Transfers between two accounts are first summed into one link, which weighs its
    share of the account's transfers. The links are dealt by their source once and stay
    there; a round moves one risk per account to them, and the sums back.
    """
    rows = transfer_edges(transfers).where(~is_self())
    side = lambda name: F.struct(F.col(f"{name}_Bank").alias("bank"), F.col(f"{name}_Account").alias("account"))
    counts = (F.count("*").alias("n"), F.count("Is_Laundering").alias("labelled"), F.count_if(F.col("Is_Laundering")).alias("bad"))
    pairs = stored(rows.groupBy(side("From").alias("a"), side("To").alias("b")).agg(*counts))
    both = pairs.select(F.inline(F.array(F.struct("a", "b", "n", "labelled", "bad"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n", "labelled", "bad"))))
    sums = both.groupBy("a").agg(F.sum("n").alias("transfers"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    own = F.when(F.col("labelled") > 0, F.col("bad") / F.col("labelled")).otherwise(0.0)
    accounts = stored(sums.select(F.monotonically_increasing_id().alias("id"), F.col("a").alias("account"), "transfers", own.alias("own_risk")))
    to = accounts.select(F.col("id").alias("to"), F.col("account").alias("a"), "transfers")
    source = accounts.select(F.col("id").alias("source"), F.col("account").alias("b"))
    weight = (F.sum("n") / F.first("transfers")).alias("weight")
    parts = int(transfers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(both.join(to, "a").join(source, "b").groupBy("to", "source").agg(weight)).repartition(parts, "source").persist(StorageLevel.DISK_ONLY)
    risk = accounts.select("id", F.col("own_risk").alias("risk"))
    for _ in range(rounds):
        given = links.join(risk, links["source"] == risk["id"]).groupBy("to").agg(F.sum(F.col("weight") * F.col("risk")).alias("given"))
        new = own_share * F.col("own_risk") + (1 - own_share) * F.col("given")
        risk = stored(accounts.join(given, accounts["id"] == given["to"]).select("id", F.least(new, F.lit(1.0)).alias("risk")))
    links.unpersist()
    return accounts.join(risk, "id").select("account.*", "transfers", "own_risk", "risk")


#: The first round's risk over the view transfer_archive.
ONE_ROUND_RISK_SQL = """
WITH v AS (
    SELECT (From_Bank, From_Account) AS a, (To_Bank, To_Account) AS b, Is_Laundering AS bad FROM transfer_archive
    WHERE From_Bank IS NOT NULL AND To_Bank IS NOT NULL AND From_Account <> '' AND To_Account <> ''
), s AS (
    SELECT a, b, bad FROM v WHERE a <> b UNION ALL SELECT b, a, bad FROM v WHERE a <> b
), own AS (
    SELECT a, COUNT(*) AS transfers, COALESCE(AVG(bad::INT), 0) AS own_risk FROM s GROUP BY a
)
SELECT own.a[1] AS bank, own.a[2] AS account, ANY_VALUE(own.transfers) AS transfers, ANY_VALUE(own.own_risk) AS own_risk,
       0.15 * ANY_VALUE(own.own_risk) + 0.85 * AVG(other.own_risk) AS risk
FROM s JOIN own ON own.a = s.a JOIN own other ON other.a = s.b GROUP BY own.a
"""
