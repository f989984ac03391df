"""The transfers as a directed multigraph for training graph networks: numbered accounts, and edges with ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.ordering import with_positions
from txnflow.operators.patterns import transfer_edges
from txnflow.schema import TYPED_FIELDS
from txnflow.tables import stored


def _ports(pairs: DataFrame, owner: str, other: str, name: str) -> DataFrame:
    """Number each ``owner``'s partners from 1 by the time of their first transfer.

    All pairs are sorted together, and an owner's numbers count from its first pair. The partners of a
    hub are therefore spread over tasks.
    """
    ranked = with_positions(pairs.select("payer", "payee", "first").orderBy(owner, "first", other))
    start = ranked.groupBy(owner).agg(F.min("position").alias("start"))
    return ranked.join(start, owner).select("payer", "payee", (F.col("position") - F.col("start") + 1).alias(name))


def _splits(rows: DataFrame, train: int, validation: int) -> DataFrame:
    """The part of each UTC day: the first ``train`` percent of transfers, the next ``validation`` percent, the rest."""
    daily = rows.groupBy(utc_date("Timestamp").alias("day")).agg(F.count("*").alias("n"))
    # one row for each day of the calendar
    so_far = F.sum("n").over(Window.orderBy("day")) * 100
    total = F.sum("n").over(Window.partitionBy())
    split = F.when(so_far <= total * train, "train").when(so_far <= total * (train + validation), "validation").otherwise("test")
    return daily.select("day", split.alias("split"))


def write_network(transfers: DataFrame, path: str, train: int = 60, validation: int = 20) -> None:
    """Write the tables ``nodes`` (node, bank, account) and ``edges`` below ``path``.

    Each transfer with a time and two accounts is an edge: its own columns, ``from_node`` and ``to_node``,
    ``out_port`` (which of the payer's payees this is, by first payment), ``in_port`` (which of the payee's
    payers) and ``split``. Later transfers change no port. Node numbers run from 0 and are new in each run.
    """
    spark = transfers.sparkSession
    account = lambda side: F.struct(F.col(f"{side}_Bank").alias("bank"), F.col(f"{side}_Account").alias("account"))
    rows = transfer_edges(transfers, need_time=True).select(*TYPED_FIELDS, account("From").alias("payer"), account("To").alias("payee"))
    pairs = stored(rows.groupBy("payer", "payee").agg(F.min("Timestamp").alias("first")))
    accounts = pairs.select(F.explode(F.array("payer", "payee")).alias("account")).distinct()
    with_positions(accounts).select((F.col("position") - 1).alias("node"), "account.*").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes").select("node", F.struct("bank", "account").alias("account"))
    numbered = _ports(pairs, "payer", "payee", "out_port").join(_ports(pairs, "payee", "payer", "in_port"), ["payer", "payee"])
    for side, name in (("payer", "from_node"), ("payee", "to_node")):
        numbered = numbered.join(nodes.select(F.col("account").alias(side), F.col("node").alias(name)), side)
    edges = rows.withColumn("day", utc_date("Timestamp")).join(F.broadcast(_splits(rows, train, validation)), "day").join(stored(numbered), ["payer", "payee"])
    edges.select(*TYPED_FIELDS, "from_node", "to_node", "out_port", "in_port", "split").write.parquet(f"{path}/edges")


#: The edges without their node numbers, over the view transfer_archive.
NETWORK_EDGES_SQL = """
WITH v AS (
    SELECT *, CAST(timezone('UTC', "Timestamp") AS DATE) AS day FROM transfer_archive
    WHERE "Timestamp" IS NOT NULL AND From_Bank IS NOT NULL AND To_Bank IS NOT NULL AND From_Account <> '' AND To_Account <> ''
), pairs AS (
    SELECT From_Bank AS fb, From_Account AS fa, To_Bank AS tb, To_Account AS ta, MIN("Timestamp") AS first FROM v GROUP BY ALL
), ports AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fb, fa ORDER BY first, tb, ta) AS out_port,
           ROW_NUMBER() OVER (PARTITION BY tb, ta ORDER BY first, fb, fa) AS in_port FROM pairs
), days AS (
    SELECT day, SUM(COUNT(*)) OVER (ORDER BY day) AS so_far, SUM(COUNT(*)) OVER () AS total FROM v GROUP BY day
)
SELECT v.* EXCLUDE (day), out_port, in_port,
       CASE WHEN 10 * so_far <= 6 * total THEN 'train' WHEN 10 * so_far <= 8 * total THEN 'validation' ELSE 'test' END AS split
FROM v JOIN ports ON fb = From_Bank AND fa = From_Account AND tb = To_Bank AND ta = To_Account JOIN days USING (day)
"""
