"""What the payer and payee of each transfer did in the hours before it.

Nothing is looked up as of a time. Each transfer adds to the counts of its two accounts when
it happens and takes away again when it leaves the window, so the counts at any time
are running sums of such changes. A counterparty is taken away when its next transfer
replaces this one, so that it counts once. A hot account is one row for each different time, and is
summed hour by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.patterns import transfer_edges
from txnflow.schema import TYPED_FIELDS
from txnflow.tables import stored

HOUR = 3_600_000_000
COUNTS = ("sent", "payees", "received", "payers")


def _account(side: str) -> Column:
    return F.struct(F.col(f"{side}_Bank").alias("bank"), F.col(f"{side}_Account").alias("account"))


def running_sums(changes: DataFrame, columns: tuple[str, ...] = COUNTS) -> DataFrame:
    """Sums of each account's changes at earlier times, for rows (account, at, changes...).

    There is one row per account and time. Each hour's rows are summed on their own and start from the
    total of the hours before.
    """
    hourly = changes.withColumn("hour", F.expr(f"at div {HOUR}"))
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hourly.groupBy("account", "hour").agg(*[F.sum(c).alias(c) for c in columns])
    starts = totals.select("account", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("account", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.col(f"_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(c) for c in columns]
    return hourly.join(starts, ["account", "hour"]).select("account", "at", *sums)


def transfer_history(transfers: DataFrame, hours: int = 24) -> DataFrame:
    """Each transfer with counts over the ``hours`` before it, the first moment included, its own not.

    ``payer_sent`` and ``payer_payees``: transfers that its payer paid and their
    different payees; ``payer_received``: those its payer received; ``payee_received``
    and ``payee_payers``: those its payee received and their different payers;
    ``pair_sent``: those from its payer to its payee. Rows without a time or an account are left out.
    """
    span = hours * HOUR
    rows = transfer_edges(transfers, need_time=True).select(
        *TYPED_FIELDS, _account("From").alias("payer"), _account("To").alias("payee"), F.unix_micros("Timestamp").alias("at")
    )
    pair = Window.partitionBy("payer", "payee").orderBy("at")
    end = F.col("at") + span
    pairs = stored(
        rows.groupBy("payer", "payee", "at")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "pair_sent": F.coalesce(F.sum("n").over(pair.rangeBetween(-span, -1)), F.lit(0)),
                "replaced": F.least(F.lead("at").over(pair), end),
            }
        )
    )

    def change(side: str, at: Column, **counts: Column) -> Column:
        return F.struct(F.col(side).alias("account"), at.alias("at"), *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

    def changes(side: str, transfers_: str, others: str) -> list[Column]:
        return [
            change(side, F.col("at"), **{transfers_: F.col("n"), others: F.lit(1)}),
            change(side, F.col("replaced"), **{others: F.lit(-1)}),
            change(side, end, **{transfers_: -F.col("n")}),
        ]

    each = pairs.select(F.inline(F.array(*changes("payer", "sent", "payees"), *changes("payee", "received", "payers"))))
    known = stored(running_sums(each.groupBy("account", "at").agg(*[F.sum(c).alias(c) for c in COUNTS])))
    payer = known.select(
        F.col("account").alias("payer"), "at", F.col("sent").alias("payer_sent"), F.col("payees").alias("payer_payees"), F.col("received").alias("payer_received")
    )
    payee = known.select(F.col("account").alias("payee"), "at", F.col("received").alias("payee_received"), F.col("payers").alias("payee_payers"))
    counted = pairs.drop("n", "replaced").join(payer, ["payer", "at"]).join(payee, ["payee", "at"])
    return rows.join(counted, ["payer", "payee", "at"]).select(
        *TYPED_FIELDS, "payer_sent", "payer_payees", "payer_received", "payee_received", "payee_payers", "pair_sent"
    )


#: The same counts over the view transfer_archive, with one look back for each transfer.
TRANSFER_HISTORY_SQL = """
WITH v AS (
    SELECT * FROM transfer_archive
    WHERE "Timestamp" IS NOT NULL AND From_Bank IS NOT NULL AND To_Bank IS NOT NULL
      AND From_Account <> '' AND To_Account <> ''
), moments AS (
    SELECT DISTINCT "Timestamp" AS ts, From_Bank AS fb, From_Account AS fa, To_Bank AS tb, To_Account AS ta FROM v
), payer AS (
    SELECT m.ts, m.fb, m.fa, COUNT(*) AS sent, COUNT(DISTINCT (v.To_Bank, v.To_Account)) AS payees
    FROM (SELECT DISTINCT ts, fb, fa FROM moments) m JOIN v ON v.From_Bank = m.fb AND v.From_Account = m.fa
     AND v."Timestamp" < m.ts AND v."Timestamp" >= m.ts - INTERVAL 24 HOUR
    GROUP BY ALL
), payee AS (
    SELECT m.ts, m.b, m.a, COUNT(*) AS received, COUNT(DISTINCT (v.From_Bank, v.From_Account)) AS payers
    FROM (SELECT ts, fb AS b, fa AS a FROM moments UNION SELECT ts, tb, ta FROM moments) m
    JOIN v ON v.To_Bank = m.b AND v.To_Account = m.a
     AND v."Timestamp" < m.ts AND v."Timestamp" >= m.ts - INTERVAL 24 HOUR
    GROUP BY ALL
), pair AS (
    SELECT m.*, COUNT(*) AS sent
    FROM moments m JOIN v ON v.From_Bank = m.fb AND v.From_Account = m.fa AND v.To_Bank = m.tb AND v.To_Account = m.ta
     AND v."Timestamp" < m.ts AND v."Timestamp" >= m.ts - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT v.*, COALESCE(p.sent, 0) AS payer_sent, COALESCE(p.payees, 0) AS payer_payees, COALESCE(r.received, 0) AS payer_received,
       COALESCE(q.received, 0) AS payee_received, COALESCE(q.payers, 0) AS payee_payers, COALESCE(x.sent, 0) AS pair_sent
FROM v
LEFT JOIN payer p ON p.ts = v."Timestamp" AND p.fb = v.From_Bank AND p.fa = v.From_Account
LEFT JOIN payee r ON r.ts = v."Timestamp" AND r.b = v.From_Bank AND r.a = v.From_Account
LEFT JOIN payee q ON q.ts = v."Timestamp" AND q.b = v.To_Bank AND q.a = v.To_Account
LEFT JOIN pair x ON x.ts = v."Timestamp" AND x.fb = v.From_Bank AND x.fa = v.From_Account AND x.tb = v.To_Bank AND x.ta = v.To_Account
"""
