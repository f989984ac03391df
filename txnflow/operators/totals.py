"""Money totals and counts over typed transfers.

Amounts are summed as decimals, exactly: a ``decimal(15,2)`` column sums to
``decimal(25,2)``.  Currencies are ignored unless a function says otherwise
(amounts in different currencies are added as they are).  Every aggregate is
a hash aggregate with a map-side partial step, so a hot account or bank is
pre-summed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.keys import account_key, split_account_key
from txnflow.functions.time import hour_window, utc_date, utc_hour_of_day
from txnflow.schema import TYPED_FIELDS

IN_SIDE = ("To_Bank", "To_Account", "Amount_Received")
OUT_SIDE = ("From_Bank", "From_Account", "Amount_Paid")


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(25,2)")


def keyed_sum(df: DataFrame, keys: list[str] | tuple[str, ...], value: str, alias: str) -> DataFrame:
    """Sum ``value`` per key; null keys form groups, nulls are skipped, an
    all-null group sums to null.  The one reducer behind the totals."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def account_total_in(transfers: DataFrame) -> DataFrame:
    return keyed_sum(transfers, ["To_Bank", "To_Account"], "Amount_Received", "Total_Received")


def account_total_out(transfers: DataFrame) -> DataFrame:
    return keyed_sum(transfers, ["From_Bank", "From_Account"], "Amount_Paid", "Total_Paid")


def bank_total_in(transfers: DataFrame) -> DataFrame:
    """Received per bank, aggregated once straight from transfers."""
    return keyed_sum(transfers, ["To_Bank"], "Amount_Received", "Total_Received")


def bank_total_out(transfers: DataFrame) -> DataFrame:
    return keyed_sum(transfers, ["From_Bank"], "Amount_Paid", "Total_Paid")


def bank_rollup(stored: DataFrame, bank_alias: str, total_alias: str) -> DataFrame:
    """Roll stored ``bank+account, total`` text lines up to banks.

    The bank is the integer before the first ``+``; totals are parsed as
    doubles (exponents included) and every line counts, repeated keys too.
    """
    bank, _ = split_account_key("account_key")
    return (
        stored.select(bank.alias(bank_alias), F.col("total").try_cast("double").alias("t"))
        .groupBy(bank_alias)
        .agg(F.sum("t").alias(total_alias))
    )


def stored_account_totals(transfers: DataFrame, direction: str) -> DataFrame:
    """Per-account totals as store lines: ``account_key``, ``total`` text.

    Only rows with bank, account and amount all present count.  The total is
    the exact decimal sum as plain text with two places.
    """
    bank, account, amount = IN_SIDE if direction == "in" else OUT_SIDE
    rows = transfers.where(F.col(bank).isNotNull() & F.col(account).isNotNull() & F.col(amount).isNotNull())
    sums = rows.groupBy(bank, account).agg(F.sum(amount).alias("s"))
    return sums.select(
        account_key(bank, account).alias("account_key"),
        F.col("s").cast("string").alias("total"),
        F.lit(direction).alias("direction"),
    )


def stored_totals_both_directions(transfers: DataFrame) -> DataFrame:
    """Store lines for both directions from one scan and one aggregation.

    Columns ``account_key``, ``total``, ``direction`` (``in`` or ``out``), as
    :func:`stored_account_totals` gives them per direction.
    """
    sides = both_sides(transfers).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull() & F.col("amount").isNotNull()
    )
    sums = sides.groupBy("side", "bank", "account").agg(F.sum("amount").alias("s"))
    return sums.select(
        account_key("bank", "account").alias("account_key"),
        F.col("s").cast("string").alias("total"),
        F.col("side").alias("direction"),
    )


def both_sides(transfers: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per side of each transfer: ``side`` (in/out), ``bank``, ``account``, ``amount``.

    Both sides come from one scan: each transfer row is turned into two
    rows by ``inline`` over a two-element array, so columns shared by the
    sides (such as the time in ``extra``) are read once.
    """
    pair = F.array(
        F.struct(
            F.lit("out").alias("side"),
            F.col("From_Bank").alias("bank"),
            F.col("From_Account").alias("account"),
            F.col("Amount_Paid").alias("amount"),
        ),
        F.struct(
            F.lit("in").alias("side"),
            F.col("To_Bank").alias("bank"),
            F.col("To_Account").alias("account"),
            F.col("Amount_Received").alias("amount"),
        ),
    )
    return transfers.select(*extra, F.inline(pair))


def account_net_position(transfers: DataFrame) -> DataFrame:
    """Received minus paid per (bank, account); sides with a null key are left out."""
    sides = both_sides(transfers).where(F.col("bank").isNotNull() & F.col("account").isNotNull())
    is_in = F.col("side") == "in"
    agg = sides.groupBy("bank", "account").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), _zero()).alias("total_received"),
        F.coalesce(F.sum(F.when(~is_in, F.col("amount"))), _zero()).alias("total_paid"),
    )
    return agg.withColumn("net", F.col("total_received") - F.col("total_paid"))


def bank_pair_flows(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("From_Bank", "To_Bank").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("Amount_Paid").alias("total_paid"),
        F.sum("Amount_Received").alias("total_received"),
    )


def currency_pair_volume(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("Payment_Currency", "Receiving_Currency").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("Amount_Paid").alias("total_paid"),
        F.sum("Amount_Received").alias("total_received"),
    )


def daily_bank_totals(transfers: DataFrame) -> DataFrame:
    """Per UTC day and bank: transfers and money out and in."""
    timed = transfers.where(F.col("Timestamp").isNotNull())
    sides = both_sides(timed, extra=(utc_date("Timestamp").alias("day"),)).where(F.col("bank").isNotNull())
    is_out = F.col("side") == "out"
    return sides.groupBy("day", "bank").agg(
        F.count(F.when(is_out, 1)).alias("transfers_out"),
        F.coalesce(F.sum(F.when(is_out, F.col("amount"))), _zero()).alias("paid_out"),
        F.count(F.when(~is_out, 1)).alias("transfers_in"),
        F.coalesce(F.sum(F.when(~is_out, F.col("amount"))), _zero()).alias("received_in"),
    )


def hourly_transfer_volume(transfers: DataFrame) -> DataFrame:
    """Per UTC hour: transfers, money paid, and distinct paying accounts.

    The distinct count is exact: Spark rewrites it into a second aggregation
    level keyed by (hour, payer), so no set is held per hour.
    """
    timed = transfers.where(F.col("Timestamp").isNotNull())
    payer = F.when(F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull(), F.struct("From_Bank", "From_Account"))
    return (
        timed.groupBy(hour_window("Timestamp").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("Amount_Paid").alias("total_paid"),
            F.countDistinct(payer).alias("payers"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transfers", "total_paid", "payers")
    )


def payment_format_mix(transfers: DataFrame) -> DataFrame:
    """Share of each payment format among a bank's outgoing transfers.

    The per-bank denominator comes from a window over the small per-(bank,
    format) aggregate, not over transfers.
    """
    counts = transfers.where(F.col("From_Bank").isNotNull()).groupBy("From_Bank", "Payment_Format").agg(
        F.count(F.lit(1)).alias("transfers")
    )
    per_bank = Window.partitionBy("From_Bank")
    return counts.withColumn("share", F.col("transfers") / F.sum("transfers").over(per_bank))


def self_transfers(transfers: DataFrame) -> DataFrame:
    same = (
        F.col("From_Bank").isNotNull()
        & F.col("From_Account").isNotNull()
        & (F.col("From_Bank") == F.col("To_Bank"))
        & (F.col("From_Account") == F.col("To_Account"))
    )
    return (
        transfers.where(same)
        .groupBy(F.col("From_Bank").alias("bank"), F.col("From_Account").alias("account"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("Amount_Paid").alias("total_paid"))
    )


def repeated_transfer_groups(transfers: DataFrame) -> DataFrame:
    """Groups of rows equal in all eleven columns (nulls equal), with their size."""
    return (
        transfers.groupBy(*TYPED_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def top_accounts_by_outflow(transfers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` payers with the largest total paid.

    Ranking uses a global top-k (``TakeOrderedAndProject``): each task keeps
    only its best ``n`` before the merge.
    """
    payers = transfers.where(F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull())
    totals = payers.groupBy(F.col("From_Bank").alias("bank"), F.col("From_Account").alias("account")).agg(
        F.sum("Amount_Paid").alias("total_paid"), F.count(F.lit(1)).alias("transfers")
    )
    order = [F.col("total_paid").desc(), F.col("bank").asc(), F.col("account").asc()]
    top = totals.where(F.col("total_paid").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bank", "account", "total_paid", "transfers")


def new_accounts_by_day(transfers: DataFrame) -> DataFrame:
    """Accounts counted on the UTC day of their first transfer as payer or payee."""
    timed = transfers.where(F.col("Timestamp").isNotNull())
    sides = both_sides(timed, extra=("Timestamp",)).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull() & (F.col("account") != "")
    )
    first = sides.groupBy("bank", "account").agg(F.min("Timestamp").alias("first_seen"))
    return first.groupBy(utc_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_accounts"))


def shared_account_strings(transfers: DataFrame) -> DataFrame:
    """Account strings seen at two or more banks, with the sorted bank ids."""
    sides = both_sides(transfers).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull() & (F.col("account") != "")
    )
    pairs = sides.select("account", "bank").distinct()
    grouped = pairs.groupBy("account").agg(
        F.count(F.lit(1)).alias("banks"), F.array_sort(F.collect_list("bank")).alias("bank_ids")
    )
    return grouped.where(F.col("banks") >= 2)


def amount_mismatch_transfers(transfers: DataFrame) -> DataFrame:
    cond = (
        F.col("Payment_Currency").isNotNull()
        & (F.col("Payment_Currency") == F.col("Receiving_Currency"))
        & F.col("Amount_Paid").isNotNull()
        & F.col("Amount_Received").isNotNull()
        & (F.col("Amount_Paid") != F.col("Amount_Received"))
    )
    return transfers.where(cond).withColumn("difference", F.col("Amount_Received") - F.col("Amount_Paid"))


def _label_rates(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count("Is_Laundering").alias("labelled"),
        F.count(F.when(F.col("Is_Laundering"), 1)).alias("laundering"),
    ).withColumn("rate", F.when(F.col("labelled") > 0, F.col("laundering") / F.col("labelled")))


def laundering_rate_by_format(transfers: DataFrame) -> DataFrame:
    return _label_rates(transfers.groupBy("Payment_Format"))


def laundering_rate_by_hour(transfers: DataFrame) -> DataFrame:
    timed = transfers.where(F.col("Timestamp").isNotNull())
    return _label_rates(timed.groupBy(utc_hour_of_day("Timestamp").cast("int").alias("hour_of_day")))


def reconcile_stored_totals(stored: DataFrame, transfers: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Stored per-account totals against totals recomputed from transfers.

    Both sides are aggregated to one row per (direction, bank, account)
    before a full outer join, so the join is one-to-one; null keys match
    null keys.
    """
    bank, account = split_account_key("account_key")
    keys = ["direction", "bank", "account"]
    st = (
        stored.select(
            "direction", bank.alias("bank"), account.alias("account"), F.col("total").try_cast("double").alias("t")
        )
        .groupBy(*keys)
        .agg(F.sum("t").alias("stored_total"))
        .withColumn("_s", F.lit(True))
    )
    sides = both_sides(transfers).where(
        F.col("bank").isNotNull() & F.col("account").isNotNull() & F.col("amount").isNotNull()
    )
    recomputed = (
        sides.groupBy(F.col("side").alias("direction"), "bank", "account")
        .agg(F.sum("amount").alias("archive_total"))
        .withColumn("_a", F.lit(True))
    )
    joined = st.join(recomputed, on=[st[k].eqNullSafe(recomputed[k]) for k in keys], how="full_outer")
    status = (
        F.when(F.col("_a").isNull(), "only_stored")
        .when(F.col("_s").isNull(), "only_archive")
        .when(F.abs(F.col("stored_total") - F.col("archive_total").cast("double")) <= tolerance, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        *[F.coalesce(st[k], recomputed[k]).alias(k) for k in keys],
        "stored_total",
        "archive_total",
        status.alias("status"),
    )
