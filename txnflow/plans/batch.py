"""Batch jobs over the transfer lake and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.operators import facts as facts_ops
from txnflow.operators import fx, graph, patterns, quantiles, sessions, sketches
from txnflow.operators import totals as tot
from txnflow.operators import windows as win
from txnflow.operators.ordering import preview
from txnflow.schema import FACT_SCHEMA, RATE_SCHEMA, TOTALS_LINE_SCHEMA, TYPED_SCHEMA
from txnflow.tables import (
    ACCOUNT_TOTAL_LINES,
    CURRENCY_RATES,
    TRANSFER_ARCHIVE,
    WAREHOUSE_FACTS,
    read_table,
)


def transfers(spark: SparkSession, root: str) -> DataFrame:
    """The typed transfer lake, read with its explicit schema."""
    return read_table(spark, root, TRANSFER_ARCHIVE, TYPED_SCHEMA)


def stored_totals(spark: SparkSession, root: str, direction: str | None = None) -> DataFrame:
    schema = T.StructType(TOTALS_LINE_SCHEMA.fields + [T.StructField("direction", T.StringType(), True)])
    df = read_table(spark, root, ACCOUNT_TOTAL_LINES, schema)
    if direction is not None:
        df = df.where(F.col("direction") == direction)
    return df


def account_total_in(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Total received per account (To_Bank, To_Account), exact, currencies ignored."""
    out = tot.account_total_in(transfers(spark, root))
    if show:
        preview(out, ["To_Bank", "To_Account"])
    return out


def account_total_out(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Total paid per account (From_Bank, From_Account), exact, currencies ignored."""
    out = tot.account_total_out(transfers(spark, root))
    if show:
        preview(out, ["From_Bank", "From_Account"])
    return out


def bank_total_in(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Total received per bank, aggregated once from transfers."""
    out = tot.bank_total_in(transfers(spark, root))
    if show:
        preview(out, ["To_Bank"])
    return out


def bank_total_out(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Total paid per bank, aggregated once from transfers."""
    out = tot.bank_total_out(transfers(spark, root))
    if show:
        preview(out, ["From_Bank"])
    return out


def bank_rollup_in(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-account inbound totals rolled up to banks (double sums)."""
    return tot.bank_rollup(stored_totals(spark, root, "in"), "To_Bank", "Total_Received")


def bank_rollup_out(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-account outbound totals rolled up to banks (double sums)."""
    return tot.bank_rollup(stored_totals(spark, root, "out"), "From_Bank", "Total_Paid")


def account_net_position(spark: SparkSession, root: str) -> DataFrame:
    """Received minus paid per account."""
    return tot.account_net_position(transfers(spark, root))


def bank_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and money between each ordered pair of banks."""
    return tot.bank_pair_flows(transfers(spark, root))


def currency_pair_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and money per (payment, receiving) currency pair."""
    return tot.currency_pair_volume(transfers(spark, root))


def daily_bank_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and bank: transfers and money out and in."""
    return tot.daily_bank_totals(transfers(spark, root))


def hourly_transfer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: transfers, money paid, distinct payers."""
    return tot.hourly_transfer_volume(transfers(spark, root))


def payment_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment format in a bank's outgoing transfers."""
    return tot.payment_format_mix(transfers(spark, root))


def self_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts paying themselves."""
    return tot.self_transfers(transfers(spark, root))


def repeated_transfer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    return tot.repeated_transfer_groups(transfers(spark, root))


def top_accounts_by_outflow(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` accounts that paid out the most."""
    return tot.top_accounts_by_outflow(transfers(spark, root), n)


def new_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per UTC day of their first transfer."""
    return tot.new_accounts_by_day(transfers(spark, root))


def shared_account_strings(spark: SparkSession, root: str) -> DataFrame:
    """Account strings used at more than one bank."""
    return tot.shared_account_strings(transfers(spark, root))


def amount_mismatch_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Same-currency transfers whose two amounts differ."""
    return tot.amount_mismatch_transfers(transfers(spark, root))


def laundering_rate_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled laundering per payment format."""
    return tot.laundering_rate_by_format(transfers(spark, root))


def laundering_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled laundering per UTC hour of day."""
    return tot.laundering_rate_by_hour(transfers(spark, root))


def reconcile_stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals against totals recomputed from the lake."""
    return tot.reconcile_stored_totals(stored_totals(spark, root), transfers(spark, root))


def hourly_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per UTC hour and ordered account pair, in batch."""
    return win.hourly_pair_counts(transfers(spark, root))


def hourly_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact-table rows (window bounds, lower-case keys, blanks null) from the lake."""
    return win.fact_rows(win.hourly_pair_counts(transfers(spark, root)))


# ------------------------------------------------------------ fact table


def warehouse(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAREHOUSE_FACTS, FACT_SCHEMA)


def daily_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sound hourly fact rows rolled up to daily pair counts."""
    return facts_ops.daily_pair_counts(warehouse(spark, root))


def fact_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: fact rows, sound and flagged rows, batches and transfers."""
    return facts_ops.fact_quality_summary(warehouse(spark, root))


# ------------------------------------------------------------- currencies


def rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CURRENCY_RATES, RATE_SCHEMA)


def latest_currency_rates(spark: SparkSession, root: str) -> DataFrame:
    """One rate per currency and day: the latest published correction."""
    return fx.latest_rates(rates(spark, root))


def account_totals_eur(spark: SparkSession, root: str) -> DataFrame:
    """Received per account in euro at daily as-of rates."""
    return fx.account_totals_eur(transfers(spark, root), rates(spark, root))


def bank_totals_eur(spark: SparkSession, root: str) -> DataFrame:
    """Paid and received per bank in euro at daily as-of rates."""
    return fx.bank_totals_eur(transfers(spark, root), rates(spark, root))


# --------------------------------------------------------------- patterns


def fan_out_accounts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Payers with many distinct payees in one day."""
    return patterns.fan_out_accounts(transfers(spark, root), k)


def fan_in_accounts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Payees with many distinct payers in one day."""
    return patterns.fan_in_accounts(transfers(spark, root), k)


def gather_scatter_hubs(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Accounts collecting from and paying to several accounts in one day."""
    return patterns.gather_scatter_hubs(transfers(spark, root), k)


def scatter_gather_patterns(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Source/sink pairs linked through several intermediaries within 72 hours."""
    return graph.scatter_gather_patterns(transfers(spark, root), k)


def transfer_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Directed 2- and 3-cycles of accounts."""
    return graph.transfer_cycles(transfers(spark, root))


def account_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts tagged with their undirected transfer network."""
    return graph.account_components(transfers(spark, root))


def reachable_accounts(spark: SparkSession, root: str, start_bank: int | None = None, start_account: str | None = None) -> DataFrame:
    """Accounts reachable from a start account in up to three time-ordered transfers."""
    return graph.reachable_accounts(transfers(spark, root), start_bank, start_account)


def payment_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of a payer's transfers less than 15 minutes apart."""
    return sessions.payment_bursts(transfers(spark, root))


def outlier_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers above ten times their payer's median amount."""
    return quantiles.outlier_transfers(transfers(spark, root))


# -------------------------------------------------------------- estimates


def approx_distinct_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receiving accounts per paying bank."""
    return sketches.approx_distinct_receivers(transfers(spark, root))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active accounts per day."""
    return sketches.approx_daily_active_accounts(transfers(spark, root))


def amount_quantiles_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of paid amounts per payment format."""
    return sketches.amount_quantiles_by_format(transfers(spark, root))


def frequent_account_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Account pairs carrying at least 0.1% of all transfers."""
    return sketches.frequent_account_pairs(transfers(spark, root))


# ---------------------------------------------------------------- further


def hourly_bank_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bank-level hourly fact rows: transfers and money per hour and bank pair."""
    return win.hourly_bank_pair_counts(transfers(spark, root))


def account_first_seen_lag(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from an account's first receipt to its first payment."""
    return patterns.account_first_seen_lag(transfers(spark, root))


def currency_rate_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Which rate date each currency's conversions use per day, and how stale it is."""
    return fx.currency_rate_staleness(transfers(spark, root), rates(spark, root))
