"""Jobs over the transfer lake that look for laundering beyond single transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import alert_queue, backtest, chains, exposure, history, money_trace, network, risk
from txnflow.plans.batch import rates, transfers
from txnflow.tables import work_dir


def transfer_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer with what its payer and payee did in the 24 hours before it."""
    return history.transfer_history(transfers(spark, root))


def layering_chains(spark: SparkSession, root: str) -> DataFrame:
    """Transfers on chains of three or more that pass money on within a day, nearly whole."""
    return chains.layering_chains(transfers(spark, root))


def laundering_risk_spread(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by how close they are to labelled laundering in the network."""
    return risk.spread_risk(transfers(spark, root))


def laundering_alert_queue(spark: SparkSession, root: str) -> DataFrame:
    """Each day's most suspicious two percent of transfers, by what earlier days' labels taught."""
    return alert_queue.alert_queue(transfers(spark, root))


def account_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Laundering, night-hour and large-amount shares of each account as payer and payee."""
    return exposure.account_risk_profile(transfers(spark, root), rates(spark, root))


def daily_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Money that each bank pays and receives per day and currency, with its euro value."""
    return exposure.daily_currency_exposure(transfers(spark, root), rates(spark, root))


def structured_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments just below the reporting limit whose payer makes another one within a day."""
    return exposure.structured_payments(transfers(spark, root), rates(spark, root))


def laundered_money_trace(spark: SparkSession, root: str) -> DataFrame:
    """How much of what each account received stems from transfers labelled as laundering."""
    return money_trace.trace_laundered_money(transfers(spark, root), rates(spark, root))


def laundering_graph_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the transfer network as node and edge tables for graph learning; returns the edges."""
    out = out or work_dir(spark, "network")
    network.write_network(transfers(spark, root), out)
    return spark.read.parquet(f"{out}/edges")


def detection_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each laundering rule flags, how often it is right, and what only it finds."""
    lake = transfers(spark, root)
    return backtest.compare_rules(lake, backtest.flagged_transfers(lake, rates(spark, root)))
