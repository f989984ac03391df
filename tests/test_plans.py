"""Plans stay on the JVM and read only what they use."""

import pytest

from txnflow.plans import batch, loads

PURE = [
    "account_total_in", "account_total_out", "bank_total_in", "bank_total_out", "account_net_position",
    "bank_pair_flows", "currency_pair_volume", "daily_bank_totals", "hourly_transfer_volume",
    "payment_format_mix", "self_transfers", "repeated_transfer_groups", "top_accounts_by_outflow",
    "new_accounts_by_day", "shared_account_strings", "amount_mismatch_transfers", "laundering_rate_by_format",
    "laundering_rate_by_hour", "reconcile_stored_totals", "hourly_pair_counts", "hourly_fact_rows",
    "daily_pair_counts", "fact_quality_summary", "latest_currency_rates", "fan_out_accounts", "fan_in_accounts",
    "gather_scatter_hubs", "approx_distinct_receivers", "approx_daily_active_accounts",
    "amount_quantiles_by_format", "payment_bursts", "hourly_bank_pair_counts", "account_first_seen_lag",
]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, odd, capsys, name):
    f = getattr(batch, name)
    df = f(spark, odd, show=False) if "show" in f.__code__.co_varnames else f(spark, odd)
    plan = plan_of(df, capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_totals_read_only_their_columns(spark, odd, capsys):
    plan = plan_of(batch.account_total_in(spark, odd, show=False), capsys)
    assert "ReadSchema: struct<To_Bank:int,To_Account:string,Amount_Received:decimal(15,2)>" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_record_jobs_parse_on_the_jvm(spark, odd, capsys):
    plan = plan_of(loads.parse_transactions_job(spark, odd), capsys)
    assert "EvalPython" not in plan and "from_json" in plan
