"""The command-line runner finds jobs by name and writes their result."""

import pytest

from txnflow.__main__ import find_job, main
from txnflow.plans import batch, loads


def test_find_job():
    assert find_job("account_total_in") is batch.account_total_in
    assert find_job("parse_transactions") is loads.parse_transactions_job
    with pytest.raises(SystemExit):
        find_job("transfers_nowhere")


def test_run_writes_result(spark, odd, scratch):
    main(["bank_pair_flows", odd, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == batch.bank_pair_flows(spark, odd).count()
