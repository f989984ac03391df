"""Laws that hold for any ledger, checked on small generated ones.

The generated rows are made up for the test; they mix valid values with
nulls, blanks, odd spellings and repeats.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnflow.operators import quality, totals, windows
from txnflow.schema import  TYPED_SCHEMA
from txnflow.sources import totals_store

BANKS = st.one_of(st.none(), st.integers(1, 4))
ACCOUNTS = st.one_of(st.none(), st.sampled_from(["", " ", "A1", "a1", "B+2", "Ü9"]))
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=2, allow_nan=False))
TIMES = st.one_of(st.none(), st.integers(0, 72 * 60).map(lambda m: dt.datetime(2026, 2, 2) + dt.timedelta(minutes=m)))
ROW = st.tuples(TIMES, BANKS, ACCOUNTS, BANKS, ACCOUNTS, AMOUNTS, st.sampled_from(["Euro", "Yen", None]), AMOUNTS,
                st.sampled_from(["Euro", "euro"]), st.sampled_from(["Wire", "ACH", None]), st.one_of(st.none(), st.booleans()))
LEDGER = st.lists(ROW, min_size=1, max_size=30).map(lambda rows: rows + rows[:3])

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

TEXT = st.one_of(st.none(), st.sampled_from(["", " 10 ", "010", "n/a", "1e3", "1,000.00", "12.345", "2026/02/03 04:05",
                                             "2026/2/3 4:05", "yes", "0", "Ünï \"q\" ,x", "\\ back"]))
LINE = st.tuples(*[TEXT] * 11)


@SETTINGS
@given(rows=LEDGER)
def test_hourly_counts_sum_to_timed_rows(spark, rows):
    df = spark.createDataFrame(rows, TYPED_SCHEMA)
    counts = windows.hourly_pair_counts(df)
    total = counts.agg(F.sum("count")).first()[0] or 0
    assert total == sum(1 for r in rows if r[0] is not None)


@SETTINGS
@given(rows=LEDGER)
def test_rollup_of_store_equals_bank_total(spark, rows, tmp_path_factory):
    df = spark.createDataFrame(rows, TYPED_SCHEMA)
    root = str(tmp_path_factory.mktemp("store"))
    totals_store.write_totals(totals.stored_account_totals(df, "out"), root, "out")
    rolled = {r[0]: r[1] for r in totals.bank_rollup(totals_store.read_totals(spark, root, "out"), "From_Bank", "Total_Paid").collect()}
    complete = df.where(F.col("From_Bank").isNotNull() & F.col("From_Account").isNotNull() & F.col("Amount_Paid").isNotNull())
    direct = {r[0]: float(r[1]) for r in totals.bank_total_out(complete).collect()}
    assert rolled.keys() == direct.keys()
    assert all(abs(rolled[k] - direct[k]) < 1e-6 for k in direct)


@SETTINGS
@given(rows=LEDGER)
def test_validation_keeps_distinct_rows(spark, rows):
    df = spark.createDataFrame(rows, TYPED_SCHEMA)
    facts = windows.fact_rows(windows.hourly_pair_counts(df))
    batch = facts.select(*facts.columns, (F.hour("window_start") % 2).cast("long").alias("batch_id"))
    out = quality.validate_batch(batch)
    assert out.count() == batch.distinct().count()
    assert out.where(~F.col("soundness").isin(0, 1)).count() == 0
