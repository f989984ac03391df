"""Small operators on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from txnflow.operators.quality import flag_batch_on_min, flag_null_rows, stamp_batch
from txnflow.operators.windows import fact_rows, hourly_pair_counts, window_bounds
from txnflow.schema import FACT_COLUMNS, TYPED_SCHEMA

T0 = dt.datetime(2026, 2, 2, 0, 10)


def transfers(spark, rows):
    full = [(t, fb, fa, tb, ta, None, None, None, None, None, None) for t, fb, fa, tb, ta in rows]
    return spark.createDataFrame(full, TYPED_SCHEMA)


def test_window_bounds(spark):
    df = spark.createDataFrame([(T0,)], "t timestamp").select(F.window("t", "1 hour").alias("w"), F.lit(1).alias("n"))
    out = window_bounds(df).first()
    assert (out["window_start"], out["window_end"], out["n"]) == (dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 2, 1), 1)


def test_stamp_and_flags(spark):
    facts = fact_rows(hourly_pair_counts(transfers(spark, [(T0, 1, "a", 2, "b"), (T0, None, "a", 2, "b"), (T0, 1, "", 2, "c")])))
    stamped = stamp_batch(facts, 9)
    assert stamped.columns == list(FACT_COLUMNS)
    assert {r["batch_id"] for r in stamped.collect()} == {9}
    nulls = sorted((r["to_account"], r["soundness"]) for r in flag_null_rows(stamped).collect() if r["from_bank"] is not None)
    assert nulls == [("b", 1), ("c", 0)]
    assert {r["soundness"] for r in flag_batch_on_min(stamped).collect()} == {1}
    zero = stamped.withColumn("count", F.lit(0).cast("long"))
    assert {r["soundness"] for r in flag_batch_on_min(zero).collect()} == {0}
