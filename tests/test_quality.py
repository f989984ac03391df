"""Quality rules flag rows, never drop them, and a failed minimum flags the batch."""

import datetime as dt

from pyspark.sql import functions as F

from txnflow.operators.quality import apply_flags, batch_report, prepare_fact_batch, validate_batch
from txnflow.schema import FACT_SCHEMA

W0 = dt.datetime(2026, 2, 2, 0, 0)
W1 = dt.datetime(2026, 2, 2, 1, 0)


def fact(spark, rows):
    cols = [f.name for f in FACT_SCHEMA.fields if f.name != "soundness"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields if f.name != "soundness")
    return spark.createDataFrame(rows, schema).select(*cols)


def base(bid, **kw):
    r = dict(window_start=W0, window_end=W1, from_bank=1, from_account="a", to_bank=2, to_account="b", count=1, batch_id=bid)
    r.update(kw)
    return tuple(r.values())


def soundness(df, bid):
    rows = df.where(f"batch_id = {bid}").orderBy("from_account", "to_account", "count").collect()
    return [r["soundness"] for r in rows]


def test_flags(spark):
    rows = [
        base(1, from_account="a1"), base(1, from_account="a2"), base(1, from_account="a3"),
        base(2, from_account="a1"), base(2, from_account="a2", to_bank=None), base(2, from_account="a3"),
        base(3, to_account="x1"), base(3, to_account="x2", count=0), base(3, to_account="x3"),
        base(4, to_account="y1"), base(4, to_account="y2", count=None), base(4, to_account="y3"),
        base(5, from_account="a1"), base(5, from_account=""), base(5, from_account="a3"),
        base(6, from_account=" "),
    ]
    out = validate_batch(fact(spark, rows))
    assert out.count() == len(rows)
    assert soundness(out, 1) == [1, 1, 1]
    assert sorted(soundness(out, 2)) == [0, 1, 1]
    assert soundness(out, 3) == [0, 0, 0]
    assert sorted(soundness(out, 4)) == [0, 1, 1]
    assert sorted(soundness(out, 5)) == [0, 1, 1]
    assert soundness(out, 6) == [1]
    assert out.where("batch_id = 5 and from_account is null").count() == 1


def test_replayed_rows_count_once(spark):
    rows = [base(7, from_account="a")] * 3 + [base(7, from_account="b")]
    out = validate_batch(fact(spark, rows))
    assert out.count() == 2
    rep = {(r["rule"], r["column_name"]): r for r in batch_report(fact(spark, rows)).collect()}
    assert len(rep) == 10
    assert rep[("min_between", "count")]["row_count"] == 2


def test_report(spark):
    rows = [base(1), base(1, to_bank=None, count=0), base(2, count=None)]
    rep = {(r["batch_id"], r["rule"], r["column_name"]): r for r in batch_report(fact(spark, rows)).collect()}
    assert len(rep) == 20
    assert rep[(1, "not_null", "to_bank")]["success"] is False
    assert rep[(1, "not_null", "to_bank")]["unexpected_count"] == 1
    assert rep[(1, "min_between", "count")]["success"] is False
    assert rep[(1, "min_between", "count")]["observed_value"] == 0.0
    assert rep[(2, "min_between", "count")]["success"] is False
    assert rep[(2, "min_between", "count")]["observed_value"] is None
    assert rep[(2, "not_null", "count")]["unexpected_count"] == 1
    assert rep[(2, "not_null", "soundness")]["success"] is True


def test_one_batch_is_flagged_where_its_rows_are(spark):
    """However large a batch and its verdict look to Spark, no task gets all of its rows."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for count in (0, 1):
            batch = prepare_fact_batch(fact(spark, [base(1, count=count)] * 40).repartition(4))
            tasks = apply_flags(batch).groupBy(F.spark_partition_id(), "soundness").count().collect()
            assert len(tasks) == 4 and {r["soundness"] for r in tasks} == {count}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
