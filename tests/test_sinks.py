"""Round trips through every sink keep values and types."""

import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from txnflow.operators import totals as tot
from txnflow.operators.ordering import sort_by_event_time, with_positions
from txnflow.schema import FACT_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA, TYPED_FIELDS, TYPED_SCHEMA
from txnflow.sources import totals_store
from txnflow.sources.csv import read_transfer_csv, write_transfer_csv
from txnflow.sources.warehouse import FactWarehouse
from txnflow.tables import read_table


def multiset(df, cols):
    return sorted(spark_rows(df, cols), key=repr)


def test_csv_round_trip(spark, odd, scratch):
    lines = read_table(spark, odd, "transfer_lines", LINE_SCHEMA)
    write_transfer_csv(lines, f"{scratch}/csv")
    back = read_transfer_csv(spark, f"{scratch}/csv")
    blank_to_null = lines.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in TYPED_FIELDS])
    assert multiset(back, list(TYPED_FIELDS)) == multiset(blank_to_null, list(TYPED_FIELDS))
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    for f in files:
        with open(f"{scratch}/csv/{f}", encoding="utf-8") as fh:
            assert fh.readline().startswith("Timestamp,From_Bank")


def test_totals_store_round_trip(spark, odd, scratch):
    arch = read_table(spark, odd, "transfer_archive", TYPED_SCHEMA)
    for d in totals_store.DIRECTIONS:
        totals_store.write_totals(tot.stored_account_totals(arch, d), f"{scratch}/store", d)
    back_in = totals_store.read_totals(spark, f"{scratch}/store", "in")
    rolled = tot.bank_rollup(back_in, "To_Bank", "Total_Received")
    direct = tot.bank_total_in(arch.where(F.col("To_Account").isNotNull() & F.col("To_Bank").isNotNull()))
    got = {r[0]: r[1] for r in rolled.collect()}
    want = {r[0]: (float(r[1]) if r[1] is not None else None) for r in direct.collect() if r[1] is not None}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k]))
    texts = [r["total"] for r in back_in.collect()]
    assert all("e" not in x.lower() and len(x.split(".")[1]) == 2 for x in texts)


def test_sorted_positions(spark, odd):
    lines = read_table(spark, odd, "transfer_lines", LINE_SCHEMA)
    pos = with_positions(sort_by_event_time(lines, partitions=4)).collect()
    assert sorted(r["position"] for r in pos) == list(range(1, len(pos) + 1))
    ordered = [r["Timestamp"] for r in sorted(pos, key=lambda r: r["position"])]
    nonnull = [x for x in ordered if x is not None]
    assert nonnull == sorted(nonnull, key=lambda s: s.encode("utf-8"))
    assert all(x is None for x in ordered[len(nonnull):])


def test_warehouse_load_replaces_batches(spark, scratch):
    wh = FactWarehouse(spark, f"{scratch}/wh")
    schema = "window_start timestamp, window_end timestamp, from_bank int, from_account string, to_bank int, " \
             "to_account string, count bigint, batch_id bigint, soundness int"

    def row(b, n):
        return (None, None, 1, "a", 2, "b", n, b, 1)

    wh.replace_all(spark.createDataFrame([row(1, 1), row(1, 1), row(2, 5)], schema))
    batch = spark.createDataFrame([row(2, 7), row(3, 9)], schema)
    wh.load(batch)
    wh.load(batch)
    got = sorted((r["batch_id"], r["count"]) for r in wh.read().collect())
    assert got == [(1, 1), (1, 1), (2, 7), (3, 9)]
    assert wh.max_batch_id() == 3


def _facts(spark, batches, rows=400):
    """Made-up fact rows, dealt over four tasks."""
    value = {"window_start": "timestamp '2026-02-02'", "window_end": "timestamp '2026-02-02'", "batch_id": f"id % {batches}"}
    return spark.range(0, rows, 1, 4).selectExpr(*[f"cast({value.get(f.name, 'id')} as {f.dataType.simpleString()}) as {f.name}" for f in FACT_SCHEMA.fields])


def _files(path):
    return [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")]


def test_files_follow_rows_not_batches(spark, scratch):
    wh = FactWarehouse(spark, f"{scratch}/wh")
    wh.load(_facts(spark, 200))
    assert len(_files(scratch)) <= 4 and wh.read().count() == 400
    FactWarehouse(spark, f"{scratch}/wh").load(_facts(spark, 100, 100))
    got = {r["batch_id"]: r["count"] for r in wh.read().groupBy("batch_id").count().collect()}
    assert got == {b: 1 if b < 100 else 2 for b in range(200)}


def test_one_batch_is_written_by_several_tasks(spark, scratch):
    FactWarehouse(spark, f"{scratch}/wh").load(_facts(spark, 1))
    assert len(_files(scratch)) == 4


def test_record_schema_matches_table(spark, odd):
    assert spark.read.parquet(f"{odd}/transfer_messages.parquet").schema.simpleString() == RECORD_SCHEMA.simpleString()


def test_csv_drop_folder_as_stream(spark, odd, scratch):
    from txnflow.sources.csv import read_transfer_csv_stream

    lines = read_table(spark, odd, "transfer_lines", LINE_SCHEMA)
    write_transfer_csv(lines, f"{scratch}/drop")
    q = (
        read_transfer_csv_stream(spark, f"{scratch}/drop")
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == lines.count()
