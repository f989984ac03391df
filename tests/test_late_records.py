"""Streams lose no record, however far the files of a dump lag each other."""

import datetime as dt
from decimal import Decimal

from tests.streams import BASE, message
from txnflow.operators.fx import bank_totals_eur
from txnflow.functions.time import utc_date, utc_hour_of_day
from txnflow.schema import  RECORD_SCHEMA
from txnflow.sources.warehouse import JdbcFactWarehouse
from txnflow.streaming import late


def test_a_replay_takes_days_in_order(spark, scratch):
    rows = [(0, k, BASE + dt.timedelta(days=day), 0, "t", None, bytearray(message(f"2026/02/0{2 + day} 10:05"))) for k, day in enumerate([3, 0, 1, 2, 0, 3])]
    # two days after its hour, when the stream has seen two later days
    rows.append((0, 9, BASE + dt.timedelta(days=3), 0, "t", None, bytearray(message("2026/02/02 10:05"))))
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    stream = late.replay_by_day(records, scratch, 1)
    late.start_admitted(stream, f"{scratch}/admitted", f"{scratch}/ck", partitions=2).awaitTermination()
    assert sorted(r["offset"] for r in spark.read.parquet(f"{scratch}/admitted").collect()) == [0, 1, 2, 3, 4, 5]
    late.start_admitted(late.replay_by_day(records.limit(0), f"{scratch}/none", 1), f"{scratch}/out", f"{scratch}/ck2", partitions=2).awaitTermination()
    assert spark.read.schema("offset long").parquet(f"{scratch}/out").isEmpty()


def test_calendar_fields_are_utc_in_any_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (1772937000), (1772953200), (-1) AS v(s)")
        got = times.select(utc_hour_of_day("t").alias("h"), utc_date("t").cast("string").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [(2, "2026-03-08"), (7, "2026-03-08"), (23, "1969-12-31")]


def test_bank_totals_in_euro_by_hand(spark):
    day = dt.datetime(2026, 2, 3, 12, tzinfo=dt.timezone.utc)
    fields = "Timestamp timestamp, From_Bank int, From_Account string, To_Bank int, To_Account string, Amount_Received decimal(15,2), Receiving_Currency string, Amount_Paid decimal(15,2), Payment_Currency string"
    rows = [
        (day, 1, "a", 2, "b", None, "Euro", None, "Euro"),  # no amounts at all
        (day, 3, "a", 4, "b", Decimal("1.00"), "Yen", Decimal("1.00"), "Peso"),  # a corrected rate; no rate
        (day, 5, "a", 3, "b", Decimal("0.01"), "Half", Decimal("0.01"), "Euro"),  # half a cent rounds up
    ]
    early, late = day - dt.timedelta(hours=9), day - dt.timedelta(hours=8)
    rates = [("Euro", day.date(), Decimal(1), early), ("Yen", day.date(), Decimal(2), early), ("Yen", day.date(), Decimal(3), late), ("Half", day.date(), Decimal("0.5"), early)]
    got = bank_totals_eur(
        spark.createDataFrame(rows, fields), spark.createDataFrame(rates, "currency string, rate_date date, eur_per_unit decimal(18,8), published_at timestamp")
    )
    assert {r["bank"]: (str(r["paid_eur"]), str(r["received_eur"]), r["unconverted"]) for r in got.collect()} == {
        1: ("0.00", "0.00", 0),
        2: ("0.00", "0.00", 0),
        3: ("0.00", "0.01", 1),
        4: ("0.00", "3.00", 0),
        5: ("0.01", "0.00", 0),
    }


class Found:
    def __init__(self, found):
        self.next = lambda: found


class Connection:
    """Stands in for a JDBC connection to a database with the table public.fact_transaction."""

    def getMetaData(self):
        return self

    def getTables(self, catalog, schema, table, kinds):
        return Found((schema, table) == ("public", "fact_transaction"))

    def close(self):
        pass


class MemoryWarehouse(JdbcFactWarehouse):
    """The database warehouse with a list in place of the table and the writer."""

    def __init__(self, spark, rows=(), table="public.fact_transaction"):
        super().__init__(spark, "jdbc:none", table)
        self.rows, self.calls = list(rows), []

    def _connect(self):
        return Connection()

    def _execute(self, sql, params):
        self.calls.append("delete")
        self.rows = [r for r in self.rows if r["batch_id"] != params[0]]

    def _append(self, facts, batchsize):
        self.calls.append("append")
        self.rows += facts.collect()

    def _query(self, sql):
        return self.spark.createDataFrame([(max(r["batch_id"] for r in self.rows),)], "top long")


def test_tables_are_found_in_their_schema(spark):
    names = ["public.fact_transaction", "PUBLIC.FACT_TRANSACTION", '"public"."fact_transaction"', "fact_transaction", "other.fact_transaction", "public.other"]
    assert [MemoryWarehouse(spark, table=name).table_exists() for name in names] == [True] * 3 + [False] * 3
