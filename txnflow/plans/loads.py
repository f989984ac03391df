"""Jobs that parse, publish, store and load: topic records, CSV drops, the
lake, the totals store and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.operators import quality
from txnflow.operators import records as rec
from txnflow.operators import totals as tot
from txnflow.operators import windows as win
from txnflow.operators.ordering import sort_by_event_time, with_positions
from txnflow.operators.parsing import parse_records_once, parse_transactions, type_lines
from txnflow.plans.batch import transfers
from txnflow.schema import FACT_SCHEMA, LINE_SCHEMA, RECORD_ID, RECORD_SCHEMA, TYPED_FIELDS
from txnflow.sources import lake, totals_store
from txnflow.sources.bank_reports import BankReports
from txnflow.sources.csv import write_transfer_csv
from txnflow.sources.star import StarSchema
from txnflow.sources.topic import dedupe_records, line_messages, write_records
from txnflow.sources.warehouse import FactWarehouse
from txnflow.streaming import late
from txnflow.tables import (
    FACT_BATCHES,
    TRANSFER_LINES,
    TRANSFER_MESSAGES,
    WAREHOUSE_FACTS,
    cut_lineage,
    read_table,
    stored,
    work_dir,
)

# Topic name recorded on messages written to the Parquet topic folder.
TOPIC = "transfers"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRANSFER_MESSAGES, RECORD_SCHEMA)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRANSFER_LINES, LINE_SCHEMA)


# Fact batches as the per-batch hook receives them: fact rows before validation.
BATCH_SCHEMA = T.StructType([f for f in FACT_SCHEMA.fields if f.name != "soundness"])


def fact_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FACT_BATCHES, BATCH_SCHEMA)


# ---------------------------------------------------------------- records


def parse_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed transfers, one per distinct topic record."""
    return parse_records_once(records(spark, root))


def dedupe_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Each topic record once, with all its columns."""
    return dedupe_records(records(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split records into typed rows for the lake and raw rows for quarantine.

    The classification is written once and both outputs are read from it,
    so the JSON is parsed once.  Returns ``partition, offset, status, reason``.
    """
    out = out or work_dir(spark, "quarantine")
    classified = rec.classify_records(dedupe_records(records(spark, root)))
    staged = f"{out}/classified"
    classified.write.mode("overwrite").parquet(staged)
    done = spark.read.parquet(staged)
    lake.write_lake(done.where(F.col("status") == "ok").select(*TYPED_FIELDS), f"{out}/lake")
    done.where(F.col("status") == "quarantined").select(
        "partition", "offset", F.col("broker_time").alias("timestamp"), "timestampType", "topic", "key", "value", "reason"
    ).write.mode("append").parquet(f"{out}/quarantine")
    return done.select("partition", "offset", "status", "reason")


def ingest_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour: records, timed records, late records and the largest lag."""
    recs = records(spark, root).withColumnRenamed("timestamp", "broker_time")
    return rec.ingest_lag_by_hour(parse_records_once(recs, keep=("broker_time",)))


def watermark_drop_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transfers that the hourly stream drops as late when it runs once for each broker day.

    The topic is replayed through the stream day by day, and what its windows
    did not take in is reported.
    """
    out = out or work_dir(spark, "late-transfers")
    cores = spark.sparkContext.defaultParallelism
    recs = dedupe_records(records(spark, root))
    stream = late.replay_by_day(recs, out, cores)
    late.start_admitted(stream, f"{out}/admitted", f"{out}/checkpoint", partitions=cores).awaitTermination()
    typed = parse_transactions(recs.withColumnRenamed("timestamp", "broker_time"), keep=(*RECORD_ID, "broker_time"))
    return late.late_transfers(typed, spark.read.schema(typed.select(*RECORD_ID).schema).parquet(f"{out}/admitted"))


# --------------------------------------------------------------- CSV drops


def publish_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One keyless JSON message per CSV line, written to a topic folder.

    With a broker, :func:`txnflow.sources.topic.publish` writes the same
    messages to Kafka.  Returns the published ``value`` column.
    """
    out = out or work_dir(spark, "topic")
    write_records(line_messages(lines(spark, root)), out, TOPIC)
    return spark.read.parquet(out).select("value")


def csv_batch_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type a CSV drop and append it to the JSON lake; returns the lake read back."""
    out = out or work_dir(spark, "lake")
    lake.write_lake(type_lines(lines(spark, root)), out)
    return lake.read_lake(spark, out)


def sort_feed_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sort a CSV drop by event-time text, write it as ordered CSV part files
    (each with a header), and return the rows with their position."""
    out = out or work_dir(spark, "sorted-feed")
    positioned = with_positions(sort_by_event_time(lines(spark, root)))
    write_transfer_csv(positioned.sortWithinPartitions("position").select(*TYPED_FIELDS), out)
    return positioned


# ------------------------------------------------------------------- lake


def store_account_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the totals store with per-account in and out totals; returns it read back."""
    out = out or work_dir(spark, "totals")
    # one scan and one aggregation for both directions, materialised once
    lines = cut_lineage(tot.stored_totals_both_directions(transfers(spark, root)))
    for direction in totals_store.DIRECTIONS:
        totals_store.write_totals(lines.where(F.col("direction") == direction), out, direction)
    back = [totals_store.read_totals(spark, out, d) for d in totals_store.DIRECTIONS]
    return back[0].unionByName(back[1])


def archive_by_event_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the lake partitioned by UTC event date; returns it read back."""
    out = out or work_dir(spark, "archive")
    lake.write_by_event_date(transfers(spark, root), out)
    return lake.read_by_event_date(spark, out)


# -------------------------------------------------------------- warehouse


def validate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Fact batches flagged by the quality rules; replayed rows once."""
    return quality.validate_batch(fact_batches(spark, root))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """One result per fact batch and quality rule."""
    return quality.batch_report(fact_batches(spark, root))


def _warehouse_from_table(spark: SparkSession, root: str, path: str) -> FactWarehouse:
    wh = FactWarehouse(spark, path)
    wh.replace_all(read_table(spark, root, WAREHOUSE_FACTS, FACT_SCHEMA))
    return wh


def load_fact_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate fact batches and load them so each batch id replaces its rows.

    The warehouse starts as the stored fact table.  Returns the table after
    the load.
    """
    out = out or work_dir(spark, "warehouse")
    wh = _warehouse_from_table(spark, root, f"{out}/facts")
    batches = stored(quality.prepare_fact_batch(quality.distinct_batch_rows(fact_batches(spark, root))))
    quality.validation_report(batches).write.mode("overwrite").parquet(f"{out}/reports")
    wh.load(quality.apply_flags(batches))
    return wh.read()


def backfill_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load hourly facts computed from the whole lake as one new batch.

    The batch id follows the largest stored one; rows are validated, the
    report is written, and the load replaces any earlier rows of that id.
    Returns the loaded rows.
    """
    out = out or work_dir(spark, "backfill")
    wh = _warehouse_from_table(spark, root, f"{out}/facts")
    top = wh.max_batch_id()
    bid = 0 if top is None else int(top) + 1
    facts = win.fact_rows(win.hourly_pair_counts(transfers(spark, root)))
    stamped = stored(quality.stamp_batch(facts, bid))
    quality.validation_report(stamped).write.mode("overwrite").parquet(f"{out}/reports")
    wh.load(quality.apply_flags(stamped))
    return wh.batches().where(F.col("batch_id") == bid)


def load_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the account dimension and the transfer fact from the lake; returns the
    dimension with what the facts say of each account."""
    star = StarSchema(spark, out or work_dir(spark, "star"))
    star.load(transfers(spark, root), load=1)
    return star.account_activity()


def bank_report_revisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each bank's daily totals, from the topic; returns the stored versions."""
    reports = BankReports(spark, out or work_dir(spark, "bank-reports"))
    reports.load(records(spark, root), load=1)
    return reports.versions()
