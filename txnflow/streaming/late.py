"""Which transfers the hourly stream left out because their window had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.time import hour_window, utc_date
from txnflow.schema import RECORD_ID, RECORD_SCHEMA
from txnflow.sources.topic import read_records_stream
from txnflow.streaming.jobs import LATENESS, state_partitions, windowed_transfers


def start_admitted(records: DataFrame, out_path: str, checkpoint: str, lateness: str = LATENESS, partitions: int | None = None) -> StreamingQuery:
    """Append the ids of the records that the hourly windows take in to a Parquet folder.

    It is the first half of the hourly stream, so Spark's own watermark decides.
    """
    ids = windowed_transfers(records, lateness).select(*RECORD_ID)
    writer = ids.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with state_partitions(records.sparkSession, partitions):
        return writer.trigger(availableNow=True).start()


def replay_by_day(records: DataFrame, folder: str, files: int) -> DataFrame:
    """A stream of ``records`` in the order of their broker days, one day to a micro-batch.

    Each day is written as ``files`` files. A day with fewer records than that
    shares its micro-batch with records of the next.
    """
    spark, names = records.sparkSession, RECORD_SCHEMA.fieldNames()
    dated = records.select(*names, utc_date("timestamp").alias("day"))
    dated.write.partitionBy("day").parquet(f"{folder}/days")
    days = spark.read.schema(dated.schema).parquet(f"{folder}/days")
    found = days.select("day").distinct().orderBy("day").collect()
    if not found:
        days.select(*names).write.parquet(f"{folder}/topic")
    for (day,) in found:
        days.where(F.col("day").eqNullSafe(day)).select(*names).repartition(files).write.mode("append").parquet(f"{folder}/topic")
    return read_records_stream(spark, f"{folder}/topic", max_files_per_trigger=files)


def late_transfers(typed: DataFrame, admitted: DataFrame) -> DataFrame:
    """The transfers with a time that are not among the ``admitted`` record ids.

    ``typed`` holds each record once, with its id and ``broker_time``.
    ``seconds_after_window`` tells how long after the end of its hour a transfer arrived.
    """
    late = typed.where("Timestamp IS NOT NULL").join(admitted, list(RECORD_ID), "left_anti").withColumn("w", hour_window("Timestamp"))
    return late.select(
        "partition",
        "offset",
        F.col("broker_time").alias("arrived_at"),
        "Timestamp",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        (F.unix_seconds("broker_time") - F.unix_seconds("w.end")).alias("seconds_after_window"),
        "From_Bank",
        "From_Account",
        "To_Bank",
        "To_Account",
    )
