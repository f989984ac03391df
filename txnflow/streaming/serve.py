"""Run a job on a Kafka topic until it is stopped: one that reads it, or the feed that fills it.

    python -m txnflow.streaming.serve lake    SERVERS TOPIC CHECKPOINT --sink PATH
    python -m txnflow.streaming.serve console SERVERS TOPIC CHECKPOINT
    python -m txnflow.streaming.serve facts   SERVERS TOPIC CHECKPOINT --sink PATH
    python -m txnflow.streaming.serve facts   SERVERS TOPIC CHECKPOINT --sink jdbc:URL --table NAME
    python -m txnflow.streaming.serve feed    SERVERS TOPIC CHECKPOINT --source FOLDER

Start it with the spark-sql-kafka package, and for a database with its
driver. A restart with the same checkpoint goes on where the job stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnflow.sources.csv import read_transfer_csv_stream
from txnflow.sources.topic import read_topic
from txnflow.sources.warehouse import FactWarehouse, JdbcFactWarehouse
from txnflow.streaming import jobs
from txnflow.streaming.feed import kafka_sink, start_feed


def start(
    job: str, records: DataFrame, checkpoint: str, sink: str | None = None, table: str = "facts", every: str = "1 minute", user: dict[str, str] | None = None
) -> StreamingQuery:
    """Start the lake, console or facts job on Kafka records, with a micro-batch ``every`` so often.

    Each offset arrives once, so no job keeps record ids.
    """
    how = {"trigger": {"processingTime": every}, "dedupe": False}
    if job == "console":
        return jobs.start_console_ingest(records, checkpoint, **how)
    if not sink:
        raise ValueError(f"the {job} job needs a sink")
    if job == "lake":
        return jobs.start_lake_ingest(records, sink, checkpoint, **how)
    if job != "facts":
        raise ValueError(f"unknown job: {job}")
    spark = records.sparkSession
    warehouse = JdbcFactWarehouse(spark, sink, table, user) if sink.startswith("jdbc:") else FactWarehouse(spark, sink)
    return jobs.start_fact_ingest(spark, records, warehouse, checkpoint, **how)[0]


def main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="python -m txnflow.streaming.serve", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=("lake", "console", "facts", "feed"))
    parser.add_argument("servers")
    parser.add_argument("topic")
    parser.add_argument("checkpoint")
    parser.add_argument("--sink", help="folder of the lake or fact table, or a JDBC address")
    parser.add_argument("--source", help="folder of CSV files that the feed publishes")
    parser.add_argument("--table", default="facts", help="fact table in the database")
    parser.add_argument("--every", default="1 minute", help="time between micro-batches")
    parser.add_argument("--offsets", help="where a new job starts: earliest or latest")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txnflow-{args.job}").getOrCreate()
    if args.job == "feed":
        if not args.source:
            parser.error("the feed needs a source")
        lines = read_transfer_csv_stream(spark, args.source)
        start_feed(lines, kafka_sink(args.servers, args.topic), args.checkpoint, {"processingTime": args.every}).awaitTermination()
        return
    records = read_topic(spark, args.servers, args.topic, args.offsets)
    start(args.job, records, args.checkpoint, args.sink, args.table, args.every).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
