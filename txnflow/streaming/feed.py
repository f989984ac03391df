"""The transfer feed: lines of CSV files that arrive in a folder go to the topic as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnflow.sources.topic import line_messages


def kafka_sink(servers: str, topic: str) -> dict[str, str]:
    """Options of a sink that writes messages to a Kafka topic."""
    return {"format": "kafka", "kafka.bootstrap.servers": servers, "topic": topic}


def start_feed(lines: DataFrame, sink: dict[str, str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each line of a stream of CSV files as one keyless message.

    ``sink`` has the sink's ``format`` and its options, such as :func:`kafka_sink` or a folder of
    Parquet files. The checkpoint remembers which files are published, so a restart goes on
    with the next ones. After a crash Kafka may get the last micro-batch twice; the
    Parquet sink does not.
    """
    options = {name: value for name, value in sink.items() if name != "format"}
    writer = line_messages(lines).writeStream.format(sink["format"]).options(**options)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
