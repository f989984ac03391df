"""Alerts on accounts that pay received money on within hours, nearly whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.operators.chains import HOUR, passes_on, passing_bands, payment_band
from txnflow.operators.parsing import parse_records_once, parse_transactions
from txnflow.operators.patterns import is_self, transfer_edges
from txnflow.schema import RECORD_ID, TYPED_SCHEMA
from txnflow.streaming.jobs import idempotent_batch_writer, state_partitions

#: Transfers that alerts can still come from, with the micro-batch that brought them.
SEEN = "topic string, partition int, offset long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_SCHEMA.fields) + ", batch long"


def pass_through_pairs(received: DataFrame, paid: DataFrame, hours: int = 6, least: int = 90) -> DataFrame:
    """Pairs of an incoming and an outgoing transfer of one account, from two tables of typed transfers.

    The payment is later by at most ``hours``, in the currency received, and ``least`` to 100 percent of
    the amount. The join's keys include bands of time and amount, so that a transfer
    of a busy account meets only the few that it may belong to.
    """
    at = F.unix_micros("Timestamp")
    incoming = received.where("Amount_Received > 0 and Receiving_Currency is not null").select(
        F.col("To_Bank").alias("bank"),
        F.col("To_Account").alias("account"),
        F.col("Receiving_Currency").alias("currency"),
        F.explode(passing_bands(at, F.col("Amount_Received"), hours, least)).alias("band"),
        F.col("Timestamp").alias("received_at"),
        F.col("Amount_Received").alias("amount_received"),
        F.col("partition").alias("in_partition"),
        F.col("offset").alias("in_offset"),
    )
    outgoing = paid.where("Amount_Paid > 0 and Payment_Currency is not null").select(
        F.col("From_Bank").alias("bank"),
        F.col("From_Account").alias("account"),
        F.col("Payment_Currency").alias("currency"),
        payment_band(at, F.col("Amount_Paid"), hours, least).alias("band"),
        F.col("Timestamp").alias("paid_at"),
        F.col("Amount_Paid").alias("amount_paid"),
        F.col("partition").alias("out_partition"),
        F.col("offset").alias("out_offset"),
    )
    near = passes_on(F.unix_micros("received_at"), F.col("amount_received"), F.unix_micros("paid_at"), F.col("amount_paid"), hours, least)
    return incoming.join(outgoing, ["bank", "account", "currency", "band"]).where(near).select(
        "bank", "account", "received_at", "paid_at", "currency", "amount_received", "amount_paid", "in_partition", "in_offset", "out_partition", "out_offset"
    )


def start_pass_through_alerts(
    records: DataFrame,
    alert_path: str,
    checkpoint: str,
    hours: int = 6,
    least: int = 90,
    trigger: dict | None = None,
    partitions: int | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """Append the pairs to a Parquet folder, each once, also across restarts.

    Transfers are kept as a table below ``checkpoint``, so pairs are found however late and in whatever order
    they arrive. A micro-batch is joined with itself and with the earlier transfers of its own time, give or take
    ``hours``. A retried one replaces what it wrote.
    """
    parse = parse_records_once if dedupe else parse_transactions
    keep, alert = idempotent_batch_writer(f"{checkpoint}/transfers"), idempotent_batch_writer(alert_path)

    def find(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = lambda: spark.read.schema(SEEN).parquet(f"{checkpoint}/transfers")
        rows = transfer_edges(parse(batch, keep=RECORD_ID), need_time=True).where(~is_self())
        old = None
        first, last = rows.agg(F.min(F.unix_micros("Timestamp")), F.max(F.unix_micros("Timestamp"))).first() if batch_id > 0 else (None, None)
        if first is not None:
            bounds = [F.timestamp_micros(F.lit(at)) for at in (first - hours * HOUR, last + hours * HOUR)]
            old = seen().where((F.col("batch") < batch_id) & F.col("Timestamp").between(*bounds))
            if dedupe:  # copies have the same time
                rows = rows.join(old.select(*RECORD_ID), list(RECORD_ID), "left_anti")
        keep(rows.select(*RECORD_ID, *TYPED_SCHEMA.names), batch_id)
        new = seen().where(F.col("batch") == batch_id)
        pairs = pass_through_pairs(new, new, hours, least)
        if old is not None:
            pairs = pairs.union(pass_through_pairs(new, old, hours, least)).union(pass_through_pairs(old, new, hours, least))
        alert(pairs, batch_id)

    writer = records.writeStream.foreachBatch(find).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    with state_partitions(records.sparkSession, partitions):
        return writer.start()
