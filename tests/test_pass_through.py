"""Pass-through alerts and the transfer feed, across micro-batches and restarts."""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal
from txnflow.schema import LINE_SCHEMA, WIRE_FIELDS
from txnflow.sources.csv import read_transfer_csv_stream, write_transfer_csv
from txnflow.streaming.feed import start_feed
from txnflow.tables import read_table


def _pairs(rows):
    """Pairs of transfers (partition, offset, typed columns...) by trying all within an account."""
    valid = [r for r in rows if None not in r[2:7] and r[4] and r[6] and (r[3], r[4]) != (r[5], r[6])]
    paid = {}
    for r in valid:
        paid.setdefault((r[3], r[4], r[10]), []).append(r)
    for a in valid:
        for b in paid.get((a[5], a[6], a[8]), []) if a[8] is not None and a[7] is not None and a[7] > 0 else []:
            if b[9] is not None and dt.timedelta(0) < b[2] - a[2] <= dt.timedelta(hours=6) and a[7] * Decimal("0.9") <= b[9] <= a[7]:
                yield a[5], a[6], a[2], b[2], a[8], a[7], b[9], a[0], a[1], b[0], b[1]


def test_feed_publishes_each_line_once(spark, odd, scratch):
    lines = read_table(spark, odd, "transfer_lines", LINE_SCHEMA)
    for part in (lines.limit(300), lines.limit(50), None):
        if part is not None:
            write_transfer_csv(part, f"{scratch}/drop", mode="append")
        sink = {"format": "parquet", "path": f"{scratch}/topic"}
        start_feed(read_transfer_csv_stream(spark, f"{scratch}/drop"), sink, f"{scratch}/ck").awaitTermination()
    sent = [tuple(json.loads(r["value"]).items()) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    want = [tuple((name, value or None) for name, value in zip(WIRE_FIELDS, r)) for part in (300, 50) for r in lines.limit(part).collect()]
    assert Counter(sent) == Counter(want)
