"""Helpers that drop made-up topic records into a folder, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from txnflow.schema import RECORD_SCHEMA

BASE = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def message(ts: str | None, fb="010", fa="A1", tb="020", ta="B1", paid="1.00") -> bytes:
    # made-up transfer for the test
    return json.dumps(
        {
            "Timestamp": ts,
            "From Bank": fb,
            "From Account": fa,
            "To Bank": tb,
            "To Account": ta,
            "Amount Received": paid,
            "Receiving Currency": "Euro",
            "Amount Paid": paid,
            "Payment Currency": "Euro",
            "Payment Format": "Wire",
            "Is Laundering": "0",
        }
    ).encode()


class Topic:
    """A folder of record files; each ``drop`` is one file, newer than the last."""

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path
        self.offset = 0
        self.n = 0
        os.makedirs(path, exist_ok=True)

    def drop(self, values: list[bytes], repeat: list[int] = ()) -> list[tuple]:
        rows = []
        for v in values:
            rows.append((0, self.offset, BASE + dt.timedelta(seconds=self.offset), 0, "t", None, bytearray(v)))
            self.offset += 1
        for i in repeat:
            rows.append(rows[i])
        df = self.spark.createDataFrame(rows, RECORD_SCHEMA)
        tmp = f"{self.path}-staging-{self.n}"
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(self.path, f"part-{self.n:05d}.parquet")
        os.replace(os.path.join(tmp, name), target)
        stamp = time.time() + self.n
        os.utime(target, (stamp, stamp))
        self.n += 1
        return rows
