"""Every version of the banks' daily totals, as transfers keep arriving.

``loads`` holds what each load added, ``records`` the ids of its records, and ``versions`` the
reports themselves, one folder per reported day. A load rewrites the days that its transfers belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date
from txnflow.operators.parsing import parse_records_once
from txnflow.schema import RECORD_ID
from txnflow.tables import has_data, stored

SUMS = ("transfers_out", "paid_out", "transfers_in", "received_in")
ADDED = "bank int, day date, arrived date, transfers_out long, paid_out decimal(25,2), transfers_in long, received_in decimal(25,2), load long"
RECORDS = "topic string, partition int, offset long, load long, arrived date"
VERSIONS = "bank int, day date, known_from date, known_to date, transfers_out long, paid_out decimal(25,2), transfers_in long, received_in decimal(25,2)"


class BankReports:
    """The versions of all reports, as Parquet below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if has_data(self.spark, path) else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, name: str, *by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{self.path}/{name}")

    def versions(self) -> DataFrame:
        """Totals of each bank and UTC day as they were known from one date until the next."""
        # the folders' column would come last
        return self._read("versions", VERSIONS).select("bank", "day", "known_from", "known_to", *SUMS)

    def load(self, records: DataFrame, load: int) -> None:
        """Add topic records; those that an earlier load held are left out.

        Loads may come in any order. One that failed is run again under its number with the same
        records. A record's copies share its broker time, so only ids that arrived on the same dates are compared.
        """
        typed = parse_records_once(records.withColumnRenamed("timestamp", "broker_time"), keep=(*RECORD_ID, "broker_time"))
        seen = self._read("records", RECORDS).where(F.col("load") != load).drop("load")
        new = typed.where(F.col("Timestamp").isNotNull()).withColumn("arrived", utc_date("broker_time")).join(seen, ["arrived", *RECORD_ID], "left_anti")
        new = stored(new.withColumn("load", F.lit(int(load)).cast("long")))
        side = lambda bank, out, paid, received: F.struct(
            F.col(bank).alias("bank"), F.lit(out).alias("transfers_out"), paid.alias("paid_out"), F.lit(1 - out).alias("transfers_in"), received.alias("received_in")
        )
        none = F.lit(None).cast("decimal(15,2)")
        sides = F.array(side("From_Bank", 1, F.col("Amount_Paid"), none), side("To_Bank", 0, none, F.col("Amount_Received")))
        each = new.select("load", "arrived", utc_date("Timestamp").alias("day"), F.inline(sides)).where(F.col("bank").isNotNull())
        self._write(new.select(*RECORD_ID, "load", "arrived"), "records", "load", "arrived")
        self._write(each.groupBy("bank", "day", "arrived", "load").agg(*_sums()), "loads", "load")
        self._report(each.select("day").distinct())

    def _report(self, days: DataFrame) -> None:
        """Write the versions of ``days`` from all loads."""
        added = self._read("loads", ADDED).join(F.broadcast(days), "day", "left_semi")
        order = Window.partitionBy("bank", "day").orderBy("arrived")
        so_far = [F.sum(c).over(order).cast("long" if c.startswith("transfers") else "decimal(25,2)").alias(c) for c in SUMS]
        daily = added.groupBy("bank", "day", "arrived").agg(*_sums())
        versions = daily.select("bank", "day", F.col("arrived").alias("known_from"), F.lead("arrived").over(order).alias("known_to"), *so_far)
        self._write(versions.hint("rebalance", "day"), "versions", "day")


def _sums() -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long" if c.startswith("transfers") else "decimal(25,2)").alias(c) for c in SUMS]
