"""The warehouse fact table, loaded idempotently per micro-batch.

``foreachBatch`` delivers a batch at least once, and fact keys may be null
or repeat, so an upsert on them is unsafe.  The load instead replaces every
row of the batch's ``batch_id``: delete, then append.

:class:`FactWarehouse` keeps the table as Parquet.  Whatever was stored at once is one
plain folder; each load since has a folder, however many batches it brought, and hides
earlier rows of their ids.  :class:`JdbcFactWarehouse` does the same
against a database table over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnflow.operators.joins import broadcast_if_small
from txnflow.schema import FACT_COLUMNS, FACT_SCHEMA
from txnflow.tables import has_data


class FactWarehouse:
    """Fact table stored as Parquet: ``stored`` rows, and ``loads`` since."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._next: int | None = None

    def replace_all(self, facts: DataFrame) -> None:
        """Write the whole table at once, into a warehouse without loads.

        Files then follow the rows' number, not that of the loads. To merge the loads of a warehouse
        that has many, write what it holds to a new one: ``FactWarehouse(spark, new).replace_all(old.read())``.
        """
        if has_data(self.spark, f"{self.path}/loads"):
            raise ValueError("the warehouse holds batches; write the table to a new folder")
        facts.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/stored")

    def load(self, facts: DataFrame) -> None:
        """Replace all rows of every ``batch_id`` present in ``facts``.

        Each call takes the next number, also after one that failed.
        """
        if self._next is None:
            last = self._loads().agg(F.max("load")).first()[0]
            self._next = 0 if last is None else last + 1
        number, self._next = self._next, self._next + 1
        facts.select(*FACT_COLUMNS).write.mode("append").parquet(f"{self.path}/loads/load={number}")

    def _part(self, name: str, schema: StructType = FACT_SCHEMA) -> DataFrame:
        path = f"{self.path}/{name}"
        if not has_data(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _loads(self) -> DataFrame:
        return self._part("loads", StructType([*FACT_SCHEMA.fields, StructField("load", LongType())]))

    def _last_loads(self) -> DataFrame:
        """The last load of each batch: one row for each batch."""
        return self._loads().groupBy(F.col("batch_id").alias("_batch")).agg(F.max("load").alias("_last"))

    def batches(self) -> DataFrame:
        """Rows of the batches loaded since the table was stored."""
        loads = self._loads()
        if loads.select("load").distinct().count() < 2:
            return loads.select(*FACT_COLUMNS)
        last = broadcast_if_small(self._last_loads())
        return loads.join(last, (F.col("batch_id") == F.col("_batch")) & (F.col("load") == F.col("_last")), "left_semi").select(*FACT_COLUMNS)

    def read(self) -> DataFrame:
        loaded = broadcast_if_small(self._last_loads())
        old = self._part("stored")
        return old.join(loaded, old["batch_id"] == loaded["_batch"], "left_anti").union(self.batches())

    def max_batch_id(self) -> int | None:
        """Largest stored ``batch_id``."""
        return self._part("stored").select("batch_id").union(self._loads().select("batch_id")).agg(F.max("batch_id")).first()[0]


class JdbcFactWarehouse:
    """Fact table in a database reached over JDBC.

    The delete runs over one JDBC connection opened on the Spark driver
    through the JVM's ``DriverManager`` (Spark's JDBC writer has no delete);
    the append is Spark's parallel JDBC writer.  Readers may see a batch
    half-written.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def _connect(self):
        """A JDBC connection, with the driver class registered if one is named."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _execute(self, sql: str, params: list[int]) -> None:
        conn = self._connect()
        try:
            stmt = conn.prepareStatement(sql)
            try:
                for i, p in enumerate(params, start=1):
                    stmt.setLong(i, int(p))
                stmt.executeUpdate()
            finally:
                stmt.close()
        finally:
            conn.close()

    def table_exists(self) -> bool:
        """Whether the database has the table; a name like ``public.facts`` is sought in that schema."""
        schema, _, table = self.table.replace('"', "").rpartition(".")
        conn = self._connect()
        try:
            meta = conn.getMetaData()
            for case in (str, str.upper, str.lower):
                if meta.getTables(None, case(schema.rpartition(".")[2]) or None, case(table), None).next():
                    return True
            return False
        finally:
            conn.close()

    def max_batch_id(self) -> int | None:
        """Largest stored ``batch_id``, found by the database."""
        if not self.table_exists():
            return None
        return self._query(f'SELECT MAX("batch_id") AS top FROM {self.table}').first()["top"]

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, query=sql, **self.properties).load()

    def _append(self, facts: DataFrame, batchsize: int) -> None:
        facts.write.jdbc(self.url, self.table, mode="append", properties=self.properties | {"batchsize": str(batchsize)})

    def load(self, facts: DataFrame, num_partitions: int | None = None, batchsize: int = 10000) -> None:
        """Delete the rows of every ``batch_id`` in ``facts``, then append ``facts``.

        The ids are read one partition at a time and deleted one by one: a
        stream's micro-batch has one, a backfill few.
        """
        if self.table_exists():
            for row in facts.select("batch_id").distinct().toLocalIterator():
                self._execute(f'DELETE FROM {self.table} WHERE "batch_id" = ?', [row["batch_id"]])
        out = facts.select(*FACT_COLUMNS)
        if num_partitions is not None:
            out = out.coalesce(num_partitions)
        self._append(out, batchsize)

    def read(self) -> DataFrame:
        props = dict(self.properties)
        props["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(self.url, self.table, properties=props)
