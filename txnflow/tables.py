"""Where tables live and where jobs keep their working state.

A dataset root holds one Parquet table per name (``<root>/<name>.parquet``).
Jobs that need durable scratch space (stream checkpoints, written
intermediate tables, lineage cuts) take it under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that a lost executor never
loses state that lived on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRANSFER_ARCHIVE = "transfer_archive"
TRANSFER_MESSAGES = "transfer_messages"
TRANSFER_LINES = "transfer_lines"
ACCOUNT_TOTAL_LINES = "account_total_lines"
FACT_BATCHES = "fact_batches"
WAREHOUSE_FACTS = "warehouse_facts"
CURRENCY_RATES = "currency_rates"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of a dataset root; an explicit schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``.

    Only a local session without the setting gets a private temporary folder,
    which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="txnflow-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/txnflow/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/txnflow/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared root and read it back.

    Cuts the lineage like :func:`cut_lineage`. Later reads take only the columns
    they use, and small files share a task, where a checkpoint keeps one task for
    each partition that wrote it. Rows may come back in another order.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can list a local folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds a readable ``fmt`` dataset (a missing or empty
    folder does not)."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


__all__ = [
    "TRANSFER_ARCHIVE",
    "TRANSFER_MESSAGES",
    "TRANSFER_LINES",
    "ACCOUNT_TOTAL_LINES",
    "FACT_BATCHES",
    "WAREHOUSE_FACTS",
    "CURRENCY_RATES",
    "table_path",
    "read_table",
    "shared_root",
    "work_dir",
    "ensure_checkpoint_dir",
    "cut_lineage",
    "stored",
    "has_data",
    "local_path",
]
