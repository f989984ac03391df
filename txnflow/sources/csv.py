"""CSV drops of transfers: eleven text columns by position, a header per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.schema import LINE_SCHEMA, TYPED_FIELDS


def read_transfer_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files by position into eleven text columns; no inference.

    The first line of every file is a header and is skipped, whatever it
    says.  Short lines are padded with nulls, surplus fields are dropped and
    an empty field reads as null.  Large files are split over many tasks;
    only when quoted fields span lines must ``multiline`` be set, which
    reads each file in one task.
    """
    return (
        spark.read.schema(LINE_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )


def read_transfer_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new CSV files of a drop folder as they arrive."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("header", "true").option("mode", "PERMISSIVE")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def write_transfer_csv(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write text transfer columns as CSV with a header line in every file.

    Values are written as they are: no trimming, quoting only where needed,
    and null and empty fields both as an empty field.
    """
    (
        lines.select(*TYPED_FIELDS)
        .write.mode(mode)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
