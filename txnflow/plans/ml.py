"""Laundering scores: train on the lake, score CSV drops and the topic stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.operators.classifier import fit_laundering_model, score
from txnflow.functions.parse import type_transfer_columns
from txnflow.operators.parsing import parse_transactions
from txnflow.plans.batch import transfers
from txnflow.plans.loads import lines
from txnflow.plans.streams import _read_or_empty, record_stream
from txnflow.schema import TYPED_FIELDS
from txnflow.sources.topic import dedupe_records_stream
from txnflow.streaming.jobs import state_partitions
from txnflow.tables import work_dir


def train(spark: SparkSession, root: str, model_path: str) -> PipelineModel:
    """Fit the model on the labelled lake and save it."""
    model = fit_laundering_model(transfers(spark, root))
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def laundering_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every CSV line with its laundering score from a model trained on the lake."""
    out = out or work_dir(spark, "classifier")
    model = train(spark, root, f"{out}/model")
    text = lines(spark, root)
    fields = {c: F.col(c) for c in TYPED_FIELDS}
    both = text.select(*[F.col(c).alias(f"_t_{c}") for c in TYPED_FIELDS], *type_transfer_columns(fields))
    scored = score(model, both, [f"_t_{c}" for c in TYPED_FIELDS])
    return scored.select(*[F.col(f"_t_{c}").alias(c) for c in TYPED_FIELDS], "score")


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def stream_laundering_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score each topic record as it streams in; records without the fields to
    score get a null score.  The file sink and checkpoint score each record once."""
    out = out or work_dir(spark, "stream-scores")
    model = train(spark, root, f"{out}/model")
    recs = dedupe_records_stream(record_stream(spark, root))
    typed = parse_transactions(recs, keep=("partition", "offset"))
    scored = score(model, typed, ["partition", "offset", *TYPED_FIELDS])
    complete = (
        F.col("Timestamp").isNotNull()
        & F.col("From_Bank").isNotNull()
        & F.col("To_Bank").isNotNull()
        & F.col("From_Account").isNotNull()
        & F.col("To_Account").isNotNull()
        & F.col("Amount_Paid").isNotNull()
        & F.col("Amount_Received").isNotNull()
    )
    result = scored.select("partition", "offset", F.when(complete, F.col("score")).alias("score"))
    writer = (
        result.writeStream.format("parquet")
        .option("path", f"{out}/scores")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
    )
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        q = writer.start()
    q.awaitTermination()
    return _read_or_empty(spark, f"{out}/scores", SCORE_SCHEMA)
