"""A laundering-risk model learned from the labelled lake.

Features come from the transfer fields only (hour of day, size of the
amounts, payment format, whether currencies or banks match) so that
accounts never seen in training can be scored.  Hour and amount size enter
as one-hot buckets, so a linear model can learn that night hours or large
amounts are risky without a fixed shape.  The model is Spark ML's logistic
regression with class weights (labels are rare): a few distributed L-BFGS
passes to train, and a row-wise transform to score, on batch and streaming
input alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.time import utc_hour_of_day

NUMERIC_FEATURES = ("amount_gap", "same_currency", "same_bank", "self_transfer")
BUCKETS = ("hour_bucket", "paid_bucket", "received_bucket")


def _log_amount(c: str) -> F.Column:
    return F.coalesce(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))), F.lit(-1.0))


def _size_bucket(c: str) -> F.Column:
    # half-steps of log(1 + amount); 0 when the amount is missing
    return (F.floor(_log_amount(c) * 2) + 2).cast("int")


def transfer_features(typed: DataFrame) -> DataFrame:
    """Add model inputs to typed transfers; missing values get their own bucket."""
    return typed.select(
        "*",
        (F.coalesce(utc_hour_of_day("Timestamp"), F.lit(-1)) + 1).cast("int").alias("hour_bucket"),
        _size_bucket("Amount_Paid").alias("paid_bucket"),
        _size_bucket("Amount_Received").alias("received_bucket"),
        (_log_amount("Amount_Received") - _log_amount("Amount_Paid")).alias("amount_gap"),
        F.coalesce((F.col("Payment_Currency") == F.col("Receiving_Currency")).cast("double"), F.lit(-1.0)).alias("same_currency"),
        F.coalesce((F.col("From_Bank") == F.col("To_Bank")).cast("double"), F.lit(-1.0)).alias("same_bank"),
        F.coalesce(
            ((F.col("From_Bank") == F.col("To_Bank")) & (F.col("From_Account") == F.col("To_Account"))).cast("double"),
            F.lit(-1.0),
        ).alias("self_transfer"),
        F.coalesce(F.col("Payment_Format"), F.lit("<none>")).alias("format"),
    )


def build_pipeline(reg: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCol="format", outputCol="format_idx", handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=["format_idx", *BUCKETS],
        outputCols=["format_vec", *[f"{b}_vec" for b in BUCKETS]],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["format_vec", *[f"{b}_vec" for b in BUCKETS], *NUMERIC_FEATURES], outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", regParam=reg)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_laundering_model(typed: DataFrame) -> PipelineModel:
    """Train on rows with a known label, weighting the rare positives up to
    balance the classes; returns the fitted pipeline."""
    labelled = transfer_features(typed.where(F.col("Is_Laundering").isNotNull())).withColumn(
        "label", F.col("Is_Laundering").cast("double")
    )
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    up = neg / pos if pos else 1.0
    weighted = labelled.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(up)).otherwise(F.lit(1.0)))
    return build_pipeline().fit(weighted)


def score(model: PipelineModel, typed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score``, the model's probability of laundering."""
    scored = model.transform(transfer_features(typed))
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"))


def roc_auc(scored: DataFrame, label: str = "label", score_col: str = "score") -> float:
    """Area under the ROC curve from ranks (ties averaged), as one aggregate."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label).cast("double"))))
