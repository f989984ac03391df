"""The laundering model ranks labelled CSV lines well."""

from pyspark.sql import functions as F

from txnflow.functions.parse import type_transfer_columns
from txnflow.operators.classifier import fit_laundering_model, roc_auc, score
from txnflow.schema import LINE_SCHEMA, TYPED_FIELDS, TYPED_SCHEMA
from txnflow.tables import read_table


def test_auc_on_csv_lines(spark, sf001, scratch):
    model = fit_laundering_model(read_table(spark, sf001, "transfer_archive", TYPED_SCHEMA))
    model.write().overwrite().save(f"{scratch}/model")
    lines = read_table(spark, sf001, "transfer_lines", LINE_SCHEMA)
    typed = lines.select(F.col("Is_Laundering").alias("_label_text"), *type_transfer_columns({c: F.col(c) for c in TYPED_FIELDS}))
    scored = score(model, typed, ["_label_text"])
    assert scored.count() == lines.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    labelled = scored.where(F.col("_label_text").isin("0", "1")).withColumn("label", F.col("_label_text").cast("double"))
    assert roc_auc(labelled) >= 0.80
