"""Stream jobs drained over the topic table equal their batch definitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from txnflow.operators.windows import fact_rows, hourly_pair_counts
from txnflow.plans import loads, ml
from txnflow.schema import RECORD_SCHEMA, TYPED_FIELDS
from txnflow.tables import read_table


def ms(df, cols):
    return sorted(spark_rows(df, cols), key=repr)


def test_classifier_job(spark, sf001):
    got = ml.laundering_classifier(spark, sf001)
    lines = read_table(spark, sf001, "transfer_lines")
    assert ms(got, list(TYPED_FIELDS)) == ms(lines, list(TYPED_FIELDS))
    from txnflow.operators.classifier import roc_auc

    lab = got.where(F.col("Is_Laundering").isin("0", "1")).withColumn("label", F.col("Is_Laundering").cast("double"))
    assert roc_auc(lab) >= 0.80


def records_py(spark, root):
    recs = read_table(spark, root, "transfer_messages", RECORD_SCHEMA).dropDuplicates(["topic", "partition", "offset"])
    return [(r["partition"], r["offset"], r["timestamp"], bytes(r["value"])) for r in recs.collect()]
