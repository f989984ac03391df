"""Exact order statistics when one group holds most of the rows."""

import math
import random

from pyspark.sql import functions as F

from txnflow.operators.quantiles import kth_smallest


def test_hot_group_is_spread_and_exact(spark):
    rnd = random.Random(5)
    # made-up values for the test: group 1 holds 90% of the rows, with repeats
    rows = [(1, rnd.randint(0, 2000)) for _ in range(9000)] + [(g, rnd.randint(0, 50)) for g in range(2, 12) for _ in range(100)]
    rows += [(None, 3), (None, 1)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(8)
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    k = spark.createDataFrame([(g, math.ceil(len(vs) / 2)) for g, vs in groups.items()], "g int, k long")
    got = {r["g"]: r["kth"] for r in kth_smallest(df, ["g"], "v", k).collect()}
    want = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == want

    counted = df.groupBy("g", "v").count()
    spread = counted.repartitionByRange(8, F.col("g").asc_nulls_first(), "v").withColumn("p", F.spark_partition_id())
    assert spread.where("g = 1").select("p").distinct().count() > 1


def test_extremes(spark):
    df = spark.createDataFrame([(1, v) for v in (5, 3, 3, 9)], "g int, v int")
    for k, want in ((1, 3), (2, 3), (3, 5), (4, 9)):
        ks = spark.createDataFrame([(1, k)], "g int, k long")
        assert kth_smallest(df, ["g"], "v", ks).first()["kth"] == want
