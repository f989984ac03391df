"""Bounded training samples and sums over whole tables for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
MAX_LABELLED = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Texts with a 0/1 ``label`` for up to ``max_labelled`` labelled documents.

    ``labels`` has doc_id and label; rows without either are left out, and of
    several labels the largest counts. The choice goes by a hash of the id and
    is the same in every run. The bound makes the broadcast safe.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def summed(df: DataFrame, vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray], empty: np.ndarray | None = None) -> np.ndarray | None:
    """Add up one array per partition, in a tree, so that the driver gets few; ``empty`` if there is no partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = vector(batches)
        yield pa.RecordBatch.from_pydict({"kind": [f"{out.dtype.str} {out.shape}"], "sums": [out.tobytes()]})

    def array(row) -> np.ndarray:
        kind, _, shape = row["kind"].partition(" ")
        return np.frombuffer(row["sums"], kind).reshape([int(n) for n in shape.strip("(,)").split(",")])

    parts = df.mapInArrow(run, "kind string, sums binary").rdd.map(array)
    return parts.treeReduce(np.add) if parts.getNumPartitions() else empty


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
