"""A linear toxicity classifier over character n-grams, scaled by naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnflow.llm.sample import MAX_LABELLED, labelled_texts, sigmoid, summed
from txnflow.llm.text import FOLDED, SPACE, Block, blocks
from txnflow.tables import stored

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: n-grams that get a weight: those that tell the classes apart most surely.
FEATURES = 2048

_CODES = np.where(SPACE, FOLDED[32], FOLDED)


def _grams(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of the different n-grams of each text; only ``wanted`` buckets if given.

    Letters A-Z count as a-z, white space as one kind of character, and each
    text as if it began with a space.
    """
    space = np.array([32], np.uint8)
    data = np.insert(block.data, block.offsets[:-1], space) if len(block) else block.data
    offsets = block.offsets + np.arange(len(block) + 1)
    codes = _CODES[data]
    rows, buckets = [], []
    sums = np.zeros(len(codes), np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        sums = sums[: len(codes) - size + 1] * step + codes[size - 1 :]
        if size not in SIZES:
            continue
        bucket = ((sums ^ (sums >> np.uint64(29))) * step >> np.uint64(46)).astype(np.int64)
        at = np.flatnonzero(wanted[bucket]) if wanted is not None else np.arange(len(bucket))
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[row + 1]
        rows.append(row[inside])
        buckets.append(bucket[at[inside]])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.sort(np.concatenate(rows) * BUCKETS + np.concatenate(buckets))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """A weight for each n-gram bucket, 0 for most, and a constant."""

    weights: np.ndarray
    bias: float


def _class_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """By label, in how many documents each bucket occurs; the last column counts documents."""
    out = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block in blocks(batch["text"]):
            rows, buckets = _grams(block)
            mine = labels[block.first : block.first + len(block)]
            for label in (0, 1):
                out[label, :BUCKETS] += np.bincount(buckets[mine[rows] == label], minlength=BUCKETS)
                out[label, BUCKETS] += (mine == label).sum()
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, rounds: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on up to ``max_labelled`` labelled documents; ``labels`` has doc_id and label.

    Each n-gram that a document holds gives the feature log(p1 / p0), the
    ratio of its smoothed shares of toxic and other documents. Logistic
    regression weighs those features. Without both labels the model knows no
    n-gram and gives everything the smoothed share of toxic labels. N-grams that tell the classes apart
    equally well are taken in the order of their buckets. Repeated documents count each time.
    """
    # stored, as it is read twice and has far fewer parts than all documents
    texts = stored(labelled_texts(docs, labels, max_labelled))
    counts = summed(texts, _class_counts, np.zeros((2, BUCKETS + 1), np.int64))
    found, sizes = counts[:, :BUCKETS] + 1.0, counts[:, BUCKETS] + 2.0
    model = ToxicityModel(np.zeros(BUCKETS), float(np.log((sizes[1] - 1) / (sizes[0] - 1))))
    if counts[:, BUCKETS].min() == 0:
        return model
    ratio = np.log(found[1] / sizes[1]) - np.log(found[0] / sizes[0])
    sure = np.abs(ratio) / np.sqrt((1 / found).sum(0))
    chosen = np.sort(np.argsort(-sure, kind="stable")[:FEATURES])
    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                rows, buckets = _grams(block, wanted)
                ends = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.searchsorted(chosen, buckets).astype(np.int16))
                yield pa.RecordBatch.from_pydict({"label": batch["label"].slice(block.first, len(block)), "held": lists})

    table = texts.mapInArrow(features, "label int, held array<short>").toArrow()
    held = table["held"].combine_chunks()
    labels_, columns = table["label"].to_numpy().astype(float), held.flatten().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(labels_)), pa.compute.list_value_length(held).to_numpy())
    values = ratio[chosen][columns]
    # accelerated gradient steps; the largest squared row norm bounds the curvature
    rate = 4 / (1 + np.bincount(rows, values**2, len(labels_)).mean() * 4)
    weights = ahead = np.zeros(len(chosen) + 1)
    for k in range(rounds):
        score = np.bincount(rows, values * ahead[columns], len(labels_)) + ahead[-1]
        error = (sigmoid(score) - labels_) / len(labels_)
        slope = np.append(np.bincount(columns, values * error[rows], len(chosen)), error.sum()) + penalty * np.append(ahead[:-1], 0)
        new = ahead - rate * slope
        ahead, weights = new + k / (k + 3) * (new - weights), new
    model.weights[chosen] = weights[:-1] * ratio[chosen]
    model.bias = float(weights[-1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score``, the probability that the whole text is toxic.

    Null and empty texts have no n-gram and get the constant's score. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            for block in blocks(batch["text"]):
                rows, buckets = _grams(block, weights != 0)
                score = sigmoid(np.bincount(rows, weights[buckets], len(block)) + bias)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(block.first, len(block)), "score": score})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
