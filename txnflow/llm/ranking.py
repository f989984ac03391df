"""Document quality learned from preference pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.sample import MAX_LABELLED, labelled_texts, sigmoid
from txnflow.llm.text import Block, blocks, mixed, run_hashes, shares_value, span_hashes
from txnflow.tables import stored

#: The score that a document at the quantile gets.
THRESHOLD = 0.7

_KINDS = {
    "upper": [range(65, 91)],
    "digits": [range(48, 58)],
    "stops": [b".!?"],
    "marks": [b"!\"'(),-./:;?[]_{}~+=@^`\\"],
    "symbols": [b"#*$%&|<>"],
}
FEATURES = (*_KINDS, "word_length", "words", "lines", "new_words", "next_equal", "repeated_words", "repeated_lines", "long_words")


def _features(block: Block) -> np.ndarray:
    """A row of shares and averages for each text; all 0 for one without words."""
    out = np.zeros((len(block), len(FEATURES)))
    words, rows = np.diff(block.word_offsets), block.row_of_word
    hashes = block.word_hashes()
    lengths = block.ends - block.starts
    by_row = lambda values: np.bincount(rows, values, len(block))
    n, chars = np.maximum(words, 1), np.maximum(by_row(lengths), 1)
    for k, parts in enumerate(_KINDS.values()):
        table = np.zeros(256, bool)
        table[[b for part in parts for b in part]] = True
        out[:, k] = np.sqrt(block.count(table[block.data]) / chars)
    runs = run_hashes(hashes, 5)
    whole = np.flatnonzero(rows[: len(runs)] == rows[len(rows) - len(runs) :])
    again = rows[whole][shares_value(rows[whole], runs[whole])]
    first = np.unique(mixed(hashes ^ mixed(rows.astype(np.uint64))), return_index=True)[1]
    equal = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))[: len(rows)]
    starts, ends = block.lines()
    owner = np.searchsorted(block.offsets[:-1], starts, "right") - 1
    lines = span_hashes(block.data, starts, ends)
    double = owner[(ends > starts) & shares_value(owner, lines)]
    n_lines = np.bincount(owner, minlength=len(block))
    out[:, len(_KINDS) :] = np.column_stack(
        (
            chars / n / 10,
            np.log1p(words) / 10,
            np.log1p(n_lines) / 10,
            np.bincount(rows[first], minlength=len(block)) / np.sqrt(n) / 10,
            np.sqrt(by_row(equal) / n),
            np.sqrt(np.bincount(again, minlength=len(block)) / n),
            np.sqrt(np.bincount(double, minlength=len(block)) / np.maximum(n_lines, 1)),
            np.sqrt(by_row(lengths > 20) / n),
        )
    )
    out[words == 0] = 0
    return out


@dataclass
class QualityModel:
    """Centre, scale and weight of each feature, the share of documents that fail, and the strengths' spread."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    quantile: float
    spread: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8) @ self.weights


def _feature_rows(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                values = pa.FixedSizeListArray.from_arrays(_features(block).ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_pydict({column: batch[column].slice(block.first, len(block)), "features": values})

    return run


def fit_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None, max_labelled: int = MAX_LABELLED, pairs: int = 8, rounds: int = 500, seed: int = 5
) -> QualityModel:
    """Learn from pairs of a good and a bad document; ``labels`` has doc_id and label.

    In the Bradley-Terry model the good one wins with the probability
    sigmoid(s1 - s0), where a document's strength s is linear in its features.
    So logistic loss on the feature differences gives the weights. Each bad
    document meets ``pairs`` good ones and the reverse. The ``quantile`` of all documents'
    strengths is the least that passes, by default at the share of bad labels. Without both
    labels all strengths are equal and all documents pass.
    """
    table = labelled_texts(docs, labels, max_labelled).mapInArrow(_feature_rows("label"), "label int, features array<double>").toArrow()
    label = table["label"].to_numpy()
    values = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES)) if len(label) else np.zeros((0, len(FEATURES)))
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES)), 0.0, 1.0)
    order = np.lexsort(values.T)  # rows arrive in any order; the pairs must not depend on it
    good, bad = (order[np.isin(order, x)] for x in (good, bad))
    centre, scale = values.mean(0), values.std(0) + 1e-3
    known = np.clip((values - centre) / scale, -8, 8)
    chance = np.random.default_rng(seed)
    first = np.concatenate((np.repeat(good, pairs), chance.choice(good, len(bad) * pairs)))
    second = np.concatenate((chance.choice(bad, len(good) * pairs), np.repeat(bad, pairs)))
    ahead = known[first] - known[second]
    weights = np.zeros(len(FEATURES))
    # Newton's method on the penalised loss
    for _ in range(25):
        chance_lost = 1 - sigmoid(ahead @ weights)
        slope = ahead.T @ chance_lost / len(ahead) - 1e-3 * weights
        curve = (ahead * (chance_lost * (1 - chance_lost))[:, None]).T @ ahead / len(ahead) + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    strength = known @ weights
    failed = len(bad) / len(label) if quantile is None else quantile
    return QualityModel(centre, scale, weights, float(failed), float(strength.std() / 4 + 1e-9))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` of each whole text, from 0 to 1; ``THRESHOLD`` and more from the model's quantile up.

    The quantile is taken over the strengths of all ``docs``, repeated rows included. Documents tied at it
    fail together, but all pass if none is stronger. Null and empty texts count as texts without words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(block.first, len(block)), "strength": model.strength(_features(block))})

    strengths = stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, strength double"))
    mark = strengths.agg(F.percentile_approx("strength", model.quantile, 100_000)).first()[0] or 0.0
    above = strengths.where(F.col("strength") > mark).agg(F.min("strength")).first()[0] if model.quantile else None
    least = mark if above is None else (mark + above) / 2
    ahead = (F.col("strength") - least) / model.spread
    odds = (1 - THRESHOLD) / THRESHOLD
    score = F.when(ahead >= 0, F.greatest(1 / (1 + odds * F.exp(-ahead)), F.lit(THRESHOLD))).otherwise(1 / (1 + odds * F.exp(F.least(-ahead, F.lit(500.0)))))
    return strengths.select("doc_id", score.alias("score"))
