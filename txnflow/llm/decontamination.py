"""Benchmark passages in training documents, by latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.rows import row_key, without_keys
from txnflow.llm.sample import summed
from txnflow.llm.text import FOLDED, Block, blocks

BUCKETS = 1 << 18
#: Benchmark items, and characters in them, that are searched for in one pass over the documents.
ITEMS = 2_000
ITEM_CHARS = 1 << 19
#: Passages that share a latent space, and its dimensions.
SPACE_PASSAGES, RANK = 256, 128
#: Passage lengths in words; each item is compared with passages of about its own length.
LENGTHS = (8, 16, 32, 64)
#: Least cosine of a candidate, and least share of its weight in words that the space knows. Items with
#: two fifths of their words replaced, the rarest ones first, still reach both.
MIN_COSINE, MIN_KNOWN = 0.55, 0.25
#: Passages that are placed in a latent space at a time.
PIECE = 8192
#: Share of an item's words that a document must hold in order, with its answer and without.
MIN_SHARE, MIN_SHARE_ALONE = 0.6, 0.8

_PLAIN = FOLDED.copy()
_PLAIN[list(b".,;:!?\"'()")] = 0


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def document_counts(docs: DataFrame) -> np.ndarray:
    """In how many of all documents each word bucket occurs; the last entry counts documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            out[BUCKETS] += len(batch)
            for block in blocks(batch["text"]):
                pairs = np.sort(block.row_of_word * BUCKETS + _buckets(block.word_hashes(_PLAIN)))
                pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
                out[:BUCKETS] += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        return out

    return summed(docs.select("text"), count)


@dataclass
class Space:
    """A latent space: the row of each word bucket in ``words`` (-1 for none), the
    weighed words' vectors with a last one of zeros, and for each length the passages' items and vectors of length 1."""

    place: np.ndarray
    words: np.ndarray
    passages: dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass
class Items:
    """Benchmark items of one pass, their latent spaces and what the search needs."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    weights: np.ndarray
    spaces: list[Space]


def _passages(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Passages of an item with the nearest of ``LENGTHS``; long items give several."""
    length = min(LENGTHS, key=lambda n: abs(np.log(n / max(len(words), 1))))
    if len(words) <= LENGTHS[-1] * 3 // 2:
        yield length, words
    else:
        for first in range(0, len(words) - length // 2, length // 2):
            yield length, words[first : first + length]


def _right_vectors(passages: DataFrame, width: int, rank: int, rounds: int = 3, seed: int = 3) -> np.ndarray:
    """Leading right singular vectors of a sparse matrix over their values, by randomised iteration.

    ``passages`` has a row of the matrix in each row: columns and values. Each
    round multiplies the matrix and its transpose by a thin basis, summed over
    the partitions.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros_like(shared.value)
            for batch in batches:
                for columns, values in zip(batch["columns"], batch["values"]):
                    at, x = columns.values.to_numpy(), values.values.to_numpy()
                    out[at] += np.outer(x, x @ shared.value[at])
            return out

        return summed(passages, run)

    basis = np.random.default_rng(seed).standard_normal((width, min(rank, width)))
    for _ in range(rounds):
        basis = np.linalg.qr(product(np.linalg.qr(basis)[0]))[0]
    inner = basis.T @ product(basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    sure = values > values.max(initial=0) * 1e-3
    return basis @ turn[:, sure] / np.sqrt(values[sure])


def _latent_space(spark, cut: Sequence[tuple[int, int, np.ndarray]], weights: np.ndarray, rank: int) -> Space:
    """The space of the ``rank`` strongest patterns of words in passages (item, length, words).

    All patterns count alike in it, so that what most passages of a language share does not make them
    near. Vectors are scaled to length 1 within the space: a verbatim copy has cosine 1 there, however many passages there are.
    """
    known = np.unique(_buckets(np.concatenate([part for _, _, part in cut])))
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    sparse = []
    for _, _, part in cut:
        at, n = np.unique(place[_buckets(part)], return_counts=True)
        value = n * weights[known[at]]
        sparse.append((at.tolist(), (value / np.linalg.norm(value)).tolist()))
    space = _right_vectors(spark.createDataFrame(sparse, "columns array<int>, values array<double>"), len(known), min(rank, len(cut)))
    vectors = np.array([np.asarray(x) @ space[np.asarray(at)] for at, x in sparse])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
    lengths, owners = np.array([n for _, n, _ in cut]), np.array([i for i, _, _ in cut])
    passages = {n: (owners[lengths == n], vectors[lengths == n].astype(np.float32)) for n in LENGTHS if (lengths == n).any()}
    words = np.vstack((space * weights[known, None], np.zeros((1, space.shape[1]))))
    return Space(place, words.astype(np.float32), passages)


def index_items(spark, rows: list, weights: np.ndarray, rank: int) -> Items:
    """Place benchmark rows (item_id, text, answer) in latent spaces of up to ``rank`` dimensions."""
    texts = pa.array([r["text"] for r in rows], pa.string())
    answers = pa.array([r["answer"] for r in rows], pa.string())

    def split(column: pa.Array) -> list[np.ndarray]:
        return [x for b in blocks(column) for x in np.split(b.word_hashes(_PLAIN), b.word_offsets[1:-1])]

    words, answers = split(texts), split(answers)
    # an item without an answer of its own is known by its last words
    answers = [a if len(a) else w[-3:] for a, w in zip(answers, words)]
    cut = [(i, length, part) for i, w in enumerate(words) if len(w) for length, part in _passages(w)]
    return Items([r["item_id"] for r in rows], words, answers, weights, [_latent_space(spark, part, weights, rank) for part in batched(cut, SPACE_PASSAGES)])


def common_subsequence(first: np.ndarray, second: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of places at a time."""
    masks: dict[int, int] = {}
    for k, word in enumerate(first.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(first)) - 1
    row = full
    for word in second.tolist():
        if word in masks:
            hit = row & masks[word]
            row = ((row + hit) | (row - hit)) & full
    return len(first) - row.bit_count()


def _near_passages(block: Block, hashes: np.ndarray, weights: np.ndarray, space: Space, min_cosine: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Text, item, first and last word and cosine of passages like an item's.

    A passage's vector is the sum of four quarters', which it shares with the passages around it.
    """
    buckets = _buckets(hashes)
    known = space.place[buckets]
    square = weights[buckets] ** 2
    total = np.concatenate(([0], np.cumsum(square)))
    held = np.concatenate(([0], np.cumsum(np.where(known >= 0, square, 0))))
    offsets = block.word_offsets
    for length, (owners, vectors) in space.passages.items():
        step = length // 4
        counts = np.maximum(-(-(np.diff(offsets) - length) // step), 0) + (np.diff(offsets) > 0)
        rows = np.repeat(np.arange(len(block)), counts)
        first = offsets[rows] + step * (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts))
        last = np.minimum(first + length, offsets[rows + 1])
        likely = held[last] - held[first] >= np.maximum(MIN_KNOWN * (total[last] - total[first]), 1e-9)
        for start in range(0, len(rows), PIECE):
            part = start + np.flatnonzero(likely[start : start + PIECE])
            if not len(part):
                continue
            # the quarters that passages share are summed once
            quarters = first[part, None] + step * np.arange(4)
            starts, at = np.unique(quarters, return_inverse=True)
            ends = offsets[np.minimum(np.searchsorted(offsets, starts, "right"), len(offsets) - 1)]
            sums = np.zeros((len(starts), space.words.shape[1]), np.float32)
            for k in range(step):
                sums += space.words[np.where(starts + k < ends, known[np.minimum(starts + k, len(known) - 1)], -1)]
            inside = (quarters < last[part, None]).astype(np.float32)
            latent = np.einsum("pq,pqd->pd", inside, sums[at.reshape(quarters.shape)])
            latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-12
            cosine = latent @ vectors.T
            for w, v in zip(*np.nonzero(cosine >= min_cosine)):
                yield int(rows[part[w]]), int(owners[v]), int(first[part[w]]), int(last[part[w]]), min(float(cosine[w, v]), 1.0)


def search_documents(docs: DataFrame, items: Items, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Documents that hold an item: key, item (its place), cosine, share and answer_found."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes = block.word_hashes(_PLAIN)
                best: dict[tuple[int, int], tuple] = {}
                tried = set()
                near_passages = (_near_passages(block, hashes, items.weights, space, min_cosine) for space in items.spaces)
                for row, item, first, last, cosine in chain.from_iterable(near_passages):
                    words, reach = items.words[item], len(items.words[item])
                    low = max(int(block.word_offsets[row]), first - reach // 2)
                    low -= (low - int(block.word_offsets[row])) % max(reach // 4, 1)
                    if (row, item, low) in tried:
                        continue
                    tried.add((row, item, low))
                    near = hashes[low : min(int(block.word_offsets[row + 1]), last + reach)]
                    share = common_subsequence(words, near) / reach
                    answer = items.answers[item]
                    found = common_subsequence(answer, near) == len(answer)
                    if share >= (MIN_SHARE if found else MIN_SHARE_ALONE):
                        best[row, item] = max(best.get((row, item), (0.0,)), (share, cosine, found))
                rows = [r for r, _ in best]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].take(pa.array([block.first + r for r in rows], pa.int64())),
                        "key": batch["key"].take(pa.array([block.first + r for r in rows], pa.int64())),
                        "item": pa.array([i for _, i in best], pa.int32()),
                        "share": pa.array([x[0] for x in best.values()], pa.float64()),
                        "cosine": pa.array([x[1] for x in best.values()], pa.float64()),
                        "answer_found": pa.array([x[2] for x in best.values()], pa.bool_()),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "key", "text").mapInArrow(run, f"doc_id {kind}, key long, item int, share double, cosine double, answer_found boolean")


def _passes(rows: Iterable, most: int) -> Iterator[list]:
    """Cut benchmark rows into lists of at most ``most`` rows and about ``ITEM_CHARS`` characters."""
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += len(row["text"] or "")
        if len(part) == most or chars >= ITEM_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK, items_per_pass: int = ITEMS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, also reworded.

    Words weigh by how few of all documents have them. The strongest patterns of words in the
    benchmark's passages span latent spaces of up to ``rank`` dimensions; passages of every
    document whose cosine with an item's is high there are candidates. A candidate
    counts if it has most of the item's words in the item's order, and the
    answer's too unless nearly all of the item is there. The ``answer`` column
    of ``benchmark`` is optional; an item's last three words stand in for it.

    Returns doc_id, key, item_id, share, cosine and answer_found. Large benchmarks
    take one pass over the documents for each ``items_per_pass`` items, or fewer long ones. Items and
    documents without words match nothing. Repeated rows, and items with equal texts, match alike, each on its own.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", row_key(docs).alias("key"), "text")
    counts = document_counts(docs)
    held = np.zeros(BUCKETS + 1) if counts is None else counts
    # damped, so that an item whose rarest words changed is still known by the others
    weights = (1 + np.log((2.0 + held[BUCKETS]) / (1.0 + held[:BUCKETS]))) ** 0.75
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    kind = benchmark.schema["item_id"].dataType
    out = None
    for rows in _passes(benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator(), items_per_pass):
        items = index_items(spark, rows, weights, rank)
        ids = F.array(*[F.lit(x).cast(kind) for x in items.ids])
        found = search_documents(texts, items).withColumn("item_id", F.get(ids, F.col("item")))
        out = found if out is None else out.union(found)
    if out is None:
        out = texts.select("doc_id", "key", F.lit(None).cast(kind).alias("item_id"), *[F.lit(0.0).alias(c) for c in ("share", "cosine")], F.lit(False).alias("answer_found")).limit(0)
    return out.select("doc_id", "key", "item_id", "share", "cosine", "answer_found")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all columns."""
    return without_keys(docs, find_leaks(docs, benchmark))
