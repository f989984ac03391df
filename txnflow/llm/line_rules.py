"""Rules on the quality of documents: own counts and lines that a host repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.rows import row_key
from txnflow.llm.text import FOLDED, Block, blocks, covered, mixed, run_hashes, shares_value, span_hashes
from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import cut_lineage, stored

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate when more documents of its host hold it than both of these allow.
LINE_DOCUMENTS = 5
LINE_SHARE = 0.01
#: A document is depleted when less than this share of its word characters is left.
LEFT_SHARE = 0.2

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _counts(block: Block) -> dict[str, np.ndarray]:
    words, offsets = block.word_hashes(), block.word_offsets
    rows = block.row_of_word
    runs = run_hashes(words, REPEAT_WINDOW)
    inside = np.flatnonzero(rows[: len(runs)] == rows[len(rows) - len(runs) :])
    again = inside[shares_value(rows[inside], runs[inside])]
    flags = np.concatenate(([0], np.cumsum(covered(again, REPEAT_WINDOW, len(words)))))
    starts, ends = block.lines()
    full = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[full], ends[full]
    owner = np.searchsorted(block.offsets, starts, "right") - 1
    first = np.unique(mixed(span_hashes(block.data, starts, ends) ^ mixed(owner.astype(np.uint64))), return_index=True)[1]
    total = np.bincount(owner, minlength=len(block))
    letters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    spans = np.concatenate(([0], np.cumsum(letters[block.ends] - letters[block.starts])))
    return {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(spans[offsets]),
        "n_symbols": block.count(_SYMBOLS[block.data]),
        "n_dup_lines": total - np.bincount(owner[first], minlength=len(block)),
        "n_repeat_words": np.diff(flags[offsets]),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            ids = batch.select(["doc_id", "key"]).slice(block.first, len(block))
            yield pa.RecordBatch.from_pydict({"doc_id": ids["doc_id"], "key": ids["key"]} | _counts(block))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and
    words in 8-word runs that the text holds more than once."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in ("key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return docs.select("doc_id", row_key(docs).alias("key"), "text").mapInArrow(_count_batches, f"doc_id {kind}, {longs}")


def _host_lines(block: Block, hosts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first byte, hash (of host and lower-case words) and word characters
    of each line that has words."""
    words = block.word_hashes(FOLDED)
    starts, _ = block.lines()
    begin = np.searchsorted(block.starts, starts)
    size = np.diff(np.append(begin, len(words)))
    full = size > 0
    begin, size, starts = begin[full], size[full], starts[full]
    owner = np.searchsorted(block.offsets, starts, "right") - 1
    if not len(begin):
        return owner, starts, np.zeros(0, np.uint64), starts
    place = np.arange(len(words)) - np.repeat(begin, size)
    lines = np.add.reduceat(mixed(words + place.astype(np.uint64)), begin)
    letters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    chars = np.add.reduceat(letters[block.ends] - letters[block.starts], begin)
    return owner, starts, mixed(lines ^ hosts.view(np.uint64)[owner]), chars


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct line of a text: its host and line as one hash,
    the text's hash and the word characters in all such lines."""
    for batch in batches:
        for block in blocks(batch["text"]):
            part = {c: batch[c].slice(block.first, len(block)).to_numpy() for c in ("host", "key", "content")}
            owner, _, lines, chars = _host_lines(block, part["host"])
            if not len(lines):
                continue
            _, first, where = np.unique(mixed(lines ^ mixed(owner.astype(np.uint64))), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "line": lines[first].view(np.int64),
                    "key": part["key"][owner[first]],
                    "content": part["content"][owner[first]],
                    "host": part["host"][owner[first]],
                    "chars": np.bincount(where, chars).astype(np.int64),
                }
            )


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines whose hashes are in ``_lines`` out of ``text``."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        marked = np.flatnonzero(batch["_lines"].is_valid().to_numpy(zero_copy_only=False))
        part = batch.take(pa.array(marked, pa.int64()))
        for block in blocks(part["text"]):
            owner, starts, lines, _ = _host_lines(block, part["_host"].slice(block.first, len(block)).to_numpy())
            bounds = np.searchsorted(owner, np.arange(len(block) + 1))
            for k in range(len(block)):
                own = slice(bounds[k], bounds[k + 1])
                gone = np.isin(lines[own].view(np.int64), part["_lines"][block.first + k].values.to_numpy())
                cut = set((starts[own][gone] - block.offsets[k]).tolist())
                at, left = 0, []
                for line in block.data[block.offsets[k] : block.offsets[k + 1]].tobytes().split(b"\n"):
                    if at not in cut:
                        left.append(line)
                    at += len(line) + 1
                texts[marked[block.first + k]] = b"\n".join(left).decode()
        names = [c for c in batch.schema.names if c not in ("_lines", "_host")]
        yield pa.RecordBatch.from_arrays([pa.array(texts, batch["text"].type) if c == "text" else batch[c] for c in names], names)


def _host(docs: DataFrame, column: str) -> Column:
    return F.xxhash64(docs[column], docs[column].isNull())


def boilerplate_lines(docs: DataFrame, host_column: str, min_documents: int, share: float) -> DataFrame:
    """The lines of each document (by ``key``) that are over the limits of its
    host: their hashes, ``common_lines``, and their word characters, ``common_chars``.

    Lines compare by their lower-case words. Equal texts count as one
    document, so that copies do not make each other's lines boilerplate.
    """
    rows = docs.select("text", row_key(docs).alias("key"), F.xxhash64(docs["text"]).alias("content"), _host(docs, host_column).alias("host"))
    lines = rows.mapInArrow(_line_batches, "line long, key long, content long, host long, chars long")
    sizes = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    common = (
        lines.select("line", "host", "content").distinct().groupBy("line", "host").agg(F.count("*").alias("n")).where(F.col("n") > min_documents)
    )
    # sent to all tasks where few, so that a frequent line's rows stay where they are
    over = cut_lineage(common.join(sizes, "host").where(F.col("n") > share * F.col("documents")).select("line"))
    found = lines.join(broadcast_if_small(over), "line").select("key", "content", "line", "chars").distinct()
    return found.groupBy("key").agg(F.sum("chars").alias("common_chars"), F.collect_set("line").alias("common_lines"))


def judge_documents(
    docs: DataFrame, host_column: str = "source", min_documents: int = LINE_DOCUMENTS, share: float = LINE_SHARE, left_share: float = LEFT_SHARE
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept``, and
    ``common_chars`` and ``common_lines`` as in ``boilerplate_lines``.

    A document fails at once with under 20 words or with over 30 % of them
    in repeated 8-word runs; null and empty texts do. Of the others, those
    are rejected that have too little left once the lines common at their
    host are gone. Needs doc_id, text and the host column (null is a host of
    its own). Repeated rows are judged alike.
    """
    counts = text_counts(docs)
    common = boilerplate_lines(docs, host_column, min_documents, share)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("word_chars") - F.coalesce("common_chars", F.lit(0))
    return (
        counts.join(common, "key", "left")
        .withColumn("base_failed", failed)
        .withColumn("common_chars", F.coalesce("common_chars", F.lit(0)))
        .withColumn("kept", ~failed & (left >= left_share * F.col("word_chars")))
    )


def keep_good(docs: DataFrame, host_column: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all columns;
    ``text`` is without the lines common at the host."""
    judged = judge_documents(docs, host_column, **limits).where("not kept or common_lines is not null")
    marks = broadcast_if_small(stored(judged.select(F.col("key").alias("_key"), F.col("kept").alias("_kept"), F.col("common_lines").alias("_lines")).dropDuplicates(["_key"])))
    kept = docs.join(marks, row_key(docs) == marks["_key"], "left").where(F.coalesce("_kept", F.lit(True)))
    return kept.select(*[docs[c] for c in docs.columns], "_lines", _host(docs, host_column).alias("_host")).mapInArrow(_without_lines, docs.schema)
