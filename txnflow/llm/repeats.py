"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.rows import row_key
from txnflow.llm.text import Block, blocks, covered, mixed, run_hashes, shares_value
from txnflow.tables import cut_lineage

WINDOW = 35
#: Words in the runs that compete to be a window's minimiser.
MER = 8
#: More packed strings than this under one minimiser are counted in several parts.
BUCKET_ROWS = 20_000


def _minimisers(block: Block, window: int, mer: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first window, number, minimiser; and all mers.

    The least hash among the mers of a window is its minimiser.
    """
    words, rows = block.word_hashes(), block.row_of_word
    mers = run_hashes(words, mer)
    span = window - mer + 1
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    least, width = mers, 1
    while width < span:  # minima of doubled width, then of the rest
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    whole = rows[: len(least)] == rows[window - 1 :]
    changed = np.ones(len(least), bool)
    changed[1:] = (least[1:] != least[:-1]) | (rows[1 : len(least)] != rows[: len(least) - 1])
    first = np.flatnonzero(changed)
    size = np.diff(np.append(first, len(least)))
    # the windows that run into the next text are the last ones of a row
    sums = np.concatenate(([0], np.cumsum(whole)))
    size = sums[first + size] - sums[first]
    return first[size > 0], size[size > 0], least[first[size > 0]], mers


def _minimiser_rows(window: int, mer: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for block in blocks(batch["text"]):
                first, size, least, mers = _minimisers(block, window, mer)
                if not len(first):
                    continue
                # once for each place: a run that holds its minimiser twice may repeat a window itself
                reach = size + window - mer
                begin = np.cumsum(reach) - reach
                at = np.arange(reach.sum()) + np.repeat(first - begin, reach)
                places = np.add.reduceat((mers[at] == np.repeat(least, reach)).astype(np.int64), begin)
                least, rows = np.repeat(least, places), np.repeat(block.row_of_word[first], places)
                yield pa.RecordBatch.from_pydict({"key": keys[block.first + rows], "minimiser": least.view(np.int64)})

    return run


def _packed_rows(window: int, mer: int) -> Callable:
    """Strings of the words under windows whose minimiser other windows share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shared = batch["key"].to_numpy(), batch["shared"]
            flat = shared.flatten()
            ends = np.cumsum(np.concatenate(([0], pa.compute.list_value_length(shared).to_numpy())))
            known = pa.compute.struct_field(flat, "minimiser").to_numpy().view(np.uint64)
            parts = pa.compute.struct_field(flat, "parts").to_numpy()
            for block in blocks(batch["text"]):
                first, size, least, _ = _minimisers(block, window, mer)
                row = block.row_of_word[first]
                mine = slice(ends[block.first], ends[block.first + len(block)])
                owner = np.repeat(np.arange(len(block)), np.diff(ends[block.first : block.first + len(block) + 1]))
                tag = lambda value, row: mixed(value ^ mixed(row.astype(np.uint64)))
                have, want = tag(known[mine], owner), tag(least, row)
                order = np.argsort(have)
                at = np.searchsorted(have, want, sorter=order)
                at = order[np.minimum(at, len(order) - 1)]
                hit = have[at] == want
                first, size, least, row, split = first[hit], size[hit], least[hit], row[hit], parts[mine][at[hit]]
                begin, end = block.starts[first], block.ends[first + size + window - 2]
                held = block.data.tobytes()
                key = keys[block.first + row]
                yield pa.RecordBatch.from_pydict(
                    {
                        "minimiser": least.view(np.int64),
                        "part": (mixed(key.view(np.uint64)) % split.astype(np.uint64)).astype(np.int32),
                        "parts": split.astype(np.int32),
                        "key": key,
                        "start": first - block.word_offsets[row],
                        "words": pa.array([held[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())], pa.string()),
                    }
                )

    return run


def whole_buckets(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by the columns ``by``, so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = [batch[c].to_numpy() for c in by]
        new = np.flatnonzero(np.any([x != x[-1] for x in ids], axis=0))
        cut = int(new[-1]) + 1 if len(new) else 0
        if held and any(held[-1][c][-1] != batch[c][0] for c in by):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _repeated_windows(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["minimiser", "part"]):
            table = table.combine_chunks()
            where = {c: table[c].to_numpy() for c in ("minimiser", "part", "parts", "key", "start")}
            bucket = np.cumsum(np.concatenate(([0], (np.diff(where["minimiser"]) != 0) | (np.diff(where["part"]) != 0))))
            sizes = np.concatenate(([0], np.cumsum(pa.compute.binary_length(table["words"]).to_numpy())))
            at = 0
            hashes, rows, places = [], [], []
            for block in blocks(table["words"]):
                runs = run_hashes(block.word_hashes(), window)
                whole = np.flatnonzero(block.row_of_word[: len(runs)] == block.row_of_word[window - 1 :]) if len(runs) else np.zeros(0, int)
                row = block.row_of_word[whole]
                hashes.append(runs[whole])
                rows.append(row + at)
                places.append(whole - block.word_offsets[row])
                at += len(block)
            hashes, rows, places = map(np.concatenate, (hashes, rows, places))
            twice = shares_value(bucket[rows], hashes)
            place = where["start"][rows] + places
            # one row for each run of repeated windows; in a bucket that has parts, also one for each different window
            start = twice.copy()
            start[1:] &= ~(twice[:-1] & (rows[1:] == rows[:-1]))
            end = twice.copy()
            end[:-1] &= ~(twice[1:] & (rows[1:] == rows[:-1]))
            split = np.flatnonzero(where["parts"][rows] > 1)
            apart = mixed(hashes[split] ^ mixed(bucket[rows[split]].astype(np.uint64)))
            split = split[np.unique(apart, return_index=True)[1]]
            every = np.concatenate((np.flatnonzero(start), split))
            last = np.concatenate((place[end], place[split]))
            yield pa.RecordBatch.from_pydict(
                {
                    "key": where["key"][rows[every]],
                    "start": place[every],
                    "end": last + window,
                    "window": pa.array(hashes[every].view(np.int64), mask=np.arange(len(every)) < len(every) - len(split)),
                }
            )

    return run


def repeated_ranges(docs: DataFrame, window: int = WINDOW, mer: int = MER, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Word ranges (key, start, end) covered by windows that occur more than once.

    1. Consecutive windows that share a minimiser form one run. Equal windows
       have equal minimisers, so only runs whose minimiser occurs again matter.
    2. Such a run travels as one string of its words to its minimiser's
       bucket, where its windows are hashed again, sorted and counted.
    3. A large bucket is counted in parts. Each part also reports every
       different window once, and a second count over those finds the windows
       that several parts hold once.
    """
    texts = docs.select(row_key(docs).alias("key"), "text")
    runs = cut_lineage(texts.mapInArrow(_minimiser_rows(window, mer), "key long, minimiser long"))
    again = runs.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
    # written, so that a frequent minimiser's rows can be split in the join
    again = cut_lineage(again.select("minimiser", F.ceil(F.col("n") / bucket_rows).cast("int").alias("parts")))
    shared = runs.join(again, "minimiser").groupBy("key").agg(F.collect_set(F.struct("minimiser", "parts")).alias("shared"))
    packed = texts.join(shared.hint("shuffle_hash"), "key").mapInArrow(
        _packed_rows(window, mer), "minimiser long, part int, parts int, key long, start long, words string"
    )
    dealt = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
    found = cut_lineage(dealt.mapInArrow(_repeated_windows(window), "key long, start long, end long, window long"))
    across = found.where("window is not null").groupBy("window").agg(F.count("*").alias("n"), F.collect_list(F.struct("key", "start", "end")).alias("all"))
    return found.where("window is null").select("key", "start", "end").union(across.where("n > 1").select(F.inline("all")))


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = batch["ranges"]
        sizes = pa.compute.fill_null(pa.compute.list_value_length(ranges), 0).to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))
        flat = ranges.flatten()
        begin, stop = (pa.compute.struct_field(flat, c).to_numpy() for c in ("start", "end"))
        for block in blocks(batch["text"]):
            rows = np.arange(block.first, block.first + len(block))
            mine = slice(ends[rows[0]], ends[rows[-1] + 1])
            base = np.repeat(block.word_offsets[:-1], sizes[rows])
            edges = np.zeros(len(block.starts) + 1, np.int64)
            np.add.at(edges, base + begin[mine], 1)
            np.add.at(edges, base + stop[mine], -1)
            keep = np.cumsum(edges[:-1]) == 0
            row = block.row_of_word[keep]
            starts, stops = block.starts[keep], block.ends[keep]
            # the kept words' bytes, and one space after each but a text's last
            marks = np.zeros(len(block.data) + 1, np.int8)
            marks[starts] += 1
            marks[stops] -= 1
            taken = np.cumsum(marks[:-1], dtype=np.int8) > 0
            gaps = stops[:-1][row[:-1] == row[1:]]
            taken[gaps] = True
            data = block.data.copy()
            data[gaps] = 0x20
            sums = np.concatenate(([0], np.cumsum(taken)))
            offsets = sums[block.offsets].astype(np.int32)
            total = np.diff(block.word_offsets)
            text = pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[taken].tobytes()))
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch["row"].slice(block.first, len(block)),
                    "kept_text": text,
                    "n_words": total,
                    "n_removed": total - np.bincount(row, minlength=len(block)),
                }
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW, mer: int = MER, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Drop the words under every ``window``-word run that occurs more than once.

    Returns doc_id, ``kept_text`` (the words left, with single spaces),
    ``n_words`` and ``n_removed``. All occurrences go, the first included, and
    windows are judged on the texts as given. Null and empty texts have no
    words. Repeated rows repeat each other's words.
    """
    found = repeated_ranges(docs, window, mer, bucket_rows).distinct()
    ranges = found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    texts = docs.select(F.struct("doc_id").alias("row"), row_key(docs).alias("key"), "text")
    joined = texts.join(ranges.hint("shuffle_hash"), "key", "left").drop("key")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_kept_words, f"row struct<doc_id: {kind}>, kept_text string, n_words long, n_removed long").select("row.*", "kept_text", "n_words", "n_removed")
