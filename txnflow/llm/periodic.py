"""Stretches of words that repeat with a period, found by recompression.

The words of a block of texts become a small run-length grammar. Its rules
alternate between blocks, where a symbol that follows itself becomes one symbol
with a count, and pairs, where a symbol of one half of the alphabet joins a next
one of the other half. Equal passages are compressed alike but for their edges,
so how far two places agree is read off a few symbols on each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnflow.llm.text import blocks, covered, joined_words, mixed

#: Least words of a run, and how often its period must fit in.
LEAST_WORDS = 24
LEAST_TIMES = 3
#: Pairs of places that are compared at a time.
PIECE = 1 << 19
#: Strings of at most this many symbols are not compressed further.
SHORT = 8

_EDGES = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """A string of symbols, and how the next level groups them.

    ``parent`` has the place above for each symbol. ``starts`` has the first
    symbol of each place above, with the length at the end.
    """

    symbols: np.ndarray
    parent: np.ndarray
    starts: np.ndarray
    by_blocks: bool

    def mirrored(self) -> Level:
        parent = len(self.starts) - 2 - self.parent[::-1]
        return Level(self.symbols[::-1].copy(), parent, len(self.symbols) - self.starts[::-1], self.by_blocks)


@dataclass
class Grammar:
    """The levels over a string, and what is left at the top."""

    levels: list[Level]
    top: np.ndarray

    def mirrored(self) -> Grammar:
        """The grammar of the string read backwards."""
        return Grammar([level.mirrored() for level in self.levels], self.top[::-1].copy())


def compress(words: np.ndarray) -> Grammar:
    """Recompress word hashes, with an edge symbol before and after them."""
    symbols, levels, turn = np.concatenate((_EDGES[:1], words, _EDGES[1:])), [], 0
    while len(symbols) > SHORT:
        for by_blocks in (True, False):
            begins = np.ones(len(symbols), bool)
            if by_blocks:
                begins[1:] = symbols[1:] != symbols[:-1]
            else:
                right = (symbols >> np.uint64(turn % 64)) & np.uint64(1) == 1
                begins[1:] = right[:-1] | ~right[1:]
            starts = np.flatnonzero(begins)
            if len(starts) == len(symbols):
                continue
            starts = np.append(starts, len(symbols))
            levels.append(Level(symbols, np.cumsum(begins) - 1, starts, by_blocks))
            above, size = symbols[starts[:-1]], np.diff(starts)
            joined = np.flatnonzero(size > 1)
            other = ~size[joined].astype(np.uint64) if by_blocks else symbols[starts[joined] + 1]
            above[joined] = mixed(mixed(above[joined]) * _STEP + other)
            symbols = above
        turn += 1
    return Grammar(levels, symbols)


def common_extension(grammar: Grammar, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many symbols agree from two different places on, for many pairs of places.

    A pair climbs while both places start a symbol of the next level. If one does
    not, a single comparison moves both to where they do, or shows that they
    differ. From the first difference the pair descends to the words in it.
    """
    x, y = first.copy(), second.copy()
    height = np.full(len(x), len(grammar.levels))
    climbing = np.arange(len(x))

    def advance(level: Level, at: np.ndarray) -> None:
        """Pass what is equal within the groups that hold the places."""
        at = at[level.symbols[x[at]] == level.symbols[y[at]]]
        step = 1
        if level.by_blocks:
            step = np.minimum(*(level.starts[level.parent[z[at]] + 1] - z[at] for z in (x, y)))
        x[at] += step
        y[at] += step

    for k, level in enumerate(grammar.levels):
        aligned = lambda at: (level.starts[level.parent[x[at]]] == x[at]) & (level.starts[level.parent[y[at]]] == y[at])
        advance(level, climbing[~aligned(climbing)])
        up = aligned(climbing)
        height[climbing[~up]] = k
        climbing = climbing[up]
        x[climbing], y[climbing] = level.parent[x[climbing]], level.parent[y[climbing]]
    while len(climbing):
        climbing = climbing[grammar.top[x[climbing]] == grammar.top[y[climbing]]]
        x[climbing] += 1
        y[climbing] += 1
    for k in range(len(grammar.levels) - 1, -1, -1):
        level, falling = grammar.levels[k], np.flatnonzero(height > k)
        x[falling], y[falling] = level.starts[x[falling]], level.starts[y[falling]]
        advance(level, falling)
    return x - first


def _grid(sizes: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of candidates, in pieces.

    In a run of period p, ``least - p`` and ``(times - 1) * p`` places in a row equal
    the one p further on. A grid that is no wider meets each run, and as the grids
    widen with the period, a text of n words has about n log n places.
    """
    periods = np.where(sizes >= least, sizes // times, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least - period, (times - 1) * period)
    count = -((period - sizes[text]) // step)
    piece = np.cumsum(count) // PIECE
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(piece)) + 1):
        n = count[part]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(text[part], n), place * np.repeat(step[part], n), np.repeat(period[part], n)


def periodic_runs(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, ordered by text, start and period.

    ``words`` holds the word hashes of texts that begin at ``offsets``, which end
    with the number of words.
    """
    sizes = np.diff(offsets)
    if not (sizes >= least).any():
        return np.zeros((0, 4), np.int64)
    forwards = compress(words)
    backwards, last = forwards.mirrored(), len(words) + 1
    found = []
    for text, place, period in _grid(sizes, least, times):
        first = offsets[text] + place
        equal = np.flatnonzero(words[first] == words[first + period])
        text, place, period, first = text[equal], place[equal], period[equal], first[equal]
        # the edge symbol moves all places by one; both ends stay within their text
        after = np.minimum(common_extension(forwards, first + 1, first + period + 1), sizes[text] - place - period)
        before = np.minimum(common_extension(backwards, last - first, last - first - period), place)
        length = before + period + after
        long = length >= np.maximum(least, times * period)
        found.append(np.column_stack((text, place - before, length, period))[long])
    runs = np.concatenate(found)
    # a stretch with several periods is a run of the smallest
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """The periodic runs of each document (doc_id, text), and its text without the repeats.

    A run is a stretch of words that equal those a period before them, as long as it
    goes on. It has at least ``least`` words and ``times`` (2 or more) of its smallest period.

    Returns doc_id, n_words, ``runs`` (start, length and period in words, ordered
    by start and period) and ``kept_text``: all words but those after the first period of a
    run, joined by single spaces. Null, empty and blank texts have no words and no
    runs. Rows are independent of each other, so repeated rows give equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = periodic_runs(block.word_hashes(), block.word_offsets, least, times)
                text, start, length, period = found.T
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                again = covered(block.word_offsets[text] + start + period, length - period, len(block.starts))
                fields = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, len(block)),
                        "n_words": np.diff(block.word_offsets),
                        "runs": pa.ListArray.from_arrays(ends, fields),
                        "kept_text": joined_words(block, ~again),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string")
