"""Words, lines and hashes of whole text columns, computed on Arrow buffers.

Spark hands a partition to Python as Arrow batches. These helpers work on the
UTF-8 bytes of such a batch with numpy, so that splitting and hashing cost a
few nanoseconds a character. A word is a maximal run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is taken alone.
BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random odd number for each byte; ``FOLDED`` gives A-Z the numbers of a-z.
EXACT = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``_STEP`` and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 2**64))
    return tuple(np.concatenate(([np.uint64(1)], np.full(size, x, np.uint64).cumprod(dtype=np.uint64))) for x in (_STEP, inverse))


_HASH_BYTES = 1 << 17
_POWERS = _powers(_HASH_BYTES)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ordered and do not overlap.

    The running sum of ``table[byte] * step**place`` gives each span's sum as
    a difference, which the inverse power moves to place 0.
    """
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _HASH_BYTES, "right")))
        size = int(ends[last - 1] - begin)
        powers, inverses = _POWERS if size <= _HASH_BYTES else _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[begin : begin + size]] * powers[:size], out=sums[1:])
        at = starts[first:last] - begin
        out[first:last] = (sums[ends[first:last] - begin] - sums[at]) * inverses[at]
        first = last
    return mixed(out)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out += hashes[k : k + len(out)] * _POWERS[0][k + 1]
    return mixed(out)


@dataclass
class Block:
    """Consecutive rows of a text column: ``data`` holds their bytes and
    ``offsets`` where each row begins, with the end of the last."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~SPACE[self.data]
        before = np.concatenate(([False], inside[:-1]))
        begins = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        before[begins] = False
        starts = np.flatnonzero(inside & ~before)
        # a word ends before a space or where the next text begins
        after = np.concatenate((~inside[1:], [True])) if len(inside) else inside
        after[begins[begins > 0] - 1] = True
        return starts, np.flatnonzero(inside & after) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._words[0]

    @property
    def ends(self) -> np.ndarray:
        return self._words[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """For each row the number of its first word, with the total at the end."""
        return np.searchsorted(self.starts, self.offsets, "left")

    @cached_property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def word_hashes(self, table: np.ndarray = EXACT) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, table)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines; line feeds and text ends close them."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate((self.offsets[:-1], feeds + 1))
        ends = np.concatenate((self.offsets[1:], feeds))
        return np.sort(starts), np.sort(ends)


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows. A null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count:
            chunk = chunk.fill_null("")
        wide = np.int64 if pa.types.is_large_string(chunk.type) else np.int32
        _, where, held = chunk.buffers()
        if not len(chunk):
            continue
        offsets = np.frombuffer(where, wide)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def shares_value(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once within its group."""
    keys = mixed(values ^ mixed(groups.astype(np.uint64) + np.uint64(1)))
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    return found_in(keys, twice)


def found_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the ``known`` ones, which are sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Flags of the places that runs of ``length`` from ``starts`` cover."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def joined_words(block: Block, keep: np.ndarray) -> pa.Array:
    """Each text of the block as its words that are flagged in ``keep``, with single spaces."""
    held = block.data.tobytes()
    words = [held[a:b] for a, b in zip(block.starts[keep].tolist(), block.ends[keep].tolist())]
    ends = np.concatenate(([0], np.cumsum(keep)))[block.word_offsets].tolist()
    return pa.array([b" ".join(words[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
