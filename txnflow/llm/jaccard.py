"""Exact near-duplicate join of documents under the Jaccard distance.

The join works on sets of word shingles and splits the metric space twice.

First, all shingles are dealt to parts, more parts than two linked sets can
differ in shingles. So linked sets agree on at least one part. The content of a
part is a pivot: the sets at distance 0 from it there form its region, and a
document is replicated to the regions of all its parts. Parity sketches, whose
distance never exceeds the sets' difference, then link what may be near within
a region, and linked documents form the regions of the second step.

There documents are the pivots. Each document goes to its nearest pivot's
cell and, by the triangle inequality, to every cell that may hold a partner.
Cells are split again until they are small, and the pairs left are compared
on their whole sets.

Regions of either step that are too large for one task are first split among
pivots by Spark, in rounds. Whatever is linked to a pivot is settled there and
only goes on if something that is not linked to it may be near.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.mixing import WORD
from txnflow.llm.repeats import whole_buckets
from txnflow.llm.rows import row_key
from txnflow.llm.text import FOLDED, Block, blocks, mixed, run_hashes
from txnflow.operators.components import connected_components
from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import stored

#: Documents of one region that are joined in one task; larger regions are split first.
REGION_ROWS = 5_000
#: Cells of at most this many documents are compared pair by pair.
LEAF = 48
PIVOTS = 8

#: Distances of the rows of a table to its first rows, which pairs are linked, and how far apart linked rows can be.
Measure = Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray, float]]


def _sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the different shingles of each text, in that order.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    words, rows, offsets = block.word_hashes(FOLDED), block.row_of_word, block.word_offsets
    runs = run_hashes(words, size)
    inside = np.flatnonzero(rows[: len(runs)] == rows[len(rows) - len(runs) :]) if len(runs) else np.zeros(0, np.int64)
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [mixed(run_hashes(words[offsets[r] : offsets[r + 1]], int(counts[r]))) for r in short]
    owner = np.concatenate([rows[inside], short])
    values = np.concatenate([runs[inside], *whole])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
    return owner[new], values[new]


def _limit(total: np.ndarray, share: Fraction) -> np.ndarray:
    """Largest symmetric difference of two linked sets with ``total`` shingles together."""
    return total * (share.denominator - share.numerator) // (share.denominator + share.numerator)


def _parity_bits(count: np.ndarray) -> np.ndarray:
    """Bits of a sketch, a power of two from 64 that is at least the set's size."""
    return 64 << np.maximum(0, np.ceil(np.log2(np.maximum(count, 1) / 64)).astype(int))


def _size_classes(most: int) -> np.ndarray:
    """Smallest sizes of the classes; each reaches half as far again as its smallest."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def _part_keys(owner: np.ndarray, values: np.ndarray, counts: np.ndarray, share: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of the parts of each set; linked sets have a key in common.

    The number of parts depends on the class of the smaller set's size, so a
    set close above a class also gives its parts for that one. Empty parts would
    match by chance. There are a few parts more than needed, so that a set needs
    its empty ones only if it has more of them than that.
    """
    bounds = _size_classes(int(counts.max(initial=0)))
    own = np.searchsorted(bounds, counts, "right") - 1
    rows, keys = [], []
    for lower in range(len(bounds)):
        # the smallest partner of a set in a higher class must reach below this one's end
        least = -(-counts * share.numerator // share.denominator)
        at = np.flatnonzero((counts > 0) & (own - lower >= 0) & (least < bounds[np.minimum(own - lower + 1, len(bounds) - 1)]) & (least > 0))
        if not len(at):
            break
        level = own[at] - lower
        top = bounds[level + 1] - 1
        apart = _limit(top + top * share.denominator // share.numerator, share)
        spare = 1 + apart // 10
        parts = np.where(apart > 0, apart + 1 + spare, 0)  # sets that cannot differ are one set
        begin = np.full(len(counts), -1)
        begin[at] = np.cumsum(parts) - parts
        number = np.zeros(len(counts), np.int64)
        number[at] = parts
        mine = number[owner] > 0
        part = ((values[mine] >> np.uint64(20)) % number[owner[mine]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(sums, begin[owner[mine]] + part, mixed(values[mine]))
        text = np.repeat(at, parts)
        place = np.arange(len(sums)) - np.repeat(begin[at], parts)
        empty = sums == 0
        wanted = ~empty | (np.bincount(text[empty], minlength=len(counts)) > number - 1 - np.bincount(at, apart, len(counts)).astype(np.int64))[text]
        tag = (np.repeat(level, parts) << 32 | place).astype(np.uint64)
        rows.append(text[wanted])
        keys.append(mixed(sums[wanted] + mixed(tag[wanted])))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order]


def _describe(size: int, share: Fraction):
    """A row per document: its set's size, id and parity sketch, and its parts' keys.

    Bit k of the sketch tells whether an odd number of shingles fall to k, so
    the bits in which two sketches differ are at most as many as the shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                owner, values = _sets(block, size)
                counts = np.bincount(owner, minlength=len(block))
                ends = np.concatenate(([0], np.cumsum(counts)))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(0x5DEECE66D)))))
                ids = mixed(sums[ends[1:]] - sums[ends[:-1]] + counts.astype(np.uint64))
                bits = _parity_bits(counts)
                sketches = []
                for k in range(len(block)):
                    odd = np.bincount((values[ends[k] : ends[k + 1]] % np.uint64(bits[k])).astype(np.int64), minlength=bits[k]) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8), bitorder="little").tobytes())
                rows, keys = _part_keys(owner, values, counts, share)
                cut = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, len(block)),
                        "key": batch["key"].slice(block.first, len(block)),
                        "n_shingles": counts,
                        "set_id": ids.view(np.int64),
                        "sketch": pa.array(sketches, pa.binary()),
                        "parts": pa.ListArray.from_arrays(cut, keys.view(np.int64)),
                    }
                )

    return run


def _roots(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for links between ``count`` nodes."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[first], root[second])
        new = root.copy()
        np.minimum.at(new, root[first], low)
        np.minimum.at(new, root[second], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _pairs(sizes: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within consecutive groups, at most about ``most`` at a time."""
    ends = np.cumsum(sizes)
    later = np.repeat(ends, sizes) - np.arange(ends[-1] if len(ends) else 0) - 1
    total = np.cumsum(later)
    first = 0
    while first < len(later):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + most, "right")))
        one = np.repeat(np.arange(first, last), later[first:last])
        begin = np.cumsum(later[first:last]) - later[first:last]
        yield one, one + 1 + np.arange(len(one)) - np.repeat(begin, later[first:last])
        first = last


class Sketches:
    """Parity sketches of many sets, by width, each also folded to half its width."""

    def __init__(self, sketches: list[bytes], counts: np.ndarray, share: Fraction):
        self.counts, self.share = counts, share
        self.width = np.array([len(x) // 8 for x in sketches])
        self.place = np.zeros(len(sketches), np.int64)
        self.full: dict[int, np.ndarray] = {}
        for width in np.unique(self.width):
            at = np.flatnonzero(self.width == width)
            self.place[at] = np.arange(len(at))
            self.full[int(width)] = np.frombuffer(b"".join(sketches[k] for k in at), np.uint64).reshape(len(at), width)

    def _of(self, rows: np.ndarray, width: int) -> np.ndarray:
        out = np.empty((len(rows), width), np.uint64)
        own = self.width[rows] == width
        out[own] = self.full[width][self.place[rows[own]]] if own.any() else 0
        if not own.all():
            wide = self.full[2 * width][self.place[rows[~own]]]
            out[~own] = wide[:, :width] ^ wide[:, width:]
        return out

    def near(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which pairs may be linked, by the sizes of their sets and by their sketches."""
        limit = _limit(self.counts[one] + self.counts[two], self.share)
        at = np.flatnonzero(np.abs(self.counts[one] - self.counts[two]) <= limit)
        good = np.zeros(len(one), bool)
        width = np.minimum(self.width[one[at]], self.width[two[at]])
        for w in np.unique(width):
            some = at[width == w]
            for part in np.array_split(some, len(some) * int(w) // (1 << 21) + 1):
                apart = np.bitwise_count(self._of(one[part], int(w)) ^ self._of(two[part], int(w))).sum(1)
                good[part] = apart <= limit[part]
        return good


def _candidate_links(share: Fraction):
    """Links (a, b) between the sets of each region that may be near, as few as connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["region", "part"]):
            region, part, ids, counts = (table[c].to_numpy() for c in ("region", "part", "set_id", "n_shingles"))
            new = np.flatnonzero(np.append(True, (region[1:] != region[:-1]) | (part[1:] != part[:-1])))
            sketches = Sketches(table["sketch"].to_pylist(), counts, share)
            found = [(one[good], two[good]) for one, two in _pairs(np.diff(np.append(new, len(ids)))) if (good := sketches.near(one, two)).any()]
            if found:
                root = _roots(len(ids), *(np.concatenate(x) for x in zip(*found)))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[root[linked]]})

    return run


def _common(sets: list[np.ndarray], held: np.ndarray) -> np.ndarray:
    """How many values of each set (none is empty) are in the sorted set ``held``."""
    values, counts = np.concatenate(sets), np.array([len(x) for x in sets])
    inside = held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values
    return np.add.reduceat(inside.astype(np.int64), np.cumsum(counts) - counts)


def _split_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """The set of each text."""
    sets = []
    for block in blocks(texts):
        owner, values = _sets(block, size)
        sets += np.split(values, np.searchsorted(owner, np.arange(1, len(block))))
    return sets


class Region:
    """Documents of one region with their whole sets; ``root`` holds the links found."""

    def __init__(self, sets: list[np.ndarray], share: Fraction):
        self.sets, self.share = sets, share
        self.counts = np.array([len(x) for x in sets])
        self.root = list(range(len(sets)))
        bits = _parity_bits(self.counts)
        odd = [np.bincount((x % np.uint64(b)).astype(np.int64), minlength=b).astype(np.uint8) & 1 for x, b in zip(sets, bits)]
        self.sketches = Sketches([np.packbits(x, bitorder="little").tobytes() for x in odd], self.counts, share)

    def find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = self.root[self.root[k]]
            k = self.root[k]
        return k

    def compare(self, members: np.ndarray) -> None:
        """Link the pairs that are near and not yet connected, on their whole sets."""
        for one, two in _pairs(np.array([len(members)])):
            good = self.sketches.near(members[one], members[two])
            for a, b in zip(members[one[good]].tolist(), members[two[good]].tolist()):
                if (x := self.find(a)) != (y := self.find(b)):
                    common = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                    if common * self.share.denominator >= self.share.numerator * (self.counts[a] + self.counts[b] - common):
                        self.root[max(x, y)] = min(x, y)

    def distances(self, members: np.ndarray, pivot: int) -> np.ndarray:
        """Jaccard distance of each member to a pivot."""
        common = _common([self.sets[k] for k in members], self.sets[pivot])
        return 1 - common / (self.counts[members] + self.counts[pivot] - common)

    def join(self, members: np.ndarray) -> None:
        """Split the members among pivots' cells, or compare them if few or inseparable.

        If x and y are within r, and y's cell is q's, then x is at most 2r
        farther from q than from its own nearest pivot: it is copied there.
        """
        if len(members) <= LEAF:
            return self.compare(members)
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        apart = np.array([self.distances(members, p) for p in pivots])
        cells = apart <= apart.min(0) + 2 * float(1 - self.share) + 1e-9
        # only cells that are someone's home can hold the other half of a pair
        cells = cells[np.unique(apart.argmin(0))]
        if cells.sum() > 2 * len(members) or cells.sum(1).max() > 0.8 * len(members):
            return self.compare(members)
        for cell in cells:
            self.join(members[cell])


def _region_links(size: int, share: Fraction):
    """Links (a, b) that connect the near sets of each region, found exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["region", "part"]):
            region, part, ids = (table[c].to_numpy() for c in ("region", "part", "set_id"))
            sets = _split_sets(table["text"], size)
            new = np.flatnonzero(np.append(True, (region[1:] != region[:-1]) | (part[1:] != part[:-1])))
            for first, last in zip(new, np.append(new[1:], len(ids))):
                joined = Region(sets[first:last], share)
                joined.join(np.arange(last - first))
                root = np.array([joined.find(k) for k in range(last - first)])
                linked = np.flatnonzero(root != np.arange(last - first))
                if len(linked):
                    yield pa.RecordBatch.from_pydict({"a": ids[first + linked], "b": ids[first + root[linked]]})

    return run


def _set_distances(size: int, share: Fraction) -> Measure:
    """Jaccard distances of texts to the first ``pivots`` of them."""

    def measure(table: pa.Table, pivots: int) -> tuple[np.ndarray, np.ndarray, float]:
        sets = _split_sets(table["text"], size)
        counts = np.array([len(x) for x in sets])
        common = np.array([_common(sets, sets[k]) for k in range(pivots)])
        either = counts + counts[:pivots, None] - common
        return 1 - common / either, common * share.denominator >= share.numerator * either, float(1 - share) + 1e-9

    return measure


def _sketch_distances(share: Fraction) -> Measure:
    """Differing bits between sketches and the first ``pivots`` of them, at the region's least width."""

    def measure(table: pa.Table, pivots: int) -> tuple[np.ndarray, np.ndarray, float]:
        sketches, counts = table["sketch"].to_pylist(), table["n_shingles"].to_numpy()
        width = table["least_width"][0].as_py() // 8
        bits = np.array([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width), 0) for x in sketches])
        apart = np.array([np.bitwise_count(bits ^ bits[k]).sum(1) for k in range(pivots)])
        one, two = np.divmod(np.arange(pivots * len(bits)), len(bits))
        near = Sketches(sketches, counts, share).near(one, two).reshape(apart.shape)
        return apart, near, float(_limit(2 * table["most_shingles"][0].as_py(), share))

    return measure


def _cells(measure: Measure):
    """The cells that each member of a large region goes to, with its distance to their pivots.

    The pivots come first in each part. If x and y are within ``reach``, and
    y's cell is q's, then x is at most twice that farther from q than from its own
    nearest pivot. They need to meet only once, so x goes to earlier cells alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["region", "part"]):
            region, part = table["region"].to_numpy(), table["part"].to_numpy()
            new = np.flatnonzero(np.append(True, (region[1:] != region[:-1]) | (part[1:] != part[:-1])))
            for first, last in zip(new, np.append(new[1:], len(region))):
                rows = table.slice(first, last - first)
                ids, pivots = rows["set_id"].to_numpy(), int(rows["is_pivot"].to_numpy().sum())
                apart, near, reach = measure(rows, pivots)
                # two pivots of one crowd would only copy it, so later ones near an earlier one are left out
                spread: list[int] = []
                for k in range(pivots):
                    if all(apart[j, k] > 2 * reach for j in spread):
                        spread.append(k)
                ids_of_cells, apart, near = ids[spread], apart[spread], near[spread]
                home = apart.argmin(0)
                inside = (apart <= apart.min(0) + 2 * reach) & (np.arange(len(spread))[:, None] <= home)
                inside[:, :pivots] = False  # pivots are members, too, and come as such in one part
                cell, member = np.nonzero(inside)
                yield pa.RecordBatch.from_pydict(
                    {
                        "region": np.full(len(cell), region[first]),
                        "cell": mixed(ids_of_cells[cell].view(np.uint64) ^ mixed(region[first : first + 1].view(np.uint64))).view(np.int64),
                        "set_id": ids[member],
                        "pivot": ids_of_cells[cell],
                        "apart": apart[cell, member].astype(float),
                        "near": near[cell, member],
                        "reach": np.full(len(cell), reach),
                    }
                )

    return run


def _split_by_pivots(rows: DataFrame, region_rows: int, measure: Measure) -> tuple[DataFrame, DataFrame]:
    """Split the regions over ``region_rows`` of rows (region, set_id, ...) among pivots.

    Returns the rows with their new regions, and the links (a, b) found on the way.
    What is linked to a cell's pivot is connected through it. It stays in the cell only
    if it is far enough from the pivot to be near something that has no such link. A region
    stays whole if its cells would leave more than half of its pairs.
    """
    spark, columns = rows.sparkSession, rows.columns
    links = spark.createDataFrame([], "a long, b long")
    extra = [F.min(F.length("sketch")).alias("least_width"), F.max("n_shingles").alias("most_shingles")] if "sketch" in columns else []
    whole, turn = [], 0
    while True:
        sizes = stored(rows.groupBy("region").agg(F.count("*").alias("n"), *extra).where(F.col("n") > region_rows))
        if sizes.isEmpty():
            break
        turn += 1
        whole.append(rows.join(broadcast_if_small(sizes.select("region")), "region", "left_anti").select(columns))
        large = stored(rows.join(broadcast_if_small(sizes), "region"))
        parts = F.ceil(F.col("n") / region_rows).cast("int")
        # the ids are hashes: the least of each slot are a random choice, another one each turn
        code = F.col("set_id").bitwiseXOR(F.xxhash64(F.lit(turn)))
        chosen = large.groupBy("region", F.pmod("set_id", F.lit(PIVOTS)).alias("slot")).agg(F.min(code).alias("code"))
        chosen = stored(chosen.select("region", F.col("code").bitwiseXOR(F.xxhash64(F.lit(turn))).alias("set_id")))
        pivots = large.join(broadcast_if_small(chosen), ["region", "set_id"]).withColumn("is_pivot", F.lit(True))
        pivots = pivots.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        members = large.withColumn("is_pivot", F.lit(False)).withColumn("part", F.pmod(F.xxhash64("set_id"), parts).cast("int"))
        dealt = pivots.unionByName(members).repartition("region", "part").sortWithinPartitions("region", "part", F.desc("is_pivot"), "set_id")
        cells = stored(dealt.mapInArrow(_cells(measure), "region long, cell long, set_id long, pivot long, apart double, near boolean, reach double"))
        links = links.union(cells.where("near AND set_id != pivot").select("set_id", "pivot"))
        edges = stored(cells.where("NOT near").groupBy("cell").agg(F.min("apart").alias("edge")))
        left = stored(cells.join(broadcast_if_small(edges), "cell").where("NOT near OR apart >= edge - reach").select("region", "cell", "set_id"))
        pairs = left.groupBy("region", "cell").agg(F.count("*").cast("double").alias("n")).groupBy("region").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
        kept_whole = stored(pairs.join(sizes, "region").where("pairs > 0.5 * n * n").select("region"))
        whole.append(large.join(broadcast_if_small(kept_whole), "region", "left_semi").select(columns))
        split = left.join(broadcast_if_small(kept_whole), "region", "left_anti").join(large, ["region", "set_id"])
        rows = stored(split.withColumn("region", F.col("cell")).select(columns))
    for part in whole:
        rows = rows.unionByName(part)
    return rows, links


def _in_parts(rows: DataFrame, region_rows: int) -> DataFrame:
    """Deal rows (region, set_id, ...) to tasks, regions that pivots cannot split in parts.

    A region over ``region_rows`` is cut into blocks, and each two blocks meet
    in a part of their own, so that every pair of rows meets somewhere.
    """
    sizes = stored(rows.groupBy("region").agg(F.ceil(F.count("*") / region_rows).cast("int").alias("cuts")).where("cuts > 1"))
    cut = rows.join(broadcast_if_small(sizes), "region", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    mine = F.pmod(F.xxhash64("set_id"), F.col("cuts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda k: F.greatest(k, mine) * F.col("cuts") + F.least(k, mine))
    return cut.withColumn("part", F.explode(meets)).drop("cuts").repartition("region", "part").sortWithinPartitions("region", "part")


def _shared_parts(parts: DataFrame) -> DataFrame:
    """The regions (region, set_id) of two sets or more, each membership once.

    Near sets agree on most of their parts, so many regions hold the same sets,
    and one of those is enough. For the regions with two rows, the
    smallest and largest set tell the members; only the larger ones are joined back.
    """
    found = parts.groupBy("region").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("n")).where("low < high")
    found = stored(found)
    pairs = found.where("n = 2").groupBy("low", "high").agg(F.min("region").alias("region")).select("region", F.explode(F.array("low", "high")).alias("set_id"))
    more = stored(parts.join(broadcast_if_small(found.where("n > 2").select("region")), "region").select("region", "set_id").distinct())
    code = F.xxhash64("set_id")
    held = more.groupBy("region").agg(
        F.count("*").alias("n"),
        F.min("set_id").alias("low"),
        F.max("set_id").alias("high"),
        F.sum(code.bitwiseAND(F.lit(2**31 - 1))).alias("first_half"),
        F.sum(F.shiftrightunsigned(code, 33)).alias("second_half"),
    )
    once = stored(held.groupBy("n", "low", "high", "first_half", "second_half").agg(F.min("region").alias("region")).select("region"))
    return pairs.union(more.join(broadcast_if_small(once), "region").select("region", "set_id"))


def near_duplicates(docs: DataFrame, words: int = 5, share: float = 0.8, region_rows: int = REGION_ROWS) -> DataFrame:
    """One row per document: doc_id, key, n_shingles, class_id and component_id.

    Two documents are linked when their sets of ``words``-word shingles,
    with A-Z as a-z, have a Jaccard similarity of ``share`` or more.
    ``component_id`` is the smallest doc_id that links lead to, and ``class_id``
    names the component also where no document has an id. Texts without words
    are linked with nothing and have no class. Equal sets are joined as one.
    Repeated rows are copies of each other.
    """
    exact = Fraction(share).limit_denominator(10_000)
    texts = docs.select("doc_id", row_key(docs).alias("key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(
        texts.mapInArrow(_describe(words, exact), f"doc_id {kind}, key long, n_shingles long, set_id long, sketch binary, parts array<long>")
    )
    full = described.where("n_shingles > 0")

    members = stored(_shared_parts(full.select("set_id", F.explode("parts").alias("region"))))
    sets = full.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    regions, settled = _split_by_pivots(members.join(sets, "set_id"), region_rows, _sketch_distances(exact))
    candidates = _in_parts(regions, region_rows).mapInArrow(_candidate_links(exact), "a long, b long")
    regions = connected_components(candidates.union(settled))
    regions = stored(regions.select(F.col("node").alias("set_id"), F.col("label").alias("region")))

    one_each = full.join(regions, "set_id").groupBy("set_id", "region").agg(F.min("key").alias("key"))
    wanted = broadcast_if_small(stored(one_each))
    near = stored(texts.select("key", "text").join(wanted, "key").dropDuplicates(["set_id"]).select("region", "set_id", "text"))
    near, settled = _split_by_pivots(near, region_rows, _set_distances(words, exact))
    links = _in_parts(near, region_rows).mapInArrow(_region_links(words, exact), "a long, b long")
    labels = stored(connected_components(links.union(settled)))

    named = full.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(labels, F.col("set_id") == F.col("node"), "left")
    named = stored(named.select("set_id", F.coalesce("label", "set_id").alias("label"), "least"))
    groups = stored(named.groupBy("label").agg(F.min("least").alias("component_id")))
    named = stored(named.join(groups, "label").select("set_id", F.col("label").alias("class_id"), "component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "key", "n_shingles", F.lit(None).cast("long").alias("class_id"), F.col("doc_id").alias("component_id"))
    return full.join(named, "set_id").select("doc_id", "key", "n_shingles", "class_id", "component_id").union(alone)


def drop_near_duplicates(docs: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """One row of each group of near duplicates, and all texts without words; all columns.

    The row with the smallest doc_id stays; of rows repeated under that id, one.
    """
    found = near_duplicates(docs, words, share).where("n_shingles > 0")
    first = found.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    first = broadcast_if_small(stored(first.select(F.col("key").alias("_key"))))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(docs).alias("_key"), F.coalesce(docs["text"].rlike(WORD), F.lit(False)).alias("full"))
    # rows that are repeated with their id share a key
    once = rows.where("full").join(first, "_key").withColumn("copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    return once.where("copy = 1").select("row.*").union(rows.where("NOT full").select("row.*"))
