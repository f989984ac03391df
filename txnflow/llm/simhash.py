"""Fingerprints of documents that differ in few bits where the texts differ in few words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm.repeats import whole_buckets
from txnflow.llm.text import FOLDED, Block, blocks, mixed
from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import stored

BITS = 256
#: Differing bits up to which fingerprints count as near. Eight blocks of 32 bits then
#: deal them to tables whose buckets stay small for billions of documents.
RADIUS = 7
#: Fingerprints of one bucket that are searched in one task; larger buckets are searched in parts.
BUCKET_ROWS = 20_000
#: Pairs of fingerprints that are compared at a time.
PIECE = 1 << 18

_SALTS = mixed(np.arange(1, BITS // 64 + 1, dtype=np.uint64))
_LIKE = np.cos(np.pi * np.arange(BITS + 1) / BITS).clip(0)


def _votes(block: Block) -> np.ndarray:
    """The fingerprint of each text, as rows of bytes."""
    out = np.zeros((len(block), BITS // 8), np.uint8)
    words, rows = block.word_hashes(FOLDED), block.row_of_word
    _, at, count = np.unique(mixed(words ^ mixed(rows.astype(np.uint64))), return_index=True, return_counts=True)
    order = np.argsort(rows[at], kind="stable")
    at, count = at[order], count[order]
    # whole numbers, so that equal texts get equal sums in any order
    weight = np.rint(16 * (1 + np.log(count)))
    ends = np.searchsorted(rows[at], np.arange(len(block) + 1))
    for text in np.flatnonzero(np.diff(ends)):
        total, sums = 0.0, np.zeros(BITS)
        for first in range(ends[text], ends[text + 1], 8192):
            part = slice(first, min(first + 8192, ends[text + 1]))
            hashes = mixed(words[at[part], None] ^ _SALTS)
            sums += weight[part] @ np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float64)
            total += weight[part].sum()
        out[text] = np.packbits(sums * 2 > total)
    return out


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The SimHash of each text: ``BITS`` bits as bytes.

    Each different word, whatever its case, votes on every bit by a hash of its own. A word
    that occurs more often weighs more, by the logarithm of its count. A bit is set
    if more than half of the weight is for it. Null and empty texts have no votes and
    no bit set. Equal texts have equal fingerprints.
    """
    found = [_votes(block).tobytes() for block in blocks(texts)]
    step = BITS // 8
    return pa.array([part[k : k + step] for part in found for k in range(0, len(part), step)], pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """How alike two fingerprints' texts are, from 0 to 1; null if one is null.

    The share of differing bits estimates the angle between the texts' weighted
    words, and its cosine is the likeness, 0 for unrelated or opposite ones.
    """
    known = pa.compute.and_(first.is_valid(), second.is_valid()).to_numpy(zero_copy_only=False)
    a, b = (_bytes(x.filter(pa.array(known))) for x in (first, second))
    out = np.zeros(len(known))
    out[known] = _LIKE[np.bitwise_count(a ^ b).sum(1)]
    return pa.array(out, mask=~known)


def _bytes(prints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(-1, BITS // 8)


def _edges(radius: int) -> list[int]:
    """Bounds of the blocks of bits: one more than bits may differ, so that one is equal."""
    return [BITS * k // (radius + 1) for k in range(radius + 2)]


def _table_keys(prints: pa.Array, radius: int) -> np.ndarray:
    """For each fingerprint a key for each table: the bits that the table puts first."""
    bits = np.unpackbits(_bytes(prints), axis=1)
    keys = np.zeros((len(bits), radius + 1), np.uint64)
    for table, (a, b) in enumerate(pairwise(_edges(radius))):
        held = np.packbits(np.pad(bits[:, a:b], ((0, 0), (0, -(b - a) % 64))), axis=1).view(np.uint64)
        for column in held.T:
            keys[:, table] = mixed(keys[:, table] ^ column)
    return keys.view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _keys_udf(prints: pa.Array, radius: pa.Array) -> pa.Array:
    keys = _table_keys(prints, radius[0].as_py()) if len(prints) else np.zeros((0, 1), np.int64)
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())


def _near(radius: int):
    """Sum the documents near each asked fingerprint, within whole buckets."""
    edges = np.array(_edges(radius))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, ["place", "key", "part"]):
            table = table.combine_chunks()
            place, key, part, asked, documents = (table[c].to_numpy() for c in ("place", "key", "part", "asked", "documents"))
            prints = _bytes(table["fingerprint"].combine_chunks())
            wide = prints.view(np.uint64)
            new = np.append(True, (np.diff(place) != 0) | (np.diff(key) != 0) | (np.diff(part) != 0))
            bucket = np.cumsum(new) - 1
            known, wanted = np.flatnonzero(~asked), np.flatnonzero(asked)
            first = np.searchsorted(bucket[known], bucket[wanted], "left")
            count = np.searchsorted(bucket[known], bucket[wanted], "right") - first
            near = np.zeros(len(wanted), np.int64)
            done, total = 0, np.cumsum(count)
            while done < (total[-1] if len(total) else 0):
                pair = np.arange(done, min(done + PIECE, total[-1]))
                done += PIECE
                owner = np.searchsorted(total, pair, "right")
                other = known[first[owner] + pair - (total[owner] - count[owner])]
                differ = np.bitwise_count(wide[wanted[owner]] ^ wide[other]).sum(1)
                hit = np.flatnonzero((differ > 0) & (differ <= radius))
                owner, other = owner[hit], other[hit]
                # two fingerprints may meet in several tables; the first of them counts
                bits = np.unpackbits(prints[wanted[owner]] ^ prints[other], axis=1)
                equal = np.add.reduceat(bits, edges[:-1], axis=1, dtype=np.int64) == 0
                once = equal.argmax(1) == place[wanted[owner]]
                np.add.at(near, owner[once], documents[other[once]])
            yield pa.RecordBatch.from_pydict({"fingerprint": table["fingerprint"].take(pa.array(wanted)).combine_chunks(), "near": near})

    return run


def count_near(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """How many other documents are within ``radius`` bits of each document asked for.

    ``prints`` has a row for each document: ``fingerprint`` and ``asked``, whether
    it is searched for. Returns each different fingerprint that is asked for, with ``n_near``; copies
    of a document are near it too. Rows with nulls are left out.

    The bits are cut into ``radius + 1`` blocks. There is a table for each block,
    sorted by it, and near fingerprints are equal in one block at least. So each fingerprint is
    compared with those of its bucket in each table, and no near one is missed. A
    large bucket is dealt to several tasks, and the fingerprints asked for go to all of them.
    """
    known = prints.where("fingerprint is not null and asked is not null")
    distinct = stored(known.groupBy("fingerprint").agg(F.count("*").alias("documents"), F.max("asked").alias("asked")))
    keyed = distinct.select("*", F.posexplode(_keys_udf("fingerprint", F.lit(radius))).alias("place", "key"))
    large = keyed.groupBy("place", "key").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("parts")).where("parts > 1")
    dealt = keyed.join(broadcast_if_small(stored(large)), ["place", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.array(F.struct(F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("asked")))
    every = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(k.alias("part"), F.lit(True).alias("asked")))
    rows = dealt.select("place", "key", "fingerprint", "documents", F.inline(F.when(F.col("asked"), F.concat(own, every)).otherwise(own)))
    buckets = rows.repartition("place", "key", "part").sortWithinPartitions("place", "key", "part")
    near = buckets.mapInArrow(_near(radius), "fingerprint binary, near long").groupBy("fingerprint").agg(F.sum("near").alias("near"))
    asked = distinct.where("asked").join(near, "fingerprint", "left")
    return asked.select("fingerprint", (F.coalesce("near", F.lit(0)) + F.col("documents") - 1).alias("n_near"))
