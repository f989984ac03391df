"""Weighted rendezvous hashing of records into shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.running import running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that draws the highest score for ``key``.

    Each shard draws a number u in (0, 1) from the key and its own index and
    scores ``-weight / ln(u)``, which gives it a share of the keys in
    proportion to its weight. A shard added at the end only takes keys from
    the others; no key moves between old shards.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    scores = [F.struct((F.lit(-float(w)) / F.log(draw(i))).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_max(F.array(*scores))["shard"]


def record_key(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A stable bigint key: from the id, or from the text where the id is null."""
    return F.when(docs[id_column].isNotNull(), F.xxhash64(docs[id_column])).otherwise(F.xxhash64(docs[text_column], F.lit("text")))


def assign_shards(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    The id alone decides the shard; records without one go by their text.
    Repeated rows share a shard and take a slot each. Columns named ``shard``
    or ``slot`` are replaced. An empty table stays empty.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c not in ("shard", "slot")])
    keyed = docs.select(row.alias("row"), record_key(docs, id_column, text_column).alias("key"))
    placed = keyed.select("row", "key", F.lit(1).alias("one"), rendezvous_shard(F.col("key"), weights).cast("long").alias("shard"))
    return running_total(placed, "shard", "key", "one", "slot").select("row.*", F.col("shard").cast("int").alias("shard"), "slot")
