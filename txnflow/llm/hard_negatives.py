"""Hard negatives for training embeddings: rows of another label that score high, yet below the positives."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.tables import stored

#: Components are scored as whole numbers of 1 / SCALE.
SCALE = 256
#: Most candidates, and most anchors, that one task holds.
TILE_ROWS = 200_000
#: Places of each list that are read first; every next step reads twice as many.
FIRST_STEP = 16

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Candidates:
    """Vectors in a list for each dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray):
        self.ids, self.labels, self.parts = ids, labels, parts
        self.lists = np.argsort(parts.T, axis=1, kind="stable")

    def best(self, anchor: np.ndarray, able: np.ndarray, windows: Sequence[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, places and scores of the first ``most`` able candidates in it.

        Fagin's threshold algorithm: the lists are read step by step from the end where the
        anchor's component scores highest, and each new candidate is scored in
        full. No unseen candidate scores more than the values just read do together. Once
        that falls below the last score of every window, all windows are final.
        """
        total = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor <= 0)
        scores, seen = np.zeros(total, np.int64), np.zeros(total, bool)
        found = [np.zeros(0, np.int64) for _ in windows]
        done, step = 0, FIRST_STEP
        while done < total:
            end = min(done + step, total)
            new = np.zeros(total, bool)
            new[self.lists[up, total - end : total - done]] = True
            new[self.lists[down, done:end]] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scores[new] = self.parts[new] @ anchor
            done, step = end, step * 2
            limit = self.parts[self.lists[up, total - end], up] @ anchor[up] + self.parts[self.lists[down, end - 1], down] @ anchor[down]
            new = new[able[new]]
            final = True
            for k, (low, high) in enumerate(windows):
                found[k] = self._first(np.concatenate((found[k], new[(scores[new] >= low) & (scores[new] <= high)])), scores, most)
                final &= limit < (scores[found[k][-1]] if len(found[k]) == most else low)
            if final:
                break
        return [(x, scores[x]) for x in found]

    def _first(self, places: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """The places in order of falling score, equal ones by id."""
        return places[np.lexsort((self.ids[places], -scores[places]))[:most]]


def _candidates(table: pa.Table) -> Candidates:
    parts = table["parts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return Candidates(table["id"].to_numpy(), table["label"].to_numpy(), parts)


def _nearest_alike(most: int):
    """The best candidates of each anchor's label."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor": [], "id": [], "score": []}
        if rows.num_rows:
            known = _candidates(rows)
            for anchor in anchors.to_pylist():
                able = (known.labels == anchor["label"]) & (known.ids != anchor["id"])
                ((places, scores),) = known.best(np.array(anchor["parts"], np.int64), able, [(LEAST, MOST)], most)
                out["anchor"] += [anchor["id"]] * len(places)
                out["id"] += known.ids[places].tolist()
                out["score"] += scores.tolist()
        return pa.table(out, pa.schema([(name, pa.int64()) for name in out]))

    return run


def _nearest_other(most: int, low: int, high: int):
    """The best candidates of other labels within the window of each of an anchor's positives."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor": [], "positive": [], "positive_score": [], "id": [], "score": []}
        if rows.num_rows:
            known = _candidates(rows)
            for anchor in anchors.to_pylist():
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
                open_ = [k for k, (a, b) in enumerate(windows) if a <= b]
                found = known.best(np.array(anchor["parts"], np.int64), known.labels != anchor["label"], [windows[k] for k in open_], most) if open_ else []
                for k, (places, scores) in zip(open_, found):
                    positive = anchor["positives"][k]
                    out["anchor"] += [anchor["id"]] * len(places)
                    out["positive"] += [positive["id"]] * len(places)
                    out["positive_score"] += [positive["score"]] * len(places)
                    out["id"] += known.ids[places].tolist()
                    out["score"] += scores.tolist()
        return pa.table(out, pa.schema([(name, pa.int64()) for name in out]))

    return run


def _first_of(found: DataFrame, by: Sequence[str], most: int) -> DataFrame:
    """The first ``most`` rows of each group that the tasks' own best ones leave, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """id, label and ``parts``, the components as whole numbers, of all vectors that can take part."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kept = vectors.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", real))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = kept.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), parts.alias("parts")).alias("row"))
    return rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on ``id``. A
    candidate's score is its inner product with the anchor, over components in whole numbers
    of 1 / ``SCALE``; equal scores go by the smaller id. An anchor's positives are the
    first rows of its label but itself. Its hard negatives are the first rows of other labels that score
    from ``low`` to ``high`` percent of the positive. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Candidates and anchors are dealt to tiles of at most ``tile_rows`` rows each. Every anchor
    meets every tile of candidates, where the threshold algorithm finds its best ones, and the best of
    all tiles are the result. So no task holds more than a tile, whatever the labels' sizes.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Of several rows with one id the largest label and vector counts. Shorter vectors are
    filled up with zeros. Anchors without a positive, or whose positives score below 0, have no negatives.
    """
    rows = stored(whole_vectors(vectors))
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("parts")), F.lit(0))).first()
    filled = F.concat("parts", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(max(width, 1)) - F.size("parts"), F.lit(0))))
    rows = rows.withColumn("parts", filled)
    chosen = rows.where(anchors)
    tiles = max(ceil(total / tile_rows), min(total // 64 + 1, rows.sparkSession.sparkContext.defaultParallelism))
    blocks = ceil(chosen.count() / tile_rows) or 1
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("tile", part(tiles, 1)).withColumn("block", every(blocks)).groupBy("tile", "block")
    meet = lambda asked: dealt.cogroup(asked.withColumn("block", part(blocks, 2)).withColumn("tile", every(tiles)).groupBy("tile", "block"))

    alike = meet(chosen).applyInArrow(_nearest_alike(positives), "anchor long, id long, score long")
    best = _first_of(alike, ["anchor"], positives).groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(chosen.join(best, chosen["id"] == best["anchor"]).drop("anchor"))
    fields = "anchor long, positive long, positive_score long, id long, score long"
    other = _first_of(meet(asked).applyInArrow(_nearest_other(negatives, low, high), fields), ["anchor", "positive"], negatives)
    return other.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
