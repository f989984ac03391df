"""Mixing sources to target weights with a limit on repetition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.running import running_total
from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn("weight", (place % cycle + 1).cast("double"))


def capped_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Share the total of ``size`` among sources by ``weight``, by water-filling.

    ``sources`` has a row per source: source, size, weight. A source whose
    share is over ``max_epochs`` times its size is clamped there. What it
    cannot take is shared again among the others by weight, until no share is
    over its limit. Adds ``target``.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    shares = sources.withColumn("clamped", F.lit(False))
    total = sources.agg(F.sum("size")).first()[0] or 0
    clamped = -1
    while True:
        held, weight, count = shares.agg(
            F.coalesce(F.sum(F.when(F.col("clamped"), limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~F.col("clamped"), F.col("weight"))), F.lit(0.0)),
            F.count_if("clamped"),
        ).first()
        level = (total - held) / weight if weight else 0.0
        share = F.col("weight") * F.lit(level)
        if count == clamped:
            return shares.withColumn("target", F.when(F.col("clamped"), limit).otherwise(share)).drop("clamped")
        clamped = count
        # the level only rises, so one comparison states every clamp so far
        shares = sources.withColumn("clamped", F.col("weight") * F.lit(level) > limit)


def draw(docs: DataFrame, seed: int, id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A seeded random bigint for each record, the same in every run."""
    return F.xxhash64(docs[id_column], F.when(docs[id_column].isNull(), docs[text_column]), F.lit(seed))


def plan_mix(sized: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """What to take of each source: one row per source.

    ``sized`` has source, size and draw for each document, ``weights`` has
    source and weight. Every document of a source is taken ``whole`` times. The
    draws order the documents at random; some are taken once more, each that
    fits into the words that the target still needs. ``runs`` tells which: those
    with a draw above ``after`` and up to ``upto`` and at most ``most`` words.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"))
    sources = cut_lineage(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(sizes["source"], "size", "weight"))
    key = lambda df: F.xxhash64(df["source"], df["source"].isNull())
    planned = cut_lineage(
        capped_targets(sources, max_epochs)
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int"))
        .withColumns({"rest": F.col("target") - F.col("whole") * F.col("size"), "key": key(sources)})
    )
    full = sized.where("size > 0")
    left = full.select(key(full).alias("key"), "draw", "size")
    gaps = planned.select("key", F.col("rest").alias("most"), F.lit(None).cast("long").alias("after"))
    runs = []
    while True:
        # what is larger than the gap is left out, so that later documents get their turn
        later = (F.col("size") <= F.col("most")) & (F.col("after").isNull() | (F.col("draw") > F.col("after")))
        left = cut_lineage(left.join(broadcast_if_small(gaps), "key").where(later))
        if left.isEmpty():
            break
        end = F.col("before") + F.col("size")
        fitting = running_total(left, "key", "draw", "size", "before").where(end <= F.col("most"))
        runs.append(cut_lineage(fitting.groupBy("key", "most", "after").agg(F.max("draw").alias("upto"), F.max(end).alias("filled"))))
        gaps = runs[-1].select("key", (F.col("most") - F.col("filled")).alias("most"), F.col("upto").alias("after"))
        left = left.select("key", "draw", "size")
    none = planned.select("key", *[F.lit(None).cast(t).alias(c) for c, t in (("most", "double"), ("after", "long"), ("upto", "long"), ("filled", "long"))]).limit(0)
    taken = reduce(DataFrame.union, runs, none).groupBy("key").agg(F.collect_list(F.struct("after", "upto", "most")).alias("runs"))
    return planned.join(taken, "key", "left").select("source", F.col("size").alias("source_size"), "target", "whole", "runs")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document, with source, size and draw, to its source's plan and add ``copies``."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "_source"))
    within = lambda run: (run["after"].isNull() | (docs["draw"] > run["after"])) & (docs["draw"] <= run["upto"]) & (docs["size"] <= run["most"])
    once_more = F.coalesce(F.exists("runs", within), F.lit(False))
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).withColumn("copies", F.col("whole") + once_more.cast("int")).drop("_source")


def mix_sources(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17, weights: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: ``docs``, with each row as often as the mix takes it.

    Needs doc_id, text and source. Sources without weights get 1, 2, 3,
    repeating, by name. A null source is a source. Texts without words have
    size 0: they follow their source's repetitions but never fill a target.
    Repeated rows are drawn alike. Other columns pass through.
    """
    sized = cut_lineage(docs.select("source", word_count(docs["text"]).alias("size"), draw(docs, seed).alias("draw")))
    plan = cut_lineage(plan_mix(sized, ranked_weights(sized) if weights is None else weights, max_epochs))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count(docs["text"]).alias("size"), draw(docs, seed).alias("draw"))
    taken = with_copies(rows, plan).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")
