"""Corpus jobs: each reads the tables of a dataset root and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import decontamination, jaccard, language, line_rules, mixing, ranking, repeats, secret_scan, sharding, toxicity
from txnflow.tables import cut_lineage, read_table

SHARDS = 40


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, root, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"), mixing.draw(docs, 17).alias("draw")))
    plan = mixing.plan_mix(sized, mixing.ranked_weights(sized))
    mixed = mixing.with_copies(sized, cut_lineage(plan))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document, with its shard if there were one more."""
    docs = read_table(spark, root, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.when(docs["doc_id"].isNull(), docs["text"]).alias("text"),
    )
    placed = sharding.assign_shards(rows, [1.0] * SHARDS)
    grown = sharding.rendezvous_shard(sharding.record_key(placed), [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    judged = line_rules.judge_documents(read_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "common_chars"
    )


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages that occur again, and
    a digest of the others."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a document is in one of ``parts`` folds that its id decides."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == fold


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~_in_fold(5, 0)).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = ranking.fit_quality(docs, labels.where(~_in_fold(4, 2)).select("doc_id", F.col("quality").alias("label")))
    scored = ranking.score_quality(docs, model)
    good = (F.col("score") >= ranking.THRESHOLD).cast("int")
    return scored.select("doc_id", _in_fold(4, 2).alias("held_out"), "score", good.alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts, a digest of the pattern matches and all spans."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(written(known), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each web page, with what its text and markup say alone."""
    model = language.fit_text_model(read_table(spark, root, "documents"))
    return language.identify_languages(read_table(spark, root, "pages"), model)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also reworded."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("key")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to."""
    found = jaccard.near_duplicates(read_table(spark, root, "documents"), words=3, share=0.9)
    return found.select("doc_id", "n_shingles", "component_id")
