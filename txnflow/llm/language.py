"""The language of web pages, from their text, markup, address and host."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.sample import MAX_LABELLED, labelled_texts, summed
from txnflow.llm.text import FOLDED, SPACE, Block, blocks
from txnflow.operators.joins import broadcast_if_small
from txnflow.tables import cut_lineage

BUCKETS = 1 << 16
#: A text's log-likelihood counts as if its n-grams were at most this many:
#: overlapping n-grams are far from independent evidence.
EVIDENCE_GRAMS = 40
#: Pages that a host's or domain's parent weighs as much as.
PARENT_PAGES = 5.0
#: Most languages that are told apart.
MAX_LANGUAGES = 200

#: Comments and raw text, which end with the page if nothing closes them, and other tags.
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<[^<>]*>")
_ENTITY = re.compile(r"&#?\w+;")
#: Elements that hold no text of the page itself, with the pattern that closes them.
_ASIDE = [(re.compile(rf"<{name}\b.*?</{name}\s*>", re.S | re.I), re.compile(rf"</{name}\s*>", re.I)) for name in ("nav", "noscript", "template")]


def visible_text(html: str | None) -> str:
    """What a reader sees of a page: no markup, scripts, styles, menus or comments.

    The time grows with the page's length, whatever its markup leaves open.
    """
    text = _RAW.sub(" ", html or "")
    for element, close in _ASIDE:
        # beyond the last closing tag nothing can match
        end = max((m.end() for m in close.finditer(text)), default=0)
        text = element.sub(" ", text[:end]) + text[end:]
    return _ENTITY.sub(" ", _TAG.sub(" ", text))


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of three bytes."""
    codes = np.where(SPACE, FOLDED[32], FOLDED)[block.data]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = np.uint64(0x9E3779B97F4A7C15)
    mix = ((codes[:-2] * step + codes[1:-1]) * step + codes[2:]) * step
    rows = np.searchsorted(block.offsets, np.arange(len(mix)), "right") - 1
    inside = np.arange(len(mix)) + 3 <= block.offsets[rows + 1]
    return rows[inside], (mix >> np.uint64(48)).astype(np.int64)[inside]


@dataclass
class TextModel:
    """Log-probability of each n-gram bucket by language."""

    languages: list[str]
    logs: np.ndarray

    def likelihoods(self, block: Block) -> np.ndarray:
        """Log-likelihood of each text by language, on at most ``EVIDENCE_GRAMS`` n-grams' worth."""
        rows, buckets = _grams(block)
        count = np.bincount(rows, minlength=len(block))
        sums = np.column_stack([np.bincount(rows, x[buckets], len(block)) for x in self.logs])
        return sums * (np.minimum(count, EVIDENCE_GRAMS) / np.maximum(count, 1))[:, None]


def fit_text_model(docs: DataFrame, max_labelled: int = MAX_LABELLED) -> TextModel:
    """Learn n-gram frequencies from up to ``max_labelled`` documents with a ``lang``.

    Without any, the model knows no language.
    """
    known = docs.where("lang is not null and lang != ''")
    languages = sorted(r[0] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect())
    if not languages:
        return TextModel([], np.zeros((0, BUCKETS)))
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    texts = labelled_texts(docs, known.select("doc_id", place.alias("label")).where("label >= 0"), max_labelled)

    def counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for block in blocks(batch["text"]):
                rows, buckets = _grams(block)
                np.add.at(out, (labels[block.first + rows], buckets), 1)
        return out

    found = summed(texts, counts, np.zeros((len(languages), BUCKETS), np.int64)) + 0.5
    return TextModel(languages, np.log(found / found.sum(1, keepdims=True)))


def _page_parts(pages: DataFrame) -> DataFrame:
    """page_id and html of each page with its host and declared language, empty if it has none."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})\b""", 1))
    return pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), "html")


def _read_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Address parts, declared language and text log-likelihoods (l0, l1, ...) of each page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    names = [f"l{k}" for k in range(len(model.languages))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                for block in blocks(pa.array([visible_text(x.as_py()) for x in part["html"]], pa.string())):
                    rows = part.slice(block.first, len(block)).select(["page_id", "host", "declared"])
                    yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, shared.value.likelihoods(block).T)], [*rows.schema.names, *names])

    rows = _page_parts(pages)
    kind = pages.schema["page_id"].dataType.simpleString()
    read = rows.mapInArrow(run, f"page_id {kind}, host string, declared string, {', '.join(f'{n} double' for n in names)}")
    labels = F.split("host", r"\.")
    return read.withColumn("suffix", F.element_at(labels, -1)).withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))


def _normal(logs: Sequence[Column], names: Sequence[str]) -> dict[str, Column]:
    """Probabilities from logarithms up to a constant."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = sum((F.exp(x - top) for x in logs), F.lit(0.0))
    return {n: F.exp(x - top) / total for n, x in zip(names, logs)}


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """The most probable language of each page (page_id, url, html).

    The text's likelihoods are combined with three other pieces of evidence,
    all learned from the pages by grouped sums of what their texts say:

    * how often pages of a language declare each ``<html lang>``;
    * how often their addresses end in each suffix;
    * the languages of the host's other pages, smoothed towards those of its
      domain, and these towards those of all pages.

    A missing declaration or address is a value like any other. Ties go to the
    language that comes first by name. Repeated rows are separate pages. If the model
    knows no language, lang, probability and text_lang are null.
    """
    shown = [F.nullif("declared", F.lit("")).alias("declared_lang"), F.nullif("host", F.lit("")).alias("host")]
    if not model.languages:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("lang", "string"), ("probability", "double"), ("text_lang", "string"))]
        return _page_parts(pages).select("page_id", *none, *shown)
    count = range(len(model.languages))
    texts, said = [f"l{k}" for k in count], [f"t{k}" for k in count]
    read = _read_pages(pages, model)
    read = cut_lineage(read.withColumns(_normal([F.col(c) for c in texts], said)))
    sums = lambda by, into: read.groupBy(by).agg(*[F.sum(t).alias(f"{into}{k}") for k, t in enumerate(said)])
    totals = read.agg(F.count("*"), *[F.sum(t) for t in said]).first()
    pages_, shares = totals[0], [(x or 0.0) + 0.5 for x in totals[1:]]
    shares = [x / sum(shares) for x in shares]
    fused = read
    for by, into in (("declared", "d"), ("suffix", "s"), ("domain", "m"), ("host", "h")):
        fused = fused.join(broadcast_if_small(cut_lineage(sums(by, into))), by)
    one = lambda name, k: F.greatest(F.col(f"{name}{k}"), F.lit(0.0))
    other = lambda name, k: F.greatest(F.col(f"{name}{k}") - F.col(said[k]), F.lit(0.0))
    logs = []
    for k in count:
        size = lambda name: sum((other(name, j) for j in count), F.lit(0.0))
        domain = (other("m", k) + PARENT_PAGES * shares[k]) / (size("m") + PARENT_PAGES)
        host = (other("h", k) + PARENT_PAGES * domain) / (size("h") + PARENT_PAGES)
        held = shares[k] * max(pages_, 1) + 1.0
        logs.append(F.col(texts[k]) + F.log((one("d", k) + 0.1) / held) + F.log((one("s", k) + 0.1) / held) + F.log(host))
    chances = [f"p{k}" for k in count]
    fused = fused.withColumns(_normal(logs, chances))
    best = lambda columns: F.array_position(F.array(*columns), F.array_max(F.array(*columns))).cast("int")
    names = F.array(*map(F.lit, model.languages))
    return fused.select(
        "page_id",
        F.element_at(names, best(chances)).alias("lang"),
        F.array_max(F.array(*chances)).alias("probability"),
        F.element_at(names, best(said)).alias("text_lang"),
        *shown,
    )
