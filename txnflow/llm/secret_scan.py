"""Secrets in texts: known patterns, and strings whose characters look random."""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: Strings that may hold a key: long, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
#: Never secrets: UUIDs, times, and documented examples. "example" as a word of a path or name says nothing about a key beside it.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9TZ+_-]*$",
    r"(?i)(?<![/_=-])example(?![a-z]*[/_=-]+[a-z0-9])",
)
WINDOW = 20
#: Windows of a candidate that are looked at together, so that long strings take no more time for each character.
PIECE = 100
#: Least bits a character in a window, by the characters of the candidate.
HEX_BITS = 3.0
MIXED_BITS = 3.8


def _spans(text: Column, pattern: str) -> Column:
    """Start, end and text of each match, in code points.

    What lies between the matches gives their places: the text is split at
    them, and the lengths of parts and matches are added up.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"))
    none = F.lit(None).cast("array<struct<start:int,end:int,match:string>>")
    empty = F.coalesce(none, F.array().cast("array<struct<start:int,end:int,match:string>>"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _random_part(word: Column, window: int, least: Column) -> Column:
    """First and last end of the windows with at least ``least`` bits a character.

    The word is cut into pieces of ``PIECE`` windows, each long enough to hold them whole.
    """
    pieces = F.regexp_extract_all(word, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    place = lambda part, k, name: F.when(part[name] > 0, part[name] + k * PIECE)

    def ends(piece: Column, k: Column) -> Column:
        return F.transform(F.array(_random_windows(piece, window, least)), lambda part: F.struct(place(part, k, "first").alias("first"), place(part, k, "last").alias("last")))

    most = lambda found: F.struct(F.coalesce(F.array_min(found["first"]), F.lit(0)).alias("first"), F.coalesce(F.array_max(found["last"]), F.lit(0)).alias("last"))
    # a lambda over one element holds a value that is used twice
    return F.get(F.transform(F.array(F.flatten(F.transform(pieces, ends))), most), F.lit(0))


def _random_windows(word: Column, window: int, least: Column) -> Column:
    """First and last end of the random windows of a short word; 0 if there are none.

    The sum of n * log2(n) over the characters' counts gives a window's
    entropy. When the window moves by a character, only the terms of the one that leaves and
    the one that enters change: by how often each stands in the rest of the window.
    """
    term = lambda n: n * log2(n) if n else 0.0
    change = F.array(*[F.lit(term(n + 1) - term(n)) for n in range(window)])
    char = lambda i: F.substring(word, i, F.lit(1))
    often = lambda i, start, size: F.get(change, size - F.length(F.replace(F.substring(word, start, size), char(i), F.lit(""))))
    enters = lambda i: often(i, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
    leaves = lambda i: F.when(i > window, often(i - window, i - window + 1, F.lit(window - 1))).otherwise(0.0)

    def step(state: Column, moved: Column) -> Column:
        i, total = state["i"] + 1, state["sum"] + moved
        high = (i >= window) & (log2(window) - total / window >= least - 1e-9)
        return F.struct(
            i.alias("i"),
            total.alias("sum"),
            F.when(high & (state["first"] == 0), i).otherwise(state["first"]).alias("first"),
            F.when(high, i).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(F.lit(0).alias("i"), F.lit(0.0).alias("sum"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: enters(i) - leaves(i)), start, step)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, kind, end), in that order.

    Places count code points from 0, the end excluded. ``kind`` is an index
    into ``KINDS``. Patterns are matched from the left without overlap. An entropy
    span covers the windows of a candidate string that look random for its
    class, hexadecimal or mixed, unless an ``allowed`` pattern matches the whole
    candidate or is found in the span. Null and empty texts have none. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    value = lambda span: F.regexp_extract(span["match"], ASSIGN, 2)
    matches = lambda word, patterns: F.array_contains(F.array(*[word.rlike(p) for p in patterns], F.lit(False)), True)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != "secrets"]).alias("row"),
        F.filter(_spans(text, ASSIGN), lambda s: F.length(value(s)) >= 8).alias("assign"),
        F.filter(_spans(text, ACCESS), lambda s: s["end"] - s["start"] >= 16).alias("access"),
        _spans(text, HEX).alias("hex"),
        F.filter(_spans(text, CANDIDATE), lambda s: ~matches(s["match"], [f"^(?:{p})$" for p in allowed])).alias("entropy"),
    )
    least = lambda word: F.when(word.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
    entry = lambda start, kind, end: F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
    windows = F.transform("entropy", lambda s: F.struct(s["start"].alias("start"), s["match"].alias("match"), _random_part(s["match"], window, least(s["match"])).alias("part")))
    found = lambda w: F.substring(w["match"], w["part"]["first"] - window + 1, w["part"]["last"] - w["part"]["first"] + window)
    random = F.transform(
        F.filter(windows, lambda w: (w["part"]["first"] > 0) & ~matches(found(w), allowed)),
        lambda w: entry(w["start"] + w["part"]["first"] - window, 3, w["start"] + w["part"]["last"]),
    )
    known = lambda kind: F.transform(KINDS[kind], lambda s: entry(s["start"], kind, s["end"]))
    return rows.select("row.*", F.array_sort(F.concat(known(0), known(1), known(2), random)).alias("secrets"))
