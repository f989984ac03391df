"""Data-quality rules for fact batches and the flags they set.

A rule is a small dataclass yielding aggregate expressions; all rules of all
batches are evaluated in one aggregation keyed by ``batch_id`` (partial
aggregation per task, one shuffle), and the report is unpivoted with
``inline``.  Flagging never drops a row and ``soundness`` only falls from 1
to 0: a null in a row flags that row, a failed minimum flags the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.parse import blank_to_null
from txnflow.operators.joins import broadcast_if_small
from txnflow.schema import FACT_COLUMNS, FACT_KEYS


@dataclass(frozen=True)
class NotNull:
    """Passes when the column has no null."""

    column: str
    rule: str = "not_null"

    def aggregates(self, tag: str) -> list[Column]:
        return [F.count_if(F.col(self.column).isNull()).alias(f"{tag}_bad")]

    def result(self, tag: str) -> Column:
        bad = F.col(f"{tag}_bad")
        return F.struct(
            F.lit(self.rule).alias("rule"),
            F.lit(self.column).alias("column_name"),
            (bad == 0).alias("success"),
            F.col("_rows").alias("row_count"),
            bad.alias("unexpected_count"),
            F.lit(None).cast("double").alias("observed_value"),
        )

    def row_flag(self) -> Column | None:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MinBetween:
    """Passes when the minimum non-null value lies within inclusive bounds.

    A missing bound is not checked; a column with no value fails.
    """

    column: str
    low: float | None = None
    high: float | None = None
    rule: str = "min_between"

    def aggregates(self, tag: str) -> list[Column]:
        return [F.min(self.column).cast("double").alias(f"{tag}_min")]

    def result(self, tag: str) -> Column:
        m = F.col(f"{tag}_min")
        ok = m.isNotNull()
        if self.low is not None:
            ok = ok & (m >= F.lit(float(self.low)))
        if self.high is not None:
            ok = ok & (m <= F.lit(float(self.high)))
        return F.struct(
            F.lit(self.rule).alias("rule"),
            F.lit(self.column).alias("column_name"),
            F.coalesce(ok, F.lit(False)).alias("success"),
            F.col("_rows").alias("row_count"),
            F.lit(None).cast("long").alias("unexpected_count"),
            m.alias("observed_value"),
        )

    def row_flag(self) -> Column | None:
        return None


def expect_not_null(column: str) -> NotNull:
    """Rule: ``column`` has no null."""
    return NotNull(column)


def expect_min_between(column: str, low: float | None = None, high: float | None = None) -> MinBetween:
    """Rule: the minimum of ``column`` lies within the inclusive bounds given."""
    return MinBetween(column, low, high)


# The ten fact rules: no null in any of the nine columns, and a count of at least 1.
FACT_RULES = tuple(NotNull(c) for c in FACT_COLUMNS) + (MinBetween("count", low=1),)


def stamp_batch(facts: DataFrame, batch_id: int) -> DataFrame:
    """Fact rows of one micro-batch with their ``batch_id`` and ``soundness`` 1."""
    cols = [F.col(c) for c in FACT_COLUMNS if c not in ("batch_id", "soundness")]
    return facts.select(*cols, F.lit(int(batch_id)).cast("long").alias("batch_id"), F.lit(1).alias("soundness"))


def flag_null_rows(batch: DataFrame, columns: list[str] | tuple[str, ...] = FACT_COLUMNS) -> DataFrame:
    """``soundness`` 0 on the rows that are null in any of ``columns``."""
    return apply_flags(batch, tuple(NotNull(c) for c in columns))


def flag_batch_on_min(batch: DataFrame, column: str = "count", low: float = 1) -> DataFrame:
    """``soundness`` 0 on every row of a batch whose minimum ``column`` is below ``low``."""
    return apply_flags(batch, (MinBetween(column, low=low),))


def prepare_fact_batch(facts: DataFrame) -> DataFrame:
    """Fact rows as the validator takes them: empty accounts null, soundness 1.

    An existing ``soundness`` is kept (it never rises back to 1).
    """
    cols = []
    for c in FACT_COLUMNS:
        if c in ("from_account", "to_account"):
            cols.append(blank_to_null(c).alias(c))
        elif c == "soundness":
            if "soundness" in facts.columns:
                cols.append(F.coalesce(F.col("soundness"), F.lit(1)).cast("int").alias("soundness"))
            else:
                cols.append(F.lit(1).alias("soundness"))
        else:
            cols.append(F.col(c))
    return facts.select(*cols)


def distinct_batch_rows(facts: DataFrame) -> DataFrame:
    """Replayed rows (identical within a batch) count once."""
    return facts.distinct()


def validation_report(batch: DataFrame, rules: tuple = FACT_RULES, batch_col: str = "batch_id") -> DataFrame:
    """One row per batch and rule: rule, column, success, counts, observed value."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rules):
        aggs += r.aggregates(f"r{i}")
    per_batch = batch.groupBy(batch_col).agg(*aggs)
    results = F.array(*[r.result(f"r{i}") for i, r in enumerate(rules)])
    return per_batch.select(F.col(batch_col).alias("batch_id"), F.inline(results))


def apply_flags(batch: DataFrame, rules: tuple = FACT_RULES, batch_col: str = "batch_id") -> DataFrame:
    """Set ``soundness`` to 0 on rows that fail a row rule, and on every row of
    a batch that fails a batch rule.

    The batches that fail are broadcast (behind a row-count check, which reads
    ``batch`` once), so the rows of a large batch stay in the tasks that hold them.
    """
    row_flags = [f for f in (r.row_flag() for r in rules) if f is not None]
    batch_rules = [(i, r) for i, r in enumerate(rules) if r.row_flag() is None]
    flagged = batch
    if batch_rules:
        aggs = []
        for i, r in batch_rules:
            aggs += r.aggregates(f"r{i}")
        verdicts = batch.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        ok = F.lit(True)
        for i, r in batch_rules:
            ok = ok & r.result(f"r{i}").getField("success")
        failed = broadcast_if_small(verdicts.where(~ok).select(F.col(batch_col).alias("_bid"), F.lit(True).alias("_batch_failed")))
        flagged = flagged.join(failed, flagged[batch_col].eqNullSafe(failed["_bid"]), "left")
    bad = F.coalesce(F.col("_batch_failed"), F.lit(False)) if batch_rules else F.lit(False)
    for f in row_flags:
        bad = bad | f
    out = flagged.withColumn("soundness", F.when(bad, F.lit(0)).otherwise(F.col("soundness")).cast("int"))
    return out.select(*batch.columns)


def validate_batch(facts: DataFrame, rules: tuple = FACT_RULES) -> DataFrame:
    """Fact batches with ``soundness`` set by the rules; replayed rows once."""
    prepared = prepare_fact_batch(distinct_batch_rows(facts))
    return apply_flags(prepared, rules)


def batch_report(facts: DataFrame, rules: tuple = FACT_RULES) -> DataFrame:
    """The validation report of fact batches as the validator sees them."""
    return validation_report(prepare_fact_batch(distinct_batch_rows(facts)), rules)


__all__ = [
    "NotNull",
    "MinBetween",
    "FACT_RULES",
    "FACT_KEYS",
    "prepare_fact_batch",
    "stamp_batch",
    "flag_null_rows",
    "flag_batch_on_min",
    "expect_not_null",
    "expect_min_between",
    "validation_report",
    "apply_flags",
    "validate_batch",
    "batch_report",
]
