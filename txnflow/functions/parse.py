"""Typing of transfer text into the canonical row.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation and never leave the JVM.  Bad input becomes null and the row
survives: parsing never raises, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.schema import AMOUNT_TYPE, TYPED_FIELDS, WIRE_FIELDS, WIRE_SCHEMA

# Event times on the wire: exactly yyyy/MM/dd HH:mm, two-digit fields, UTC.
EVENT_TIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"
EVENT_TIME_FORMAT = "yyyy/MM/dd HH:mm"

# Bank ids: an optional sign and ASCII digits after trimming.
BANK_PATTERN = r"^[+-]?[0-9]+$"

# Label spellings, compared after trimming and lower-casing.
TRUE_WORDS = ("1", "t", "true", "y", "yes")
FALSE_WORDS = ("0", "f", "false", "n", "no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy/MM/dd HH:mm`` text as a UTC timestamp; anything else is null.

    The offset is appended to the text so the result does not depend on the
    session time zone; impossible dates such as 02/30 give null.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT + " Z"))
    return F.when(c.rlike(EVENT_TIME_PATTERN), parsed)


def parse_bank(c: Column | str) -> Column:
    """Bank id text as int: ``010``, ``+10`` and `` 10 `` are 10; ``1.5`` is null."""
    t = _trimmed(_col(c))
    return F.when(t.rlike(BANK_PATTERN), t.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Amount text as ``decimal(15,2)``, rounded half up; unparsable or too large gives null."""
    return _col(c).try_cast(AMOUNT_TYPE)


def parse_label(c: Column | str) -> Column:
    """Laundering label text as boolean; unknown spellings give null."""
    t = F.lower(_trimmed(_col(c)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def decode_json(value: Column | str = "value") -> Column:
    """Message bytes to a struct of the eleven wire fields (all text).

    Keys match exactly, unknown keys are ignored and a JSON number keeps its
    text.  A value that is not a JSON object gives a struct of nulls.
    """
    return F.from_json(_col(value).cast("string"), WIRE_SCHEMA)


def type_transfer_columns(fields: dict[str, Column]) -> list[Column]:
    """Typed columns from eleven text columns keyed by typed name."""
    f = fields
    return [
        parse_timestamp(f["Timestamp"]).alias("Timestamp"),
        parse_bank(f["From_Bank"]).alias("From_Bank"),
        f["From_Account"].alias("From_Account"),
        parse_bank(f["To_Bank"]).alias("To_Bank"),
        f["To_Account"].alias("To_Account"),
        parse_amount(f["Amount_Received"]).alias("Amount_Received"),
        f["Receiving_Currency"].alias("Receiving_Currency"),
        parse_amount(f["Amount_Paid"]).alias("Amount_Paid"),
        f["Payment_Currency"].alias("Payment_Currency"),
        f["Payment_Format"].alias("Payment_Format"),
        parse_label(f["Is_Laundering"]).alias("Is_Laundering"),
    ]


def encode_json(fields: dict[str, Column] | None = None) -> Column:
    """Eleven text columns as one UTF-8 JSON object under the wire keys.

    Null fields are written as JSON null so every message carries all keys;
    values stay text and nothing is cast.
    """
    if fields is None:
        fields = {n: F.col(n) for n in TYPED_FIELDS}
    struct = F.struct(*[fields[t].cast("string").alias(w) for w, t in zip(WIRE_FIELDS, TYPED_FIELDS)])
    return F.to_json(struct, {"ignoreNullFields": "false"}).cast("binary")


def blank_to_null(c: Column | str) -> Column:
    """Empty string to null; whitespace is kept."""
    return F.nullif(_col(c), F.lit(""))
