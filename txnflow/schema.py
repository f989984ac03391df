"""Schemas of the transfer data model.

A transfer travels as eleven text fields ("wire" form, JSON message keys or
CSV columns by position), is typed into the canonical row, and is counted
into hourly fact rows.
"""

from pyspark.sql import types as T

# The eleven wire keys of a transfer message, in CSV column order.
WIRE_FIELDS = (
    "Timestamp",
    "From Bank",
    "From Account",
    "To Bank",
    "To Account",
    "Amount Received",
    "Receiving Currency",
    "Amount Paid",
    "Payment Currency",
    "Payment Format",
    "Is Laundering",
)

# Typed column names: each space in a wire name becomes an underscore.
TYPED_FIELDS = tuple(name.replace(" ", "_") for name in WIRE_FIELDS)

AMOUNT_TYPE = T.DecimalType(15, 2)

WIRE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in WIRE_FIELDS])

# A CSV drop read by position: the typed names, every column text.
LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TYPED_FIELDS])

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp", T.TimestampType(), True),
        T.StructField("From_Bank", T.IntegerType(), True),
        T.StructField("From_Account", T.StringType(), True),
        T.StructField("To_Bank", T.IntegerType(), True),
        T.StructField("To_Account", T.StringType(), True),
        T.StructField("Amount_Received", AMOUNT_TYPE, True),
        T.StructField("Receiving_Currency", T.StringType(), True),
        T.StructField("Amount_Paid", AMOUNT_TYPE, True),
        T.StructField("Payment_Currency", T.StringType(), True),
        T.StructField("Payment_Format", T.StringType(), True),
        T.StructField("Is_Laundering", T.BooleanType(), True),
    ]
)

# A record of the transfer topic as a consumer receives it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

RECORD_ID = ("topic", "partition", "offset")

# Columns that identify the hourly fact group, in fact-table order.
FACT_KEYS = ("from_bank", "from_account", "to_bank", "to_account")

FACT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("from_bank", T.IntegerType(), True),
        T.StructField("from_account", T.StringType(), True),
        T.StructField("to_bank", T.IntegerType(), True),
        T.StructField("to_account", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)

FACT_SCHEMA = T.StructType(
    FACT_ROW_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("soundness", T.IntegerType(), True),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("rule", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("unexpected_count", T.LongType(), True),
        T.StructField("observed_value", T.DoubleType(), True),
    ]
)

TOTALS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("account_key", T.StringType(), True),
        T.StructField("total", T.StringType(), True),
    ]
)

RATE_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate_date", T.DateType(), True),
        T.StructField("eur_per_unit", T.DecimalType(18, 8), True),
        T.StructField("published_at", T.TimestampType(), True),
    ]
)
