"""Column expressions: parsing, encoding and key handling for transfers."""

from txnflow.functions.parse import (
    blank_to_null,
    decode_json,
    encode_json,
    parse_amount,
    parse_bank,
    parse_timestamp,
    parse_label,
    type_transfer_columns,
)
from txnflow.functions.keys import account_key, split_account_key

__all__ = [
    "blank_to_null",
    "decode_json",
    "encode_json",
    "parse_amount",
    "parse_bank",
    "parse_timestamp",
    "parse_label",
    "type_transfer_columns",
    "account_key",
    "split_account_key",
]
