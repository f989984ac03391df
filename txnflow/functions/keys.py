"""Text keys of stored per-account totals: ``bank+account``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_key(bank: Column | str, account: Column | str) -> Column:
    """``bank+account``: the bank as a plain integer, then the account text unchanged."""
    bank = F.col(bank) if isinstance(bank, str) else bank
    account = F.col(account) if isinstance(account, str) else account
    return F.concat(bank.cast("string"), F.lit("+"), account)


def split_account_key(key: Column | str) -> tuple[Column, Column]:
    """(bank, account) from ``bank+account``, split at the first ``+``.

    The account may itself contain ``+``.  A bank text that is not an
    integer gives a null bank.
    """
    key = F.col(key) if isinstance(key, str) else key
    bank_text = F.substring_index(key, "+", 1)
    bank = F.when(bank_text.rlike(r"^[+-]?[0-9]+$"), bank_text.try_cast("int"))
    pos = F.instr(key, "+")
    account = F.when(pos > 0, key.substr(pos + 1, F.length(key)))
    return bank, account
