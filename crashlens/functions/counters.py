"""Counters delivered as text.

A counter's value is its text with surrounding white space removed, read as a
whole number when it is one (leading zeros allowed) and NULL otherwise. So
``'1'`` and ``' 01'`` read as 1, while ``'NA'``, ``'1.5'``, ``'-1'`` and NULL
read as NULL. Nothing raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only, with optional white space around them.
_WHOLE_NUMBER = r"^\s*([0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter_value(c: str | Column) -> Column:
    """The whole number a counter text holds, or NULL (bigint)."""
    digits = F.regexp_extract(_col(c), _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("bigint")).cast("bigint")


def counter_or_zero(c: str | Column) -> Column:
    """Like ``counter_value`` but a NULL or unreadable counter counts 0."""
    return F.coalesce(counter_value(c), F.lit(0).cast("bigint"))


def is_whole_number(c: str | Column) -> Column:
    """True when the text, trimmed, is a whole number; false for NULL."""
    return F.coalesce(_col(c).rlike(_WHOLE_NUMBER), F.lit(False))
