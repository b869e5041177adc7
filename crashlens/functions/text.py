"""Text predicates and derived values over category columns.

Matching is exact and case-sensitive unless a helper says otherwise: the
extract uses sentinel strings for missing categories, and which of them an
analysis drops is part of the analysis, not of the loader.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_text(c: str | Column) -> Column:
    """Trimmed, inner white-space runs made one space, upper-cased."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(stripped, r"\s+", " "))


def any_contains(columns: list[str], text: str) -> Column:
    """True when any column contains ``text``; a NULL column does not block another."""
    return reduce(or_, [F.coalesce(F.col(c).contains(text), F.lit(False)) for c in columns])


def contains_any(c: str | Column, texts: list[str]) -> Column:
    """True when the column contains any of ``texts``; false for NULL."""
    col = _col(c)
    return reduce(or_, [F.coalesce(col.contains(t), F.lit(False)) for t in texts])


def not_in_values(c: str | Column, values: list[str]) -> Column:
    """Excludes the listed sentinels and NULL."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(values)


def damage_level(c: str | Column) -> Column:
    """Level n of a 'DAMAGED n...' text (n from 1 to 7), else NULL (int)."""
    digit = F.regexp_extract(_col(c), r"^DAMAGED ([1-7])", 1)
    return F.when(digit != "", digit.cast("int"))


def level_number_above(c: str | Column, level: int) -> Column:
    """True when the number in a 'DAMAGED n...' text is above ``level``; false otherwise."""
    number = F.regexp_extract(_col(c), r"DAMAGED ([0-9]+)", 1)
    return F.coalesce(F.when(number != "", number.try_cast("bigint") > level), F.lit(False))


def death_hour(c: str | Column) -> Column:
    """Hour (0-23) of an 'H:MM', 'HH:MM' or 'HH:MM:SS' time, else NULL (int)."""
    hour = F.regexp_extract(_col(c), r"^(?![0-9]:[0-9]{2}:)([0-9]{1,2}):[0-9]{2}(:[0-9]{2})?$", 1)
    value = F.when(hour != "", hour.cast("int"))
    return F.when(value <= 23, value)
