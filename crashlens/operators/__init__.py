"""Reusable table operators: dedup, ranking, pair counting, profiling, sets, sampling, graphs."""

from crashlens.operators.dedup import dedup_audit, dedup_rows, dedup_table, duplicate_report, key_check
from crashlens.operators.pairs import joined_row_counts, matched_row_counts
from crashlens.operators.ranking import (
    desc_then_key,
    joined_values,
    number_rows,
    number_within_groups,
    rank_band,
    top_k,
    top_per_group,
)

__all__ = [
    "dedup_audit",
    "dedup_rows",
    "dedup_table",
    "desc_then_key",
    "duplicate_report",
    "joined_row_counts",
    "joined_values",
    "matched_row_counts",
    "key_check",
    "number_rows",
    "number_within_groups",
    "rank_band",
    "top_k",
    "top_per_group",
]
