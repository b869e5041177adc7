"""Structured Streaming jobs: distinct unit rows, running totals, archive ingest and overdue archives."""

from crashlens.streaming.streams import (
    archive_ingest_stream,
    female_licence_states_stream,
    make_casualties_stream,
    overdue_archives_stream,
    units_dedup_stream,
)

__all__ = [
    "archive_ingest_stream",
    "female_licence_states_stream",
    "make_casualties_stream",
    "overdue_archives_stream",
    "units_dedup_stream",
]
