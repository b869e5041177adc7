"""Readers and writers: table catalogs, CSV files, zipped extracts and result sinks."""

from crashlens.sources.catalog import CrashTables, register_views
from crashlens.sources.csv import load_csv, load_csv_catalog, load_csv_inferred

__all__ = [
    "CrashTables",
    "load_csv",
    "load_csv_catalog",
    "load_csv_inferred",
    "register_views",
]
