"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "crash_units", "crash_persons", "crash_charges", "crash_damages",
    "crash_endorsements", "crash_restrictions", "extract_archives",
    "study_persons", "study_units",
]

PLANS = Path(__file__).resolve().parent.parent / "crashlens" / "plans"


def answer_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in row) for row in rows),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same(spark_df, folder: str, sql: str) -> None:
    columns, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normal_rows(tuple(r) for r in spark_df.collect())
    want = normal_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
