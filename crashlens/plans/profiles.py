"""Data-quality profiles of the delivered tables: repeats, grains, missing values, domains.

Profiles that describe the delivery itself (repeats, missing values) read the
raw tables; profiles of what analyses see read clean tables. Wide profiles
are one aggregation per table: the per-column measures are computed in a
single scan and turned into rows afterwards, never one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import counter_value
from crashlens.operators import dedup_audit, dedup_rows, duplicate_report, key_check
from crashlens.schemas import (
    GRAIN_KEYS,
    PERSON_COLUMNS,
    TABLE_FILES,
    UNIT_COLUMNS,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedup_audit_report(tables: dict[str, DataFrame | tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: raw_rows, clean_rows and repeated_rows.

    ``tables`` maps table names to a raw table, or to ``(raw, clean)`` when the
    clean table already exists; then both counts are plain row counts (Parquet
    answers them from file footers), gathered for all tables in one union
    each and matched by table name.
    """
    staged = {name: entry for name, entry in tables.items() if isinstance(entry, tuple)}
    reports = [dedup_audit(entry).select(F.lit(name).alias("table_name"), "*")
               for name, entry in tables.items() if not isinstance(entry, tuple)]
    if staged:
        def counts(pick: int, column: str) -> DataFrame:
            return _union([pair[pick].agg(F.count(F.lit(1)).cast("bigint").alias(column))
                           .select(F.lit(name).alias("table_name"), column)
                           for name, pair in staged.items()])
        both = counts(0, "raw_rows").join(counts(1, "clean_rows"), "table_name")
        reports.append(both.select("table_name", "raw_rows", "clean_rows",
                                   (F.col("raw_rows") - F.col("clean_rows")).alias("repeated_rows")))
    return _union(reports)


def duplicate_rows_report(units: DataFrame) -> DataFrame:
    """Each distinct raw row occurring more than once, with ``copies``, most repeated first.

    Most of them occur twice. A digest orders rows with as many copies, so that
    they are sorted by many tasks and not by one.
    """
    return duplicate_report(units, "copies").orderBy(F.desc("copies"), F.xxhash64(*units.columns))


def grain_key_report(tables: dict[str, tuple[DataFrame, list[str]]],
                     already_clean: bool = False) -> DataFrame:
    """Per table: whether its grain columns identify its clean rows.

    ``tables`` maps a table name to ``(table, key columns)``; with
    ``already_clean`` the tables are taken as clean and not deduplicated again.
    """
    return _union([
        key_check(df, keys, already_clean).select(F.lit(name).alias("table_name"),
                                   F.lit(",".join(keys)).alias("key_columns"),
                                   "clean_rows", "repeated_keys", "is_key")
        for name, (df, keys) in tables.items()
    ])


def default_grains() -> dict[str, list[str]]:
    """Grain columns of each crash table, by stored table name."""
    return {TABLE_FILES[name]: keys for name, keys in GRAIN_KEYS.items()}


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULL rows, 'NA' rows and blank (empty or white-space) rows.

    Each table's values are unpivoted to (column, value) and counted per
    column in one aggregation, combined on the map side; one small expression
    serves every column. Non-text columns have 'NA' and blank counts 0.
    """
    profiles = []
    for name, df in tables.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        values = df.select(*[F.col(f.name).cast("string") for f in df.schema.fields]).unpivot(
            [], df.columns, "column_name", "value")
        v, is_text = F.col("value"), F.col("column_name").isin(text)
        counts = values.groupBy("column_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(v.isNull()).cast("bigint").alias("null_rows"),
            F.count_if(is_text & (v == "NA")).cast("bigint").alias("na_rows"),
            F.count_if(is_text & v.rlike(r"^\s*$")).cast("bigint").alias("blank_rows"))
        # Every column gets a row, also for an empty table; the list is as long as the schema.
        listed = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        zero = F.lit(0).cast("bigint")
        profiles.append(
            F.broadcast(listed).join(counts, "column_name", "left").select(
                F.lit(name).alias("table_name"), "column_name",
                *[F.coalesce(c, zero).alias(c) for c in ["rows", "null_rows", "na_rows", "blank_rows"]]))
    return _union(profiles)


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value of every listed text column with its row count (NULL is a value).

    One unpivot and one aggregation: each row becomes one row per column and
    the counts are combined on the map side before the shuffle.
    """
    long = df.unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def units_value_frequencies(units: DataFrame) -> DataFrame:
    """Value frequencies of the 35 text columns of clean units."""
    return value_frequencies(units, UNIT_COLUMNS[2:])


FACTOR_COLUMNS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def factor_values_mentioning(units: DataFrame, text: str = "ALCOHOL") -> DataFrame:
    """Distinct contributing-factor texts containing ``text``, per factor column."""
    long = units.unpivot([], FACTOR_COLUMNS, "column_name", "value")
    return long.where(F.col("value").contains(text)).distinct()


def orphan_rows_report(units: DataFrame, dependents: dict[str, DataFrame]) -> DataFrame:
    """Per dependent table: clean rows and distinct crashes whose crash has no unit rows.

    Unit crash ids are reduced to a distinct set first; the anti-join is a row
    filter, so it runs before removing repeats and shrinks what is shuffled.
    """
    unit_crashes = units.select("CRASH_ID").distinct()
    reports = []
    for name, df in dependents.items():
        orphans = dedup_rows(df.join(unit_crashes, "CRASH_ID", "left_anti"))
        reports.append(orphans.agg(
            F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
            F.count_distinct("CRASH_ID").cast("bigint").alias("orphan_crashes"),
        ).select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_crashes"))
    return _union(reports)


def typed_layer(df: DataFrame, columns: list[str], already_clean: bool = False) -> DataFrame:
    """Repeats removed, then every column ending in _CNT read as a whole number (else NULL).

    Repeats are removed before typing, so rows that differ only as 'NA'
    versus NULL in a counter stay two rows. ``already_clean`` skips the
    removal for a table that is clean already.
    """
    clean = df if already_clean else dedup_rows(df)
    return clean.select(*[
        counter_value(c).alias(c) if c.endswith("_CNT") else F.col(c) for c in columns
    ])


def clean_units_layer(units: DataFrame, already_clean: bool = False) -> DataFrame:
    """Clean units with the seven counters typed as bigint (unreadable counters NULL)."""
    return typed_layer(units, UNIT_COLUMNS, already_clean)


def clean_persons_layer(persons: DataFrame, already_clean: bool = False) -> DataFrame:
    """Clean persons with their seven counters typed as bigint (unreadable counters NULL)."""
    return typed_layer(persons, PERSON_COLUMNS, already_clean)


def persons_value_frequencies(persons: DataFrame) -> DataFrame:
    """Value frequencies of the 29 text columns of clean persons."""
    return value_frequencies(persons, PERSON_COLUMNS[3:])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (all of them when there are fewer)."""
    return df.limit(n)
