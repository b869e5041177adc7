"""Small hand-built crash tables for tests: full-width rows with only the named columns set.

Every row built here is made up for the tests.
"""

from __future__ import annotations

from crashlens.schemas import (
    CHARGE_COLUMNS,
    DAMAGE_COLUMNS,
    PERSON_COLUMNS,
    UNIT_COLUMNS,
    text_schema,
)


def _table(spark, columns, rows):
    schema = text_schema(columns)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def units(spark, rows):
    return _table(spark, UNIT_COLUMNS, rows)


def persons(spark, rows):
    return _table(spark, PERSON_COLUMNS, rows)


def charges(spark, rows):
    return _table(spark, CHARGE_COLUMNS, rows)


def damages(spark, rows):
    return _table(spark, DAMAGE_COLUMNS, rows)
