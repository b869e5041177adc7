"""Column helpers on hand-built values, including the awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions import (
    any_contains,
    contains_any,
    counter_or_zero,
    counter_value,
    damage_level,
    death_hour,
    is_whole_number,
    level_number_above,
    normal_text,
    not_in_values,
)


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def _apply(spark, values, expr):
    df = _one_column(spark, values).withColumn("i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_counter_value_reads_whole_numbers_only(spark):
    values = ["1", "01", " 1 ", "2", "NA", None, "1.5", "-1", "", "99999999999999999999999"]
    assert _apply(spark, values, counter_value("x")) == [1, 1, 1, 2, None, None, None, None, None, None]
    assert _apply(spark, values, counter_or_zero("x")) == [1, 1, 1, 2, 0, 0, 0, 0, 0, 0]


def test_whole_number_test_is_false_for_null(spark):
    assert _apply(spark, ["98", " 97 ", "TX", None, "NA"], is_whole_number("x")) == [
        True, True, False, False, False]


def test_normal_text(spark):
    values = ["speeding", " SPEEDING", "FAIL  TO\tCONTROL   SPEED ", None]
    assert _apply(spark, values, normal_text("x")) == [
        "SPEEDING", "SPEEDING", "FAIL TO CONTROL SPEED", None]


def test_damage_levels(spark):
    values = ["DAMAGED 1 MINIMUM", "DAMAGED 5", "DAMAGED 7 HIGHEST", "NO DAMAGE", "NA", None,
              "INVALID VALUE", "DAMAGED 8"]
    assert _apply(spark, values, damage_level("x")) == [1, 5, 7, None, None, None, None, None]
    assert _apply(spark, values, level_number_above("x", 4)) == [
        False, True, True, False, False, False, False, True]


def test_death_hours(spark):
    values = ["04:43:00", "4:43", "23:59", "24:00", "12:3", "noon", None, "07:15:00 ", "4:43:00"]
    assert _apply(spark, values, death_hour("x")) == [4, 4, 23, None, None, None, None, None, None]


def test_contains_helpers_treat_null_as_false(spark):
    df = spark.createDataFrame(
        [(None, "UNDER INFLUENCE - ALCOHOL"), ("NONE", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(any_contains(["a", "b"], "ALCOHOL")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(contains_any("a", ["NO DAMAGE", "NONE"])).collect()] == [False, True, False]


def test_not_in_values_drops_null_and_sentinels(spark):
    values = ["NA", "UNKNOWN", "OTHER", None, "OTHER  (EXPLAIN IN NARRATIVE)", "OTHER (EXPLAIN IN NARRATIVE)"]
    kept = _apply(spark, values, not_in_values("x", ["NA", "UNKNOWN", "OTHER  (EXPLAIN IN NARRATIVE)"]))
    assert kept == [False, False, True, False, False, True]
