"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions import counter_value
from crashlens.plans.analyses import make_casualties
from crashlens.sources.catalog import CrashTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_crash_estimates_within_five_percent(spark, folder):
    units = CrashTables(spark, folder).raw("units")
    exact = {r[0]: r[1] for r in units.groupBy("VEH_LIC_STATE_ID")
             .agg(F.count_distinct("CRASH_ID")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_crashes_by_plate_state(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n, state


def test_age_quantiles_have_small_rank_error(spark, folder):
    persons = CrashTables(spark, folder).clean("persons")
    ages = sorted(r[0] for r in persons.select(counter_value("PRSN_AGE").alias("a"))
                  .where(F.col("a").between(0, 120)).collect())
    n = len(ages)
    for q, age in jobs.approx_person_age_quantiles(spark, folder).collect():
        low = sum(1 for a in ages if a < age)
        high = sum(1 for a in ages if a <= age)
        target = q * n
        assert low - 0.01 * n <= target <= high + 0.01 * n, (q, age)


def test_heavy_makes_include_the_big_and_exclude_the_small(spark, folder):
    units = CrashTables(spark, folder).clean("units")
    exact = {r[0]: r[1] for r in make_casualties(units, missing_as_zero=True).collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.approx_heavy_casualty_makes(spark, folder).collect()}
    for make, value in exact.items():
        if value >= 0.05 * total:
            assert make in got
        if value < 0.04 * total:
            assert make not in got
    for make, value in got.items():
        assert abs(value - exact[make]) <= 0.01 * exact[make]
