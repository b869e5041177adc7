"""Every job that has an answer in SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables, with brute-force joins
where the jobs count joined rows without producing them. Both the small
scale and the odd tables (NULLs, repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from crashlens import jobs
from sql_answers import PLANS, answer_sql, assert_same

NAMES = sorted(p.stem for p in PLANS.glob("*.sql"))


def test_every_sql_answer_has_a_job():
    assert NAMES
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), small, answer_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, answer_sql(name))
