"""Misspelt texts and double reports are found. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from builders import units

from crashlens.plans import double_reports as double_report_steps
from crashlens.plans.double_reports import double_reports, key_columns, learn


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def reports(spark):
    """Crashes of one or two vehicles; every fifth is reported again with some details changed. One vehicle has many crashes."""
    pick, columns, rows = random.Random(3), ["VIN", "OWNR_ZIP", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "FORCE_DIR_1_ID",
                                             "VEH_DMAG_AREA_1_ID", "CONTRIB_FACTR_1_ID", "TOT_INJRY_CNT"], []
    sizes = [10**9, 500, 40, 300, 30, 12, 12, 15, 20, 5]
    for crash in range(1, 1201):
        for number in range(1, 2 + crash % 2):
            own = {c: f"{c[-3]}{pick.randrange(n)}" for c, n in zip(columns, sizes, strict=True)}
            if crash % 40 == 7:
                own |= {"VIN": "TAXI", "OWNR_ZIP": "1", "VEH_MAKE_ID": "CAB", "VEH_MOD_ID": "C", "VEH_MOD_YEAR": "9", "VEH_COLOR_ID": "YEL"}
            rows.append({"CRASH_ID": crash, "UNIT_NBR": number} | own)
            if crash % 5 == 0:
                changed = {c: pick.choice([None, f"{c[-3]}{pick.randrange(n)}"]) for c, n in zip(columns, sizes, strict=True) if pick.random() < 0.12}
                rows.append({"CRASH_ID": crash + 10_000, "UNIT_NBR": 3 - number} | own | changed)
    return units(spark, rows)


def test_second_reports_are_paired_with_the_first(reports):
    found = double_reports(reports).collect()
    right = [r for r in found if r.crash_b == r.crash_a + 10_000]
    assert len(right) >= 0.95 * len(found) and len(right) >= 0.9 * 240
    assert all(0.5 < r.match_probability <= 1 for r in found)


def test_pairs_that_meet_by_chance_are_ruled_out_before_texts_are_compared(reports, monkeypatch):
    compared, own = [], double_report_steps._possible

    def noted(pairs, *others):
        compared.append((pairs, own(pairs, *others)))
        return compared[0][1]

    monkeypatch.setattr(double_report_steps, "_possible", noted)
    found = {(r.crash_a, r.crash_b) for r in double_reports(reports).collect()}
    met, left = ({tuple(r) for r in df.select("a", "b").collect()} for df in compared[0])
    assert found <= left <= met and len(left) < len(met) / 2


def test_no_units_have_no_double_reports(spark):
    assert double_reports(units(spark, [])).count() == 0


def test_keys_tell_units_apart_and_differ():
    keys = key_columns({"id": 1e-6, "zip": 1e-3, "make": 0.05, "year": 0.05, "flag": 0.9}, 10_000)
    assert keys[0] == ["id"] and len({tuple(k) for k in keys}) > 1 and not any("flag" in k for k in keys)


def test_evidence_favours_what_equal_units_share():
    pick = np.random.default_rng(1)
    same = np.arange(2000) < 200
    patterns = (pick.random((2000, 12)) < np.where(same, 0.9, 0.2)[:, None]).astype(int)
    evidence, prior = learn(patterns)[0]
    assert (evidence[:, 1] > 1).all() and (evidence[:, 0] < -1).all() and prior < -1.5
