"""Answers kept current by deliveries equal full runs, also after repeats and stops. All rows are made up."""

from __future__ import annotations

import os
import random

import pytest

from builders import charges, persons, units
from crashlens.plans import analyses, standing_answers
from crashlens.plans.standing_answers import answers_by_delivery, apply_delivery


def made_up(seed: int, count: int) -> tuple[list[dict], list[dict], list[dict]]:
    pick = random.Random(seed)
    keys = [{"CRASH_ID": pick.randrange(1, 9), "UNIT_NBR": pick.randrange(3)} for _ in range(count)]

    def one(*texts: str) -> str | None:
        return pick.choice([*texts, None])

    return (
        [k | {"VEH_BODY_STYL_ID": one("VAN", "CAR", "NA"), "VEH_MAKE_ID": one("FORD", "KIA"), "VEH_LIC_STATE_ID": one("TX", "OK", "98"),
              "VEH_COLOR_ID": one("RED", "BLU", "NA"), "CONTRIB_FACTR_1_ID": one("UNDER INFLUENCE - ALCOHOL", "OTHER")} for k in keys],
        [k | {"PRSN_NBR": 1, "PRSN_ETHNICITY_ID": one("WHITE", "BLACK", "NA"), "DRVR_ZIP": one("78701", "78702"),
              "DRVR_LIC_TYPE_ID": one("DRIVER LICENSE", "NONE")} for k in keys],
        [k | {"PRSN_NBR": 1, "CHARGE": one("SPEEDING", "NO LIGHTS")} for k in keys])


def frames(spark, rows):
    return [make(spark, own).dropDuplicates() for make, own in zip((units, persons, charges), rows, strict=True)]


def full_run(spark, deliveries) -> list[tuple]:
    u, p, c = frames(spark, [sum((d[k] for d in deliveries), []) for k in range(3)])
    return sorted([("A5", r[0], r[1]) for r in analyses.top_ethnicity_by_body_style(p, u).collect()]
                  + [("A6", r[0], str(r[1])) for r in analyses.alcohol_zip_codes(u, p).collect()]
                  + [("A8", r[0], str(r[1])) for r in analyses.speeding_makes(c, p, u).collect()], key=str)


def answers(spark, target: str, delivery: int) -> list[tuple]:
    return sorted((tuple(r)[1:] for r in answers_by_delivery(spark, target).where(f"delivery = {delivery}").collect()), key=str)


def test_answers_follow_deliveries_through_repeats_and_stops(spark, scratch, monkeypatch):
    target, deliveries = os.path.join(scratch, "answers"), [made_up(k, 25) for k in range(3)]
    apply_delivery(spark, target, 1, *frames(spark, deliveries[0]))
    assert answers(spark, target, 1) == full_run(spark, deliveries[:1])

    # The second delivery brings the first one again, and is stopped before its end.
    both = [a + b for a, b in zip(*deliveries[:2], strict=True)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(standing_answers, "_answers", lambda totals: (_ for _ in ()).throw(KeyboardInterrupt))
        apply_delivery(spark, target, 2, *frames(spark, both))
    assert answers(spark, target, 2) == []
    for _ in range(2):
        apply_delivery(spark, target, 2, *frames(spark, both))
        assert answers(spark, target, 2) == full_run(spark, deliveries[:2])

    apply_delivery(spark, target, 3, *frames(spark, deliveries[2]))
    assert answers(spark, target, 3) == full_run(spark, deliveries)


def test_an_empty_delivery(spark, scratch):
    apply_delivery(spark, scratch, 1, *frames(spark, ([], [], [])))
    assert answers_by_delivery(spark, scratch).count() == 0
