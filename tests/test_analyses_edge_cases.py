"""The analyses on tiny hand-built tables whose answers are known in advance."""

from __future__ import annotations

import builders
from crashlens.operators import dedup_rows
from crashlens.plans import analyses, as_asked


def _values(df, column):
    return [r[column] for r in df.collect()]


def test_identical_rows_with_null_count_once(spark):
    p = builders.persons(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
    ])
    assert dedup_rows(p).count() == 1
    assert _values(analyses.male_fatality_count(dedup_rows(p)), "persons") == [1]


def test_rows_differing_as_na_and_null_stay_two(spark):
    p = builders.persons(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1", "PRSN_AGE": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1", "PRSN_AGE": None},
    ])
    assert _values(analyses.male_fatality_count(dedup_rows(p)), "persons") == [2]
    assert _values(as_asked.male_fatal_crashes(p), "crashes") == [1]


def test_two_men_killed_in_one_crash(spark):
    p = builders.persons(spark, [
        {"CRASH_ID": 7, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": 7, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "01"},
        {"CRASH_ID": 8, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "2"},
        {"CRASH_ID": 9, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "NA"},
        {"CRASH_ID": 10, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE ", "DEATH_CNT": "1"},
        {"CRASH_ID": 11, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": None},
    ])
    assert _values(analyses.male_fatality_count(p), "persons") == [2]
    assert _values(as_asked.male_fatal_crashes(p), "crashes") == [1]


def test_motorcycle_kinds(spark):
    u = builders.units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": i, "VEH_BODY_STYL_ID": style}
        for i, style in enumerate(["MOTORCYCLE", "POLICE MOTORCYCLE", "motorcycle", None])
    ])
    assert _values(analyses.two_wheeler_count(u), "units") == [2]


def test_na_state_can_win_and_empty_input_gives_no_row(spark):
    rows = [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE",
             "DRVR_LIC_STATE_ID": "NA" if i < 3 else "Texas"} for i in range(5)]
    p = builders.persons(spark, rows)
    assert [tuple(r) for r in analyses.top_female_licence_state(p).collect()] == [("NA", 3)]
    males = builders.persons(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"}])
    assert analyses.top_female_licence_state(males).collect() == []
    assert analyses.female_licence_states(males).collect() == []


def _makes(spark, n):
    return builders.units(spark, [
        {"CRASH_ID": m, "UNIT_NBR": 1, "VEH_MAKE_ID": f"M{m:02d}", "TOT_INJRY_CNT": str(m), "DEATH_CNT": "0"}
        for m in range(n)
    ])


def test_band_sizes(spark):
    assert analyses.casualty_make_band(_makes(spark, 16)).count() == 10
    assert analyses.casualty_make_band(_makes(spark, 6)).count() == 2
    assert analyses.casualty_make_band(_makes(spark, 4)).count() == 0
    assert _values(analyses.casualty_make_band_list(_makes(spark, 4)), "makes") == [""]
    assert as_asked.casualty_make_band_as_asked(_makes(spark, 16)).count() == 11


def test_band_ties_break_by_make(spark):
    u = builders.units(spark, [
        {"CRASH_ID": m, "UNIT_NBR": 1, "VEH_MAKE_ID": name, "TOT_INJRY_CNT": "5", "DEATH_CNT": "0"}
        for m, name in enumerate("QWERTYUIOPASDFGH")
    ])
    band = _values(analyses.casualty_make_band(u.repartition(5)), "VEH_MAKE_ID")
    assert band == sorted("QWERTYUIOPASDFGH")[4:14]


def test_missing_counter_makes_unit_add_nothing(spark):
    u = builders.units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": None, "DEATH_CNT": "1"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_MAKE_ID": "A", "TOT_INJRY_CNT": "2", "DEATH_CNT": "0"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_MAKE_ID": "B", "TOT_INJRY_CNT": "NA", "DEATH_CNT": "0"},
    ])
    totals = {r[0]: r[1] for r in analyses.make_casualties(u).collect()}
    assert totals == {"A": 2, "B": None}
    zero = {r[0]: r[1] for r in analyses.make_casualties(u, missing_as_zero=True).collect()}
    assert zero == {"A": 3, "B": 0}


def test_crash_level_pairs_are_counted(spark):
    u = builders.units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": None, "CONTRIB_FACTR_2_ID": "HAD BEEN DRINKING - ALCOHOL"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL"},
    ])
    p = builders.persons(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": "01234"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_ZIP": "01234"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "DRVR_ZIP": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 4, "PRSN_NBR": 1, "DRVR_ZIP": None},
    ])
    result = {r[0]: r[1] for r in analyses.alcohol_zip_codes(u, p).collect()}
    assert result == {"01234": 4, "NA": 2}
    assert _values(analyses.alcohol_zip_list(u, p), "zips") == ["01234,NA"]


def test_body_style_sentinels_are_exact(spark):
    u = builders.units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "OTHER  (EXPLAIN IN NARRATIVE)"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "OTHER (EXPLAIN IN NARRATIVE)"},
    ])
    p = builders.persons(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "OTHER"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ETHNICITY_ID": "UNKNOWN"},
    ])
    rows = [tuple(r) for r in analyses.top_ethnicity_by_body_style(p, u).collect()]
    assert rows == [("OTHER (EXPLAIN IN NARRATIVE)", "OTHER")]


def test_insured_severe_rules(spark):
    def unit(crash, kind, scale="DAMAGED 5"):
        return {"CRASH_ID": crash, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": scale, "FIN_RESP_TYPE_ID": kind}
    u = builders.units(spark, [
        unit(1, "PROOF OF LIABILITY INSURANCE"),
        unit(2, "PROOF OF LIABILITY INSURANCE"),
        unit(3, "LIABILITY INSURANCE POLICY"),
        unit(4, "INSURANCE BINDER", "DAMAGED 7 HIGHEST"),
        unit(5, "PROOF OF LIABILITY INSURANCE", "DAMAGED 4"),
        unit(6, "PROOF OF LIABILITY INSURANCE"),
    ])
    d = builders.damages(spark, [
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": "NONELECTRIC SIGN"},
        {"CRASH_ID": 4, "DAMAGED_PROPERTY": "GUARD RAIL (POSSIBLE CONTACT-NO DAMAGE)"},
        {"CRASH_ID": 5, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 6, "DAMAGED_PROPERTY": "none"},
    ])
    pairs = analyses.insured_severe_no_property_damage(u, d)
    assert sorted(_values(pairs, "CRASH_ID")) == [2]
    assert _values(analyses.insured_severe_crash_count(u, d), "crashes") == [1]
    assert _values(analyses.insured_severe_any_policy(u, d), "crashes") == [3]
    # As worded: crash 1 has no property record and counts, crash 4's record says
    # no damage; crashes 2, 3 and 6 have real damage and crash 5 is not severe.
    assert _values(as_asked.undamaged_property_insured_crashes(u, d), "crashes") == [2]


def test_numeric_and_null_plate_states(spark):
    u = builders.units(spark, [
        {"CRASH_ID": i, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": s}
        for i, s in enumerate(["TX", "TX", "98", "98", "98", "NA", None, None])
    ])
    top = [tuple(r) for r in analyses.top_plate_states(u).collect()]
    assert top == [("TX", 2), (None, 2), ("NA", 1)]


def test_speeding_makes_null_state_matches_nothing(spark):
    u = builders.units(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": None, "VEH_COLOR_ID": "BLK", "VEH_MAKE_ID": "A"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "TX", "VEH_COLOR_ID": "BLK", "VEH_MAKE_ID": "B"},
    ])
    p = builders.persons(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}])
    c = builders.charges(spark, [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "FAIL TO CONTROL SPEED"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "speeding"},
    ])
    assert [tuple(r) for r in analyses.speeding_makes(c, p, u).collect()] == [("B", 2)]
