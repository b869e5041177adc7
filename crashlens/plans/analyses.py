"""The eight standard crash analyses, computed the way the crash report defines them.

Each analysis takes clean tables (exact repeated rows removed) and returns a
lazy DataFrame; nothing here triggers a Spark action. The detail result of an
analysis is what the crash report stores; its headline is a one-row result.
Constants are keyword defaults so other slices can be asked for.

Several analyses pair rows of two tables on ``CRASH_ID`` alone, so a person is
paired with every unit of the crash, not just their own. Those pair counts are
computed with ``joined_row_counts`` (per-crash counts multiplied), which gives
the same numbers without producing the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_contains, contains_any, counter_value, is_whole_number, not_in_values
from crashlens.operators import (
    desc_then_key,
    joined_row_counts,
    joined_values,
    number_rows,
    number_within_groups,
    rank_band,
    top_k,
    top_per_group,
)
from crashlens.schemas import UNIT_COLUMNS

# Body styles and ethnicities that stand for a missing category. The last body
# style has two spaces before the parenthesis, as delivered.
BODY_STYLE_SENTINELS = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]
ETHNICITY_SENTINELS = ["NA", "UNKNOWN"]

# Licence types that count as a licensed driver.
LICENSED_TYPES = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

# Insurance types accepted as proof of insurance.
PROOF_OF_INSURANCE = ["PROOF OF LIABILITY INSURANCE"]
ANY_POLICY = ["PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY", "INSURANCE BINDER"]


# --- Analysis 1: male persons killed -------------------------------------------------

def male_fatalities(persons: DataFrame, gender: str = "MALE", deaths: int = 1) -> DataFrame:
    """Every clean person row with ``PRSN_GNDR_ID == gender`` and a death counter of ``deaths``."""
    return persons.where((F.col("PRSN_GNDR_ID") == gender) & (counter_value("DEATH_CNT") == deaths))


def male_fatality_count(persons: DataFrame, gender: str = "MALE", deaths: int = 1) -> DataFrame:
    """One row: ``persons``, the number of qualifying person rows (people, not crashes)."""
    return male_fatalities(persons, gender, deaths).agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"))


# --- Analysis 2: two-wheelers ----------------------------------------------------------

def two_wheelers(units: DataFrame, marker: str = "MOTORCYCLE") -> DataFrame:
    """Every clean unit whose body style contains ``marker`` (police motorcycles too)."""
    return units.where(F.col("VEH_BODY_STYL_ID").contains(marker))


def two_wheeler_count(units: DataFrame, marker: str = "MOTORCYCLE") -> DataFrame:
    """One row: ``units``, the number of qualifying unit rows."""
    return two_wheelers(units, marker).agg(F.count(F.lit(1)).cast("bigint").alias("units"))


# --- Analysis 3: female persons per licence state --------------------------------------

def female_licence_states(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Person rows of ``gender`` counted per licence state; sentinels and NULL are groups."""
    return (persons.where(F.col("PRSN_GNDR_ID") == gender)
            .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .orderBy(*desc_then_key("count", "DRVR_LIC_STATE_ID")))


def top_female_licence_state(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """The licence state with most person rows of ``gender``; no row when there are none."""
    counts = female_licence_states(persons, gender)
    return top_k(counts, desc_then_key("count", "DRVR_LIC_STATE_ID"), 1)


# --- Analysis 4: makes by casualties ---------------------------------------------------

def make_casualties(units: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Per make (NULL and 'NA' dropped), the sum of injuries plus deaths of its units.

    By default a unit with a NULL or unreadable counter adds nothing and a make
    whose units all lack one totals NULL; ``missing_as_zero`` counts them as 0.
    """
    injuries, deaths = counter_value("TOT_INJRY_CNT"), counter_value("DEATH_CNT")
    if missing_as_zero:
        injuries, deaths = F.coalesce(injuries, F.lit(0)), F.coalesce(deaths, F.lit(0))
    return (units.where(not_in_values("VEH_MAKE_ID", ["NA"]))
            .groupBy("VEH_MAKE_ID")
            .agg(F.sum(injuries + deaths).cast("bigint").alias("TOT_CASUALTIES")))


def casualty_order():
    """Total descending with NULL last, then make ascending."""
    return desc_then_key("TOT_CASUALTIES", "VEH_MAKE_ID")


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its total and its position 1, 2, ... (the full ranking)."""
    return number_rows(make_casualties(units), casualty_order()).orderBy("rank")


def casualty_make_band(units: DataFrame, first: int = 5, last: int = 14,
                       missing_as_zero: bool = False) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by casualties (fewer when there are fewer makes)."""
    return rank_band(make_casualties(units, missing_as_zero), casualty_order(), first, last)


def casualty_make_band_list(units: DataFrame, first: int = 5, last: int = 14) -> DataFrame:
    """One row: ``makes``, the band's makes in rank order joined by ', '."""
    band = casualty_make_band(units, first, last)
    return joined_values(band, "VEH_MAKE_ID", casualty_order(), ", ", "makes")


# --- Analysis 5: top ethnicity per body style -----------------------------------------

def _body_style_ethnicity_sides(persons: DataFrame, units: DataFrame):
    kept_units = units.where(not_in_values("VEH_BODY_STYL_ID", BODY_STYLE_SENTINELS))
    kept_persons = persons.where(not_in_values("PRSN_ETHNICITY_ID", ETHNICITY_SENTINELS))
    return kept_persons, kept_units


def _body_style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    kept_persons, kept_units = _body_style_ethnicity_sides(persons, units)
    return joined_row_counts(
        [(kept_units, ["VEH_BODY_STYL_ID"]), (kept_persons, ["PRSN_ETHNICITY_ID"])],
        on=["CRASH_ID"], name="count")


def body_style_ethnicity_ranking(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Ethnicities ranked within each body style by person-unit pairs of the same crash.

    The winners are those of ``top_ethnicity_by_body_style``.
    """
    ranked = number_within_groups(_body_style_ethnicity_pairs(persons, units), ["VEH_BODY_STYL_ID"],
                                  desc_then_key("count", "PRSN_ETHNICITY_ID"), name="row_number")
    return ranked.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count", "row_number")


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicity with most person-unit pairs of the same crash.

    Every person is paired with every unit of their crash. Ties go to the
    smallest ethnicity text.
    """
    pairs = _body_style_ethnicity_pairs(persons, units)
    best = top_per_group(pairs, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count")
    return best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


# --- Analysis 6: ZIP codes of alcohol-related crash pairs ------------------------------

ALCOHOL_FACTORS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"]


def alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5,
                      marker: str = "ALCOHOL") -> DataFrame:
    """The ``k`` driver ZIPs with most pairs of an alcohol-factor unit and a person of its crash."""
    alcohol_units = units.where(any_contains(ALCOHOL_FACTORS, marker))
    zipped_persons = persons.where(F.col("DRVR_ZIP").isNotNull())
    pairs = joined_row_counts([(alcohol_units, []), (zipped_persons, ["DRVR_ZIP"])],
                              on=["CRASH_ID"], name="count")
    return top_k(pairs, desc_then_key("count", "DRVR_ZIP"), k)


def alcohol_zip_list(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """One row: ``zips``, the top ZIPs in rank order joined by ','."""
    top = alcohol_zip_codes(units, persons, k)
    return joined_values(top, "DRVR_ZIP", desc_then_key("count", "DRVR_ZIP"), ",", "zips")


# --- Analysis 7: severely damaged insured units, no property damage --------------------

NO_DAMAGE_MARKERS = ["NO DAMAGE", "NONE"]
SEVERE_LEVEL = "[5-9]"


def _severe_insured(units: DataFrame, insurance: list[str]) -> DataFrame:
    severe = (F.coalesce(F.col("VEH_DMAG_SCL_1_ID").rlike(SEVERE_LEVEL), F.lit(False))
              | F.coalesce(F.col("VEH_DMAG_SCL_2_ID").rlike(SEVERE_LEVEL), F.lit(False)))
    return units.where(severe & F.col("FIN_RESP_TYPE_ID").isin(insurance))


def _no_damage_records(damages: DataFrame) -> DataFrame:
    return damages.where(contains_any("DAMAGED_PROPERTY", NO_DAMAGE_MARKERS))


def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame,
                                      insurance: list[str] | None = None) -> DataFrame:
    """Each pair of a severely damaged insured unit and a no-damage property record of its crash.

    Severe means a damage text with a digit 5 to 9; the property text must
    contain 'NO DAMAGE' or 'NONE' (so 'NONELECTRIC SIGN' counts). Crashes
    without property records drop out. The 37 unit columns and
    ``DAMAGED_PROPERTY`` are returned unchanged.
    """
    kept_units = _severe_insured(units, insurance or PROOF_OF_INSURANCE)
    kept_damages = _no_damage_records(damages)
    return kept_units.join(kept_damages, "CRASH_ID", "inner").select(*UNIT_COLUMNS, "DAMAGED_PROPERTY")


def insured_severe_crash_count(units: DataFrame, damages: DataFrame,
                               insurance: list[str] | None = None) -> DataFrame:
    """One row: ``crashes``, distinct crashes among the pairs of analysis 7.

    A crash counts when it has a qualifying unit and a qualifying property
    record, so only the two sets of crash ids are joined, never the pairs.
    """
    unit_crashes = _severe_insured(units, insurance or PROOF_OF_INSURANCE).select("CRASH_ID").distinct()
    damage_crashes = _no_damage_records(damages).select("CRASH_ID").distinct()
    return (unit_crashes.join(damage_crashes, "CRASH_ID", "left_semi")
            .agg(F.count(F.lit(1)).cast("bigint").alias("crashes")))


def insured_severe_any_policy(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Analysis 7's crash count accepting any of the three insurance types."""
    return insured_severe_crash_count(units, damages, ANY_POLICY)


# --- Analysis 8: makes among speeding charges -------------------------------------------

def top_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most frequent plate states that are not numeric codes (NULL and 'NA' kept)."""
    counts = (units.where(~is_whole_number("VEH_LIC_STATE_ID"))
              .groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).cast("bigint").alias("units")))
    return top_k(counts, desc_then_key("units", "VEH_LIC_STATE_ID"), k)


def top_vehicle_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent colour codes, 'NA' and NULL dropped (numeric codes kept)."""
    counts = (units.where(not_in_values("VEH_COLOR_ID", ["NA"]))
              .groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).cast("bigint").alias("units")))
    return top_k(counts, desc_then_key("units", "VEH_COLOR_ID"), k)


def speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5,
                   states: int = 25, colours: int = 10) -> DataFrame:
    """Top ``k`` makes over charge-person-unit rows of the same crash.

    Rows keep a charge containing 'SPEED', a licensed driver, a top colour and
    a top plate state; the two top lists are ranked over all units. The top
    lists are at most ``states`` and ``colours`` rows, so they are broadcast.
    A NULL state may take a top place but, as an equality, matches no unit.
    """
    top_states = F.broadcast(top_plate_states(units, states).select("VEH_LIC_STATE_ID"))
    top_colours = F.broadcast(top_vehicle_colours(units, colours).select("VEH_COLOR_ID"))
    kept_units = (units.join(top_colours, "VEH_COLOR_ID", "left_semi")
                  .join(top_states, "VEH_LIC_STATE_ID", "left_semi"))
    kept_charges = charges.where(F.col("CHARGE").contains("SPEED"))
    kept_persons = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(LICENSED_TYPES))
    counts = joined_row_counts(
        [(kept_charges, []), (kept_persons, []), (kept_units, ["VEH_MAKE_ID"])],
        on=["CRASH_ID"], name="count")
    return top_k(counts, desc_then_key("count", "VEH_MAKE_ID"), k)


def speeding_make_list(charges: DataFrame, persons: DataFrame, units: DataFrame,
                       k: int = 5) -> DataFrame:
    """One row: ``makes``, analysis 8's makes in rank order joined by ', ' (NULL skipped)."""
    top = speeding_makes(charges, persons, units, k)
    return joined_values(top, "VEH_MAKE_ID", desc_then_key("count", "VEH_MAKE_ID"), ", ", "makes")
