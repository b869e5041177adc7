"""The eight questions answered as they are worded, not as the standard report computes them.

The standard report counts person rows where the question asks for crashes,
pairs every person with every unit of a crash where the question is about a
person's own vehicle, and so on. These variants answer the question itself:
crashes are distinct ``CRASH_ID`` values, persons meet only their own unit
(``CRASH_ID`` and ``UNIT_NBR``), missing counters count as zero, and sentinel
categories are left out.

Variants that only ask which crashes exist accept raw or clean tables alike:
removing repeated rows cannot change a set of crash ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import (
    any_contains,
    contains_any,
    counter_value,
    is_whole_number,
    level_number_above,
    not_in_values,
)
from crashlens.operators import desc_then_key, matched_row_counts, top_k, top_per_group
from crashlens.plans import analyses

LICENCE_STATE_SENTINELS = ["NA", "Unknown", "Other"]
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def _count_crashes(df: DataFrame, name: str = "crashes") -> DataFrame:
    return df.select("CRASH_ID").distinct().agg(F.count(F.lit(1)).cast("bigint").alias(name))


def male_fatal_crashes(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """One row: ``crashes``, the number of crashes in which a person of ``gender`` was killed."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == gender) & (counter_value("DEATH_CNT") == 1))
    return _count_crashes(killed)


def female_crash_states(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Per real licence state, the number of crashes involving a person of ``gender``."""
    kept = persons.where((F.col("PRSN_GNDR_ID") == gender)
                         & not_in_values("DRVR_LIC_STATE_ID", LICENCE_STATE_SENTINELS))
    return (kept.select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
            .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).cast("bigint").alias("crashes"))
            .orderBy(*desc_then_key("crashes", "DRVR_LIC_STATE_ID")))


def casualty_make_band_as_asked(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes ranked ``first`` to ``last`` inclusive, a missing counter counting 0."""
    return analyses.casualty_make_band(units, first, last, missing_as_zero=True)


def body_style_ethnicity_unit_level(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the most frequent ethnicity of the persons of its own units, with the count."""
    kept_units = units.where(not_in_values("VEH_BODY_STYL_ID", analyses.BODY_STYLE_SENTINELS))
    kept_persons = persons.where(not_in_values("PRSN_ETHNICITY_ID", analyses.ETHNICITY_SENTINELS))
    pairs = matched_row_counts(
        kept_units.select(*UNIT_KEY, "VEH_BODY_STYL_ID"), kept_persons.select(*UNIT_KEY, "PRSN_ETHNICITY_ID"),
        on=UNIT_KEY, attributes=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"])
    return top_per_group(pairs, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count")


ALL_FACTORS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def alcohol_car_crash_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver ZIPs with most crashes of a passenger car with alcohol as a factor."""
    car_units = (units.where(F.col("VEH_BODY_STYL_ID").startswith("PASSENGER CAR")
                             & any_contains(ALL_FACTORS, "ALCOHOL"))
                 .select(*UNIT_KEY).distinct())
    drivers = (persons.where(F.col("DRVR_ZIP").isNotNull())
               .select(*UNIT_KEY, "DRVR_ZIP").distinct()
               .join(car_units, UNIT_KEY, "left_semi"))
    counts = (drivers.select("DRVR_ZIP", "CRASH_ID").distinct()
              .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).cast("bigint").alias("crashes")))
    return top_k(counts, desc_then_key("crashes", "DRVR_ZIP"), k)


def undamaged_property_insured_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """One row: crashes with a severely damaged insured unit and no real property damage.

    Severe is a 'DAMAGED n' level above 4; real damage is any property record
    other than NULL, exactly 'NONE', or a text containing 'NO DAMAGE'.
    Crashes with no property record count.
    """
    severe = level_number_above("VEH_DMAG_SCL_1_ID", 4) | level_number_above("VEH_DMAG_SCL_2_ID", 4)
    qualifying = (units.where(severe & F.col("FIN_RESP_TYPE_ID").isin(analyses.ANY_POLICY))
                  .select("CRASH_ID").distinct())
    text = F.col("DAMAGED_PROPERTY")
    real_damage = (damages.where(text.isNotNull() & (text != "NONE")
                                 & ~contains_any(text, ["NO DAMAGE"]))
                   .select("CRASH_ID").distinct())
    return _count_crashes(qualifying.join(real_damage, "CRASH_ID", "left_anti"))


def _real_plate_state() -> F.Column:
    return not_in_values("VEH_LIC_STATE_ID", ["NA"]) & ~is_whole_number("VEH_LIC_STATE_ID")


def charged_plate_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` real plate states with most charges joined to their own unit."""
    counts = matched_row_counts(
        charges.select(*UNIT_KEY), units.where(_real_plate_state()).select(*UNIT_KEY, "VEH_LIC_STATE_ID"),
        on=UNIT_KEY, attributes=["VEH_LIC_STATE_ID"], name="charges")
    return top_k(counts, desc_then_key("charges", "VEH_LIC_STATE_ID"), k)


def speeding_makes_unit_level(charges: DataFrame, persons: DataFrame, units: DataFrame,
                              k: int = 5, states: int = 25, colours: int = 10) -> DataFrame:
    """Top ``k`` makes over speeding charges joined to their own person and unit.

    Charges meet persons on the person key and units on the unit key. Plate
    states are ranked by charges, colours by units; both top lists are bounded
    (``states`` and ``colours`` rows) and broadcast.
    """
    top_states = F.broadcast(charged_plate_states(charges, units, states).select("VEH_LIC_STATE_ID"))
    top_colours = F.broadcast(analyses.top_vehicle_colours(units, colours).select("VEH_COLOR_ID"))
    kept_units = (units.where(not_in_values("VEH_MAKE_ID", ["NA"]))
                  .join(top_colours, "VEH_COLOR_ID", "left_semi")
                  .join(top_states, "VEH_LIC_STATE_ID", "left_semi"))
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(analyses.LICENSED_TYPES)).select(*PERSON_KEY)
    charged = charges.where(F.col("CHARGE").contains("SPEED")).select(*PERSON_KEY).join(licensed, PERSON_KEY)
    counts = matched_row_counts(charged.select(*UNIT_KEY), kept_units.select(*UNIT_KEY, "VEH_MAKE_ID"),
                                on=UNIT_KEY, attributes=["VEH_MAKE_ID"])
    return top_k(counts, desc_then_key("count", "VEH_MAKE_ID"), k)
