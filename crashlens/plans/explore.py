"""Further questions over the crash tables: charges, restraints, helmets, factors, damage, VINs.

Questions that count rows read clean tables. Questions that count distinct
keys (crashes, persons, units) or compare sets accept raw tables, because
removing exact repeats cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import counter_or_zero, counter_value, damage_level, death_hour, normal_text, not_in_values
from crashlens.operators import desc_then_key, joined_row_counts, matched_row_counts, number_rows
from crashlens.operators.components import connected_components, star_edges
from crashlens.plans.profiles import FACTOR_COLUMNS
from crashlens.session import materialize

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def crash_casualty_summary(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash with unit rows: clean units, persons, charges, deaths and injuries.

    Each table is aggregated per crash before the join (one row per crash a
    side), so a crash with very many rows costs one row in the join.
    """
    per_unit = units.groupBy("CRASH_ID").agg(
        _count("units"),
        F.sum(counter_or_zero("DEATH_CNT")).cast("bigint").alias("deaths"),
        F.sum(counter_or_zero("TOT_INJRY_CNT")).cast("bigint").alias("injuries"))
    per_person = persons.groupBy("CRASH_ID").agg(_count("persons"))
    per_charge = charges.groupBy("CRASH_ID").agg(_count("charges"))
    zero = F.lit(0).cast("bigint")
    return (per_unit.join(per_person, "CRASH_ID", "left").join(per_charge, "CRASH_ID", "left")
            .select("CRASH_ID", "units", F.coalesce("persons", zero).alias("persons"),
                    F.coalesce("charges", zero).alias("charges"), "deaths", "injuries"))


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Clean charges per normal form of the charge text (trimmed, spaces collapsed, upper case)."""
    return charges.groupBy(normal_text("CHARGE").alias("charge")).agg(_count("charges"))


def fatal_crash_ids(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct crashes with a unit death counter of 1 or more or a person killed."""
    by_unit = units.where(counter_value("DEATH_CNT") >= 1).select("CRASH_ID")
    by_person = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID")
    return by_unit.union(by_person).distinct()


def fatal_crash_charges(charges: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Clean charges filed in fatal crashes, per normal form of the charge text."""
    fatal = fatal_crash_ids(units, persons)
    return charge_text_counts(charges.join(fatal, "CRASH_ID", "left_semi"))


def plate_state_charge_ranking(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Plate states ranked by charges joined to their own unit (NULL a state, ranked last on ties)."""
    counts = matched_row_counts(charges.select(*UNIT_KEY), units.select(*UNIT_KEY, "VEH_LIC_STATE_ID"),
                                on=UNIT_KEY, attributes=["VEH_LIC_STATE_ID"], name="charges")
    return number_rows(counts, desc_then_key("charges", "VEH_LIC_STATE_ID")).orderBy("rank")


def speeding_driver_licence_types(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence type, distinct persons with a charge whose normal form contains 'SPEED'."""
    charged = (charges.where(normal_text("CHARGE").contains("SPEED"))
               .select(*PERSON_KEY).distinct())
    return (persons.select("DRVR_LIC_TYPE_ID", *PERSON_KEY).distinct()
            .join(charged, PERSON_KEY, "left_semi")
            .groupBy("DRVR_LIC_TYPE_ID").agg(_count("persons")))


def restraint_fatality_rates(persons: DataFrame) -> DataFrame:
    """Per restraint use: clean persons, those killed and the killed share."""
    killed = F.col("PRSN_INJRY_SEV_ID") == "KILLED"
    return (persons.groupBy("PRSN_REST_ID")
            .agg(_count("persons"), F.count_if(killed).cast("bigint").alias("killed"))
            .withColumn("killed_share", F.col("killed").cast("double") / F.col("persons")))


def motorcyclist_helmet_outcomes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per helmet use: distinct persons on motorcycle-type units and how many were killed."""
    moto_units = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select(*UNIT_KEY).distinct()
    riders = (persons.join(moto_units, UNIT_KEY, "left_semi")
              .groupBy("PRSN_HELMET_ID", *PERSON_KEY)
              .agg(F.max((F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("int")).alias("_killed")))
    return riders.groupBy("PRSN_HELMET_ID").agg(
        _count("persons"), F.coalesce(F.sum("_killed"), F.lit(0)).cast("bigint").alias("killed"))


def contributing_factor_ranking(units: DataFrame) -> DataFrame:
    """Per contributing factor, the clean units listing it in any factor column (once per unit)."""
    listed = F.array_distinct(F.filter(
        F.array(*[F.col(c) for c in FACTOR_COLUMNS]),
        lambda x: x.isNotNull() & ~x.isin("NA", "NONE")))
    return (units.select(F.explode(listed).alias("factor"))
            .groupBy("factor").agg(_count("units"))
            .orderBy(*desc_then_key("units", "factor")))


def unit_damage_levels(units: DataFrame) -> DataFrame:
    """Clean units per highest 'DAMAGED n' level of their two damage texts (NULL when none)."""
    level = F.greatest(damage_level("VEH_DMAG_SCL_1_ID"), damage_level("VEH_DMAG_SCL_2_ID"))
    return units.groupBy(level.alias("damage_level")).agg(_count("units"))


def death_hour_histogram(persons: DataFrame) -> DataFrame:
    """Clean persons killed, per hour of their time of death (NULL when it is not a time)."""
    return (persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
            .groupBy(death_hour("PRSN_DEATH_TIME").alias("hour")).agg(_count("deaths")))


def alcohol_positive_by_licence_state(persons: DataFrame) -> DataFrame:
    """Per licence state with a tested person: tested, positive and the positive share."""
    result = F.col("PRSN_ALC_RSLT_ID")
    return (persons.groupBy("DRVR_LIC_STATE_ID")
            .agg(F.count_if(result.isin("Positive", "Negative")).cast("bigint").alias("tested"),
                 F.count_if(result == "Positive").cast("bigint").alias("positive"))
            .where(F.col("tested") > 0)
            .withColumn("positive_share", F.col("positive").cast("double") / F.col("tested")))


def repeat_vins(units: DataFrame, vin_length: int = 17) -> DataFrame:
    """VINs of ``vin_length`` characters seen in two or more distinct crashes, with the count."""
    return (units.where(F.length("VIN") == vin_length).select("VIN", "CRASH_ID").distinct()
            .groupBy("VIN").agg(_count("crashes")).where(F.col("crashes") >= 2))


def licence_code_counts(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence endorsement or restriction code, the distinct units holding it."""
    def per_code(df: DataFrame, kind: str, column: str) -> DataFrame:
        return (df.select(F.col(column).alias("code"), *UNIT_KEY).distinct()
                .groupBy("code").agg(_count("units"))
                .select(F.lit(kind).alias("kind"), "code", "units"))
    return per_code(endorsements, "endorsement", "DRVR_LIC_ENDORS_ID").unionByName(
        per_code(restrictions, "restriction", "DRVR_LIC_RESTRIC_ID"))


def makes_without_speeding_charges(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Makes (NULL a value) never seen in a crash with a charge containing 'SPEED'.

    A set difference (``EXCEPT DISTINCT``), so NULL compares equal to NULL.
    """
    speeding = charges.where(F.col("CHARGE").contains("SPEED")).select("CRASH_ID").distinct()
    # Distinct (crash, make) pairs first: a crash with very many units becomes
    # one row per make, combined on the map side, before the join on CRASH_ID.
    crash_makes = units.select("CRASH_ID", "VEH_MAKE_ID").distinct()
    speeding_makes = crash_makes.join(speeding, "CRASH_ID", "left_semi").select("VEH_MAKE_ID")
    return units.select("VEH_MAKE_ID").subtract(speeding_makes)


def police_motorcycle_ethnicity(persons: DataFrame, units: DataFrame,
                                body_style: str = "POLICE MOTORCYCLE") -> DataFrame:
    """Per ethnicity, person-unit pairs of the same crash whose unit has ``body_style``."""
    return joined_row_counts(
        [(units.where(F.col("VEH_BODY_STYL_ID") == body_style), []),
         (persons, ["PRSN_ETHNICITY_ID"])],
        on=["CRASH_ID"], name="pairs")


def vin_crash_components(units: DataFrame, vin_length: int = 17) -> DataFrame:
    """Crashes linked through shared VINs, grouped into connected components.

    Each VIN links its crashes as a star around its smallest crash, so a VIN
    seen in many crashes adds one edge per crash, never one per pair. Crashes
    sharing no VIN are absent; ``component_id`` is the smallest crash of the
    component.
    """
    vins = units.where(F.length("VIN") == vin_length)
    components = connected_components(star_edges(vins, "VIN", "CRASH_ID"))
    return components.select(F.col("node").alias("CRASH_ID"), F.col("component").alias("component_id"))


def factor_pair_associations(units: DataFrame) -> DataFrame:
    """Pairs of contributing factors of the same crash, with their crashes and lift.

    A lift of 1 is what chance would give. Factors are made distinct per crash
    before they are paired, so a crash with very many units counts like any other.
    """
    listed = units.select("CRASH_ID", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor"))
    factors = listed.where(not_in_values("factor", ["NA", "NONE"])).distinct()
    a, b = (factors.withColumnRenamed("factor", name) for name in ("factor_a", "factor_b"))
    pairs = (a.join(b, "CRASH_ID").where(F.col("factor_a") < F.col("factor_b"))
             .groupBy("factor_a", "factor_b").agg(_count("crashes")))
    alone = factors.groupBy("factor").agg(_count("n"))
    n_a, n_b = (alone.select(F.col("factor").alias(f"factor_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    total = units.agg(F.count_distinct("CRASH_ID").cast("double")).scalar()
    return pairs.join(n_a, "factor_a").join(n_b, "factor_b").select(
        "factor_a", "factor_b", "crashes",
        (F.col("crashes") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def unit_case_layer(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame,
                    endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """One row per unit with its attributes, persons, charges, licence codes and the crash's damage rows.

    Every table is reduced to one row per unit before it is joined, so no join
    multiplies rows. Damages belong to a crash; their counts are stored first,
    so that a crash with very many units can be split over tasks in that join.
    """
    attributes = [c for c in units.columns if c not in UNIT_KEY]
    killed = F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.col("PRSN_NBR"))
    per_person = persons.groupBy(*UNIT_KEY, "PRSN_NBR").agg(F.max(killed.isNotNull().cast("int")).alias("dead"))
    sides = [
        per_person.groupBy(*UNIT_KEY).agg(_count("persons"), F.sum("dead").alias("killed")),
        charges.groupBy(*UNIT_KEY).agg(_count("charges")),
        endorsements.groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_set("DRVR_LIC_ENDORS_ID")).alias("endorsements")),
        restrictions.groupBy(*UNIT_KEY).agg(F.array_sort(F.collect_set("DRVR_LIC_RESTRIC_ID")).alias("restrictions")),
    ]
    layer = units.groupBy(*UNIT_KEY).agg(*[F.min(c).alias(c) for c in attributes])
    for side in sides:
        layer = layer.join(side, UNIT_KEY, "left")
    per_crash = materialize(damages.groupBy("CRASH_ID").agg(_count("damage_rows")), "damage_rows")
    layer = layer.join(per_crash, "CRASH_ID", "left")

    def count(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    def codes(c: str):
        return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)

    return layer.select(*UNIT_KEY, *attributes, count("persons"), count("killed"), count("charges"),
                        codes("endorsements"), codes("restrictions"), count("damage_rows"))
