"""Persons as single records: a table fit for publication, and death risks compared among equal vehicles."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.models import PERSON_KEY, SEVERITIES, UNIT_KEY

#: What could point to a person together with other sources, and what each round removes from rare combinations.
TRAITS = ["age_from", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]
ROUNDS = [["zip3"], ["zip3", "PRSN_ETHNICITY_ID"], TRAITS]


def one_row_per(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key, with the smallest text that any of its rows has in each column."""
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])


def _beside(df: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """``df`` with other names for ``columns``, and the condition that a row of another table equals them, NULLs included."""
    renamed = df.withColumnsRenamed({c: f"other_{c}" for c in columns})
    return renamed, reduce(and_, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in columns])


def persons_public_release(persons: DataFrame, k: int = 5) -> DataFrame:
    """One row per person without ids, in which every combination of traits is held by at least ``k`` persons.

    Ages become decades and ZIP codes their first three digits. Of
    combinations held by fewer, more and more traits are removed; only
    persons without any trait may be fewer in the end.
    """
    rows = one_row_per(persons, PERSON_KEY, ["PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_ZIP", "PRSN_INJRY_SEV_ID", "PRSN_REST_ID"])
    digits = F.regexp_extract("PRSN_AGE", r"^\s*0*([0-9]{1,3})\s*\z", 1)
    age = F.when(digits != "", digits.cast("int"))
    released = rows.select(
        F.when(age <= 120, age - age % 10).alias("age_from"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.when(F.col("DRVR_ZIP").rlike(r"^([0-9]{5}|[0-9]{9})\z"), F.substring("DRVR_ZIP", 1, 3)).alias("zip3"), "PRSN_INJRY_SEV_ID", "PRSN_REST_ID")
    for removed in ROUNDS:
        rare, same = _beside(released.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") < k), TRAITS)
        released = released.join(rare, same, "left").select(*[
            F.when(F.col("held").isNull(), F.col(c)).alias(c) if c in removed else c for c in released.columns])
    return released


#: Attributes whose values are compared, each with the value that the others are compared to.
BASELINES = {
    "PRSN_REST_ID": "SHOULDER & LAP BELT", "PRSN_EJCT_ID": "NO", "PRSN_AIRBAG_ID": "NOT DEPLOYED",
    "PRSN_HELMET_ID": "NOT WORN", "PRSN_ALC_RSLT_ID": "Negative",
}
LIKE_VEHICLES = ["VEH_DMAG_SCL_1_ID", "VEH_BODY_STYL_ID"]


def adjusted_death_risks(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Odds of being killed by value of each attribute, against its baseline, among equally damaged vehicles of one kind.

    The odds ratio is that of Mantel and Haenszel: each group of like vehicles
    compares its own persons, and the comparisons are added up. Persons whose
    outcome is open or who have no unit are left out.
    """
    severity = F.col("PRSN_INJRY_SEV_ID")
    outcomes = persons.where(severity.isin(SEVERITIES)).groupBy(*PERSON_KEY).agg(F.max((severity == "KILLED").cast("int")).alias("dead"))
    people = one_row_per(persons, PERSON_KEY, list(BASELINES)).join(outcomes, PERSON_KEY).join(
        one_row_per(units, UNIT_KEY, LIKE_VEHICLES), UNIT_KEY)
    counts = (people.unpivot(["dead", *LIKE_VEHICLES], list(BASELINES), "attribute", "value").where("value IS NOT NULL")
              .groupBy("attribute", "value", *LIKE_VEHICLES).agg(F.sum("dead").alias("a"), F.sum(1 - F.col("dead")).alias("b")))
    is_baseline = reduce(lambda x, y: x | y, [(F.col("attribute") == a) & (F.col("value") == v) for a, v in BASELINES.items()])
    base, same = _beside(counts.where(is_baseline).select("attribute", *LIKE_VEHICLES, F.col("a").alias("c"), F.col("b").alias("d")),
                         ["attribute", *LIKE_VEHICLES])
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    return (counts.where(~is_baseline).join(base, same, "left")
            .groupBy("attribute", "value").agg(
                F.sum(F.col("a") + F.col("b")).alias("persons"), F.sum("a").alias("killed"),
                F.sum(F.col("a") * F.col("d") / n).alias("more"), F.sum(F.col("b") * F.col("c") / n).alias("less"))
            .select("attribute", "value", "persons", "killed", F.when(F.col("less") > 0, F.col("more") / F.nullif("less", F.lit(0.0))).alias("odds_ratio")))
