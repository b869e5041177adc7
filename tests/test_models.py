"""The learned models score every person once and learn what decides the outcome."""

from __future__ import annotations

import os

import pytest
from builders import persons, units
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import models


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def person_keys(spark, folder):
    return spark.read.parquet(os.path.join(folder, "study_persons.parquet")).select(*models.PERSON_KEY).distinct()


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up crashes: ejected persons are killed, the others of damaged units hurt, the rest unhurt."""
    people, vehicles = [], []
    for i in range(900):
        ejected, damaged = i % 7 == 0, i % 3 == 0
        severity = "KILLED" if ejected else "POSSIBLE INJURY" if damaged else "NOT INJURED"
        key = {"CRASH_ID": i, "UNIT_NBR": 1}
        people.append(key | {"PRSN_NBR": 1, "PRSN_EJCT_ID": "YES" if ejected else "NO", "PRSN_AGE": str(i % 90),
                             "PRSN_INJRY_SEV_ID": "UNKNOWN" if i % 11 == 9 else severity})
        vehicles.append(key | {"VEH_DMAG_SCL_1_ID": "DAMAGED 6" if damaged else "DAMAGED 1 MINIMUM"})
    return persons(spark, people), units(spark, vehicles)


def test_fatality_scores_cover_every_person_and_are_probabilities(spark, folder, person_keys):
    scores = jobs.fatality_risk_model(spark, folder).cache()
    assert scores.count() == person_keys.count()
    assert scores.select(*models.PERSON_KEY).exceptAll(person_keys).isEmpty()
    assert models.held_out_auc(scores) > 0.9
    known = scores.where("held_out AND killed IS NOT NULL").withColumn("killed", F.col("killed").cast("int"))
    share, mean = known.agg(F.avg("killed"), F.avg("killed_probability")).first()
    assert abs(share - mean) < 0.02
    base = scores.where("NOT held_out AND killed IS NOT NULL").agg(F.avg(F.col("killed").cast("int"))).first()[0]

    def loss(chance):
        return F.avg(-F.log(F.when(F.col("killed") == 1, chance).otherwise(1 - chance)))
    own, flat = known.agg(loss(F.col("killed_probability")), loss(F.lit(base))).first()
    assert own < 0.65 * flat


def test_severity_predictions_cover_every_person_and_find_rare_classes(spark, folder, person_keys):
    scores = jobs.injury_severity_model(spark, folder).cache()
    assert scores.count() == person_keys.count()
    accuracy, by_class = models.held_out_accuracy(scores)
    assert accuracy > 0.6 and by_class > 0.48
    assert scores.where(F.col("predicted_severity").isNull()).count() == 0


def test_a_planted_cause_of_death_is_learned(planted):
    scores = models.fatality_risk_model(*planted)
    assert models.held_out_auc(scores) > 0.99
    assert scores.where("killed IS NULL").count() == 81


def test_planted_causes_of_injury_are_learned(planted):
    assert min(models.held_out_accuracy(models.injury_severity_model(*planted))) > 0.98


def test_an_unfinished_fit_is_an_error(planted, monkeypatch):
    monkeypatch.setattr(models, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        models.fatality_risk_model(*planted)
