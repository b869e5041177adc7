"""Learned models over persons and their own units: fatality risk and injury severity.

Features are what is known about a person and their vehicle apart from the
outcome: person type, gender, restraint, airbag, helmet, ejection, alcohol
result and age, and the unit's body style, damage, contributing factor and
model year. Outcome columns are never features.

Each person key (CRASH_ID, UNIT_NBR, PRSN_NBR) is one example; categorical
texts are put in normal form so case and spacing variants meet. Persons whose
severity is not known yet are scored but not learned from. Every fifth crash is
held out by its ``CRASH_ID``, so persons of one crash are never split. Training, indexing and scoring are
Spark ML stages over examples stored in the session's work folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import counter_value, damage_level, normal_text
from crashlens.session import materialize

PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

PERSON_CATEGORIES = [
    "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID",
]
UNIT_CATEGORIES = ["VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "VEH_DMAG_AREA_1_ID"]
CATEGORIES = [*PERSON_CATEGORIES, *UNIT_CATEGORIES, "age_decade"]
NUMERIC = ["age", "model_year", "damage_level"]

# From light to grave; other texts say nothing about the outcome.
SEVERITIES = ["NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED"]

#: How far rare classes are preferred when one is predicted: 0 goes by probability alone, 1 treats all classes as equally frequent.
BALANCE = 0.5

#: Far above what the fits need, so that convergence ends them.
MAX_ITERATIONS = 1000


def _category(c: str):
    return F.coalesce(normal_text(c), F.lit("MISSING"))


def person_examples(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per person key with its outcome and features (persons with their own unit).

    Both sides are reduced to one row per key before the join (smallest text
    per attribute, so repeated and near-repeated rows give one example), and
    the join is then one-to-one. ``severity`` and ``killed`` are NULL where the
    outcome is not known.
    """
    # The gravest class that any row of the person has.
    severity = F.max(F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("PRSN_INJRY_SEV_ID")), F.lit(0)))
    person_rows = persons.groupBy(*PERSON_KEY).agg(
        F.get(F.array(*map(F.lit, SEVERITIES)), severity.cast("int") - 1).alias("severity"),
        F.min(counter_value("PRSN_AGE")).alias("age"),
        *[F.min(_category(c)).alias(c) for c in PERSON_CATEGORIES])
    unit_rows = units.groupBy(*UNIT_KEY).agg(
        F.min(counter_value("VEH_MOD_YEAR")).alias("model_year"),
        F.max(damage_level("VEH_DMAG_SCL_1_ID")).alias("damage_level"),
        *[F.min(_category(c)).alias(c) for c in UNIT_CATEGORIES])
    return person_rows.join(unit_rows, UNIT_KEY, "left").select(
        *PERSON_KEY, "severity", (F.col("severity") == "KILLED").alias("killed"),
        *PERSON_CATEGORIES, *[F.coalesce(c, F.lit("NO UNIT")).alias(c) for c in UNIT_CATEGORIES],
        F.coalesce(F.floor(F.col("age") / 10).cast("string"), F.lit("MISSING")).alias("age_decade"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC])


def _fit(training: DataFrame, label: str, family: str) -> PipelineModel:
    """Category codes and a logistic regression, fitted until it converges."""
    codes, flags = [f"{c}_index" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *NUMERIC, *[f"{c}_missing" for c in NUMERIC]], outputCol="features"),
        LogisticRegression(labelCol=label, family=family, maxIter=MAX_ITERATIONS, regParam=0.0005),
    ]).fit(training)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit of {label} did not converge in {MAX_ITERATIONS} iterations")
    return model


def _examples(persons: DataFrame, units: DataFrame) -> DataFrame:
    held_out = F.pmod("CRASH_ID", F.lit(5)) == 0
    return materialize(person_examples(persons, units).withColumn("held_out", held_out), "examples")


def fatality_risk_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Killed probability of every person, from a logistic regression over the persons that are not held out.

    Examples are not weighted, so that the mean score matches the share of
    persons killed. Returns the person key, ``held_out``, the recorded
    ``killed`` (NULL while the outcome is open) and ``killed_probability``.
    """
    examples = _examples(persons, units)
    learnt = examples.where("NOT held_out AND killed IS NOT NULL")
    model = _fit(learnt.withColumn("label", F.col("killed").cast("int")), "label", "binomial")
    return model.transform(examples).select(
        *PERSON_KEY, "held_out", "killed", vector_to_array("probability")[1].alias("killed_probability"))


def held_out_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of ``killed_probability`` on persons of held-out crashes."""
    held_out = scores.where("held_out AND killed IS NOT NULL").select(
        F.col("killed").cast("double").alias("label"), F.col("killed_probability").alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(held_out)


def injury_severity_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Predicted injury severity class of every person, from a multinomial logistic regression.

    The classes differ much in frequency. A class is predicted by its
    probability relative to its frequency (see ``BALANCE``), so that grave
    injuries are found too. Returns the person key, ``held_out``, the recorded
    ``severity`` (NULL while the outcome is open) and ``predicted_severity``.
    """
    examples = _examples(persons, units)
    learnt = examples.where("NOT held_out AND severity IS NOT NULL")
    classes = learnt.groupBy("severity").count().orderBy(F.desc("count"), "severity").collect()  # at most five
    names = F.array(*[F.lit(r.severity) for r in classes])
    model = _fit(learnt.withColumn("label", F.array_position(names, F.col("severity")) - 1), "label", "multinomial")
    preferred = F.array(*[F.lit(r["count"] ** -BALANCE) for r in classes])
    chance = F.zip_with(vector_to_array("probability"), preferred, lambda p, w: p * w)
    best = F.array_position(chance, F.array_max(chance)).cast("int")
    return model.transform(examples).select(
        *PERSON_KEY, "held_out", "severity", F.get(names, best - 1).alias("predicted_severity"))


def held_out_accuracy(scores: DataFrame) -> tuple[float, float]:
    """On held-out persons with a known severity: the share predicted right, and its mean over the classes."""
    right = F.avg((F.col("severity") == F.col("predicted_severity")).cast("double"))
    rows = scores.where("held_out AND severity IS NOT NULL").groupBy("severity").agg(F.count(F.lit(1)).alias("n"), right.alias("right")).collect()
    return sum(r.n * r.right for r in rows) / sum(r.n for r in rows), sum(r.right for r in rows) / len(rows)
