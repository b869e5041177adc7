"""Finds crashes that were reported twice, under different ids and with details that differ.

* Reports meet if a unit of one agrees with a unit of the other in all columns
  of a key. There are several keys, each of other columns and each telling
  enough that few units agree in it by chance, so that a difference in some
  columns leaves other keys. How much a column tells is taken from the data.
* Each pair of units that meets agrees in some of all columns, differs in
  others, or lacks a value. How likely that is for units reported
  twice and for others is learnt by expectation maximisation, without examples.
* Most pairs meet by chance. One byte for each column is enough to rule them
  out, so only the others are compared by their texts.
* The evidence of a report's units is added up. Two reports are the same crash
  if that makes it likely and neither has a likelier partner.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.repeats import may_occur
from crashlens.session import materialize

#: Units expected to agree with a unit in a key by chance, and most units that may share a key: more say nothing about a unit.
CHANCE, MAX_SHARED = 1.5, 50
KEYS = 10
#: Pairs of reports that the likelihoods are learnt from.
LEARNT_PAIRS = 50_000
DIFFERS, AGREES, LACKS = 0, 1, 2
#: Sums of the same numbers may differ by less than this.
ROUNDING = 0.001


def key_columns(coincidence: dict[str, float], units: int) -> list[list[str]]:
    """Up to KEYS sets of columns in which few of ``units`` agree by chance; ``coincidence`` is how often two units agree in each.

    Columns that tell most come first, and those used least so far.
    """
    used, keys = dict.fromkeys(coincidence, 0), []
    for _ in range(KEYS):
        own, expected = [], float(units)
        for column in sorted(coincidence, key=lambda c: (used[c], coincidence[c])):
            if expected > CHANCE and coincidence[column] < 0.5:
                own.append(column)
                expected *= coincidence[column]
        if expected > CHANCE:
            break
        for column in own:
            used[column] += 1
        keys.append(own)
    return keys


def _coincidence(units: DataFrame, columns: list[str], total: int) -> dict[str, float]:
    """For each column, the chance that two units have the same text."""
    counts = units.unpivot([], columns, "column", "text").where("text IS NOT NULL").groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column").agg(F.sum((F.col("n") / total) ** 2).alias("same")).collect()  # one row per column
    return {r.column: r.same for r in found}


def _meetings(units: DataFrame, keys: list[list[str]]) -> DataFrame:
    """Pairs of reports ``a`` < ``b`` that have a key in common."""
    named = [F.when(reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in key]), F.xxhash64(F.lit(k), *key)) for k, key in enumerate(keys)]
    listed = units.select("report", F.explode(F.array_compact(F.array(*named))).alias("key")).repartition("key")
    # The rank bounds the lists; all steps up to the pairs work on keys that are already together.
    place = F.dense_rank().over(Window.partitionBy("key").orderBy("report"))
    shared = (listed.withColumn("place", place).where(F.col("place") <= MAX_SHARED + 1)
              .groupBy("key").agg(F.array_sort(F.collect_set("report")).alias("reports")).where(F.size("reports").between(2, MAX_SHARED)))
    return (shared.select("reports", F.posexplode("reports").alias("at", "a"))
            .select("a", F.explode(F.slice("reports", F.col("at") + 2, MAX_SHARED)).alias("b")).distinct())


def _pattern(columns: list[str]) -> Column:
    """How two units ``x`` and ``y`` compare in each column."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    return F.array(*[F.when(x(c).isNull() | y(c).isNull(), LACKS).when(x(c) == y(c), AGREES).otherwise(DIFFERS) for c in columns])


def _reports(pairs: DataFrame) -> DataFrame:
    """The reports that occur in pairs, as ``report``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("report")).distinct()


def _faced(pairs: DataFrame, units: DataFrame, form: Column) -> DataFrame:
    """Every unit ``x`` of report ``a``, numbered ``unit``, with every unit ``y`` of report ``b``."""
    return (pairs.join(units.select(F.col("report").alias("a"), form.alias("x"), F.monotonically_increasing_id().alias("unit")), "a")
            .join(units.select(F.col("report").alias("b"), form.alias("y")), "b"))


def _odds(compared: DataFrame, learnt: list[tuple[np.ndarray, float]]) -> DataFrame:
    """The logarithm of the odds that reports ``a`` and ``b`` are the same crash, as ``odds``.

    Each unit of one report counts with the unit of the other that is most like it.
    """
    weights = []
    for evidence, _ in learnt:
        table = F.array(*[F.array(*map(F.lit, own)) for own in evidence.tolist()])
        weights.append(F.aggregate(F.zip_with("pattern", table, lambda kind, own: F.get(own, kind)), F.lit(0.0), lambda x, y: x + y))
    best = F.max(F.struct(F.least("unlike", "reused").alias("least"), "unlike", "reused")).alias("best")
    against = [F.exp(-F.greatest(F.sum(f"best.{kind}") + prior, F.lit(-500.0))) for kind, (_, prior) in zip(("unlike", "reused"), learnt, strict=True)]
    return (compared.select("a", "b", "unit", weights[0].alias("unlike"), weights[1].alias("reused")).groupBy("a", "b", "unit").agg(best)
            .groupBy("a", "b").agg((-F.log(against[0] + against[1])).alias("odds")))


def learn(patterns: np.ndarray, rounds: int = 200) -> list[tuple[np.ndarray, float]]:
    """How much likelier each comparison is for the same unit in the same crash than for each of two other kinds of pairs.

    The others are different units, and one vehicle in different crashes, which agrees in all that belongs to the
    vehicle. For each, the logarithms by column and comparison, and that of how frequent the kinds are.
    """
    seen = np.stack([patterns == kind for kind in range(3)], 2).astype(float)
    agreeing = seen[:, :, AGREES].sum(1) / np.maximum((patterns != LACKS).sum(1), 1)
    kinds = np.stack([agreeing < 0.5, (agreeing >= 0.5) & (agreeing < 0.8), agreeing >= 0.8]).astype(float)
    for _ in range(rounds):
        shares = np.log((kinds.sum(1) + 0.5) / (kinds.shape[1] + 1.5))
        likely = np.log((np.tensordot(kinds, seen, 1) + 0.5) / (kinds.sum(1) + 1.5)[:, None, None])
        scores = np.tensordot(likely, seen, ([1, 2], [1, 2])) + shares[:, None]
        before, kinds = kinds, np.exp(scores - np.logaddexp.reduce(scores))
        if np.abs(kinds - before).max() < 1e-6:
            break
    return [(likely[2] - likely[k], float(shares[2] - shares[k])) for k in (0, 1)]


def _possible(pairs: DataFrame, units: DataFrame, columns: list[str], learnt: list[tuple[np.ndarray, float]]) -> DataFrame:
    """Leaves out pairs that can't be the same crash, without moving the texts of their units.

    Columns that agree in their byte count as what speaks more for the same
    crash, agreement or difference, and the best units are chosen for each
    kind of other pairs, so no pair has better odds than here.
    """
    codes = F.array(*[F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(c), F.lit(126)) + 1).cast("tinyint") for c in columns])
    tables = np.stack([evidence for evidence, _ in learnt], 2)
    tables[:, AGREES] = tables[:, [AGREES, DIFFERS]].max(1)

    @F.arrow_udf("struct<unlike: double, reused: double>")
    def most(x: pa.Array, y: pa.Array) -> pa.Array:
        one, other = (side.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(columns)) for side in (x, y))
        lacks, same = (one == 0) | (other == 0), one == other
        sums = sum(mask.astype(float) @ tables[:, kind] for kind, mask in ((LACKS, lacks), (AGREES, same & ~lacks), (DIFFERS, ~same & ~lacks)))
        return pa.StructArray.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["unlike", "reused"])

    against = [F.exp(-F.greatest(F.sum(kind) + prior, F.lit(-500.0))) for kind, (_, prior) in zip(("unlike", "reused"), learnt, strict=True)]
    return (_faced(pairs, units, codes).select("a", "b", "unit", most("x", "y").alias("most")).groupBy("a", "b", "unit")
            .agg(F.max("most.unlike").alias("unlike"), F.max("most.reused").alias("reused"))
            .groupBy("a", "b").agg((-F.log(against[0] + against[1])).alias("odds")).where(f"odds > -{ROUNDING}").select("a", "b"))


def double_reports(units: DataFrame, report: str = "CRASH_ID", ignored: tuple[str, ...] = ("UNIT_NBR",)) -> DataFrame:
    """Pairs of reports judged to be the same crash: ``crash_a`` < ``crash_b`` and ``match_probability``, above 0.5."""
    columns = [c for c in units.columns if c != report and c not in ignored]
    units = materialize(units.select(F.col(report).alias("report"), *columns), "double_reports")
    total = units.count()
    keys = key_columns(_coincidence(units, columns, total), total) if total else []
    empty = units.sparkSession.createDataFrame([], "crash_a bigint, crash_b bigint, match_probability double")
    if not keys:
        return empty
    pairs = materialize(_meetings(units, keys), "double_reports")

    def patterns(of: DataFrame, own: DataFrame) -> DataFrame:
        return _faced(of, own, F.struct(*columns)).select("a", "b", "unit", _pattern(columns).alias("pattern"))

    sample = materialize(pairs.orderBy(F.xxhash64("a", "b")).limit(LEARNT_PAIRS), "double_reports")
    sampled = units.join(F.broadcast(_reports(sample)), "report", "left_semi")
    agreeing = F.size(F.filter("pattern", lambda kind: kind == AGREES))
    nearest = patterns(sample, sampled).groupBy("a", "b").agg(F.max_by("pattern", F.struct(agreeing, "pattern")).alias("pattern")).collect()
    if not nearest:
        return empty
    learnt = learn(np.array([r.pattern for r in nearest]))
    likely = materialize(_possible(pairs, units, columns, learnt), "double_reports")
    digests = materialize(_reports(likely).select(F.xxhash64("report").alias("digest")), "double_reports")
    scored = materialize(_odds(patterns(likely, units.where(may_occur(digests)(F.xxhash64("report")))), learnt).where("odds > 0"), "double_reports")
    both = scored.select(F.col("a").alias("own"), "odds").unionByName(scored.select(F.col("b").alias("own"), "odds"))
    best = both.groupBy("own").agg(F.max("odds").alias("best"))
    for side in "ab":
        scored = scored.join(best.select(F.col("own").alias(side), F.col("best").alias(f"best_{side}")), side)
    return scored.where("odds = best_a AND odds = best_b").select(
        F.col("a").alias("crash_a"), F.col("b").alias("crash_b"), (1 / (1 + F.exp(-F.col("odds")))).alias("match_probability"))
