"""Joined analyses kept current as deliveries arrive, without reading earlier deliveries again.

Analyses 5, 6 and 8 count the joined rows of a crash's units, persons and
charges, which may arrive at different times. Per crash and attribute the
number of rows is kept. A delivery changes some of these numbers; for the
crashes it touches, the joined rows as counted before are taken off the totals
and those as counted now are added. The answers are read from the totals.

Everything lies in one folder:

    <target>/parts/<part>/rows      digests of the rows that the part brought first, and what they count for
    <target>/parts/<part>/counts    what the part adds to the rows per crash and attribute
    <target>/parts/<part>/totals    what it adds to the totals
    <target>/parts/<part>/answers   the answers after it
    <target>/applied/<delivery>     names the delivery's part: the commit record, written last

A delivery that was stopped has no record, so applying it again starts anew
with another part. One that has a record is not applied again. Rows that an
earlier delivery brought already are known by their digests and change nothing.
One delivery at a time may be applied to a folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.functions import any_contains, is_whole_number, not_in_values
from crashlens.operators import desc_then_key, joined_row_counts, top_k, top_per_group
from crashlens.plans import analyses

ATTRIBUTES = ["a", "b", "c"]
_PART_SCHEMAS = {
    "rows": "digest binary, CRASH_ID bigint, sides array<struct<side: string, a: string, b: string, c: string>>",
    "counts": "CRASH_ID bigint, side string, a string, b string, c string, n bigint",
    "totals": "analysis string, a string, b string, c string, n bigint",
    "answers": "delivery int, analysis string, name string, value string",
}

#: For each analysis, the sides whose rows of one crash are joined, with the attributes that the totals keep.
JOINS = {
    "A5": [("body", ["a"]), ("ethnicity", ["b"])],
    "A6": [("alcohol", []), ("zip", ["a"])],
    "A8": [("speeding", []), ("licensed", []), ("vehicle", ["a", "b", "c"])],
}


def _side(name: str, kept: Column, **attributes: str) -> Column:
    values = [F.col(attributes[x]).alias(x) if x in attributes else F.lit(None).cast("string").alias(x) for x in ATTRIBUTES]
    return F.when(F.coalesce(kept, F.lit(False)), F.struct(F.lit(name).alias("side"), *values))


def _sides(table: str) -> list[Column]:
    """What a row of each table counts for."""
    if table == "units":
        return [
            _side("body", not_in_values("VEH_BODY_STYL_ID", analyses.BODY_STYLE_SENTINELS), a="VEH_BODY_STYL_ID"),
            _side("alcohol", any_contains(analyses.ALCOHOL_FACTORS, "ALCOHOL")),
            # All units: which plate states and colours are frequent changes with every delivery.
            _side("vehicle", F.lit(True), a="VEH_MAKE_ID", b="VEH_LIC_STATE_ID", c="VEH_COLOR_ID"),
        ]
    if table == "persons":
        return [
            _side("ethnicity", not_in_values("PRSN_ETHNICITY_ID", analyses.ETHNICITY_SENTINELS), b="PRSN_ETHNICITY_ID"),
            _side("zip", F.col("DRVR_ZIP").isNotNull(), a="DRVR_ZIP"),
            _side("licensed", F.col("DRVR_LIC_TYPE_ID").isin(analyses.LICENSED_TYPES)),
        ]
    return [_side("speeding", F.col("CHARGE").contains("SPEED"))]


def _digested(df: DataFrame, table: str) -> DataFrame:
    """Per row its crash, a digest of the table and all columns, and what it counts for."""
    digest = F.unhex(F.sha2(F.concat(F.lit(table), F.to_json(F.struct(*df.columns))), 256))
    return df.select("CRASH_ID", digest.alias("digest"), F.array_compact(F.array(*_sides(table))).alias("sides"))


def _applied(spark: SparkSession, target: str) -> dict[int, str]:
    """The part of every delivery applied so far."""
    try:
        records = spark.read.schema("delivery int, part string").parquet(os.path.join(target, "applied", "*"))
    except AnalysisException:
        return {}
    return {r.delivery: r.part for r in records.collect()}


def _stored(spark: SparkSession, target: str, parts: list[str], table: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], _PART_SCHEMAS[table])
    return spark.read.schema(_PART_SCHEMAS[table]).parquet(*[os.path.join(target, "parts", part, table) for part in parts])


def _changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """How the totals change when ``added`` joins the counts ``before`` of the same crashes."""
    aged = before.withColumn("now", F.explode(F.array(F.lit(False), F.lit(True)))).unionByName(added.withColumn("now", F.lit(True)))
    signed = F.when(F.col("now"), F.col("n")).otherwise(-F.col("n"))
    totals = []
    for analysis, sides in JOINS.items():
        joined = joined_row_counts([(aged.where(F.col("side") == side), own, "n") for side, own in sides],
                                   on=["CRASH_ID", "now"], name="n", keep=["now"])
        kept = [x for _, own in sides for x in own]
        totals.append(joined.groupBy(*kept).agg(F.sum(signed).alias("n")).where("n != 0").select(
            F.lit(analysis).alias("analysis"), *[F.col(x) if x in kept else F.lit(None).cast("string").alias(x) for x in ATTRIBUTES], "n"))
    # Units by plate state and colour, for analysis 8's lists of the most frequent ones.
    vehicles = added.where("side = 'vehicle'").groupBy("b", "c").agg(F.sum("n").alias("n")).select(
        F.lit("units").alias("analysis"), F.lit(None).cast("string").alias("a"), "b", "c", "n")
    return reduce(DataFrame.unionByName, [*totals, vehicles])


def _answers(totals: DataFrame) -> DataFrame:
    """The rows of the three analyses: ``analysis``, ``name`` and ``value``."""
    def total(analysis: str, *keys: str) -> DataFrame:
        return totals.where(F.col("analysis") == analysis).groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 0")

    def most_frequent(key: str, kept: Column, k: int) -> DataFrame:
        return F.broadcast(top_k(total("units", key).where(kept), desc_then_key("n", key), k).select(key))

    ethnicities = top_per_group(total("A5", "a", "b"), "a", "b", "n").select(F.lit("A5").alias("analysis"), "a", "b")
    zips = top_k(total("A6", "a"), desc_then_key("n", "a"), 5)
    makes = (total("A8", "a", "b", "c").join(most_frequent("b", ~is_whole_number("b"), 25), "b", "left_semi")
             .join(most_frequent("c", not_in_values("c", ["NA"]), 10), "c", "left_semi"))
    makes = top_k(makes.groupBy("a").agg(F.sum("n").alias("n")), desc_then_key("n", "a"), 5)
    rows = [ethnicities, *(df.select(F.lit(name).alias("analysis"), "a", F.col("n").cast("string").alias("b"))
                           for name, df in (("A6", zips), ("A8", makes)))]
    return reduce(DataFrame.unionByName, rows).select("analysis", F.col("a").alias("name"), F.col("b").alias("value"))


def apply_delivery(spark: SparkSession, target: str, delivery: int, units: DataFrame, persons: DataFrame,
                   charges: DataFrame) -> None:
    """Brings the answers in ``target`` up to date with a delivery, unless it was applied before."""
    applied = _applied(spark, target)
    if delivery in applied:
        return
    parts, part = list(applied.values()), uuid.uuid4().hex

    def store(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(os.path.join(target, "parts", part, table))
        return _stored(spark, target, [part], table)

    delivered = reduce(DataFrame.unionByName, [_digested(df, name) for name, df in
                                               (("units", units), ("persons", persons), ("charges", charges))])
    new = delivered.dropDuplicates(["digest"]).join(_stored(spark, target, parts, "rows").select("digest"), "digest", "left_anti")
    new = store(new.select("digest", "CRASH_ID", "sides"), "rows")
    counts = store(new.select("CRASH_ID", F.inline("sides")).groupBy("CRASH_ID", "side", *ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n")), "counts")
    before = _stored(spark, target, parts, "counts").join(counts.select("CRASH_ID").distinct(), "CRASH_ID", "left_semi")
    store(_changes(before, counts), "totals")
    store(_answers(_stored(spark, target, [*parts, part], "totals")).select(F.lit(delivery).alias("delivery"), "*"), "answers")
    spark.createDataFrame([(delivery, part)], "delivery int, part string").coalesce(1).write.parquet(
        os.path.join(target, "applied", str(delivery)))


def answers_by_delivery(spark: SparkSession, target: str) -> DataFrame:
    """The answers after each delivery applied so far: ``delivery``, ``analysis``, ``name`` and ``value``."""
    return _stored(spark, target, list(_applied(spark, target).values()), "answers")
