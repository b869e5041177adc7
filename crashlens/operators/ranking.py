"""Deterministic ordering, top-k, rank bands, winners per group and value lists.

Every ranking breaks ties the same way: measure descending (NULL last), then
the key ascending (NULL last). With a total order the stored table and its
headline agree however the data is partitioned.

Top-k and bands compile to ``TakeOrderedAndProject``: each task keeps its own
k best rows and only those cross the network, so they scale with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize


def desc_then_key(measure: str, *keys: str) -> list[Column]:
    """Ordering: ``measure`` descending with NULL last, then ``keys`` ascending with NULL last."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``."""
    return df.orderBy(*order).limit(k)


def rank_band(df: DataFrame, order: list[Column], first: int, last: int) -> DataFrame:
    """Rows ranked ``first`` to ``last`` inclusive (1-based) under ``order``."""
    if first < 1 or last < first:
        raise ValueError("need 1 <= first <= last")
    return df.orderBy(*order).offset(first - 1).limit(last - first + 1)


def number_rows(df: DataFrame, order: list[Column], name: str = "rank",
                parts: int | None = None) -> DataFrame:
    """Adds consecutive positions 1, 2, ... under ``order`` (a total order), without one big task.

    The rows are range-partitioned by ``order`` into ``parts`` ranges and
    written once to the work folder, which fixes each row's range. Counting
    rows per range gives at most ``parts`` rows, so their running offsets are
    a bounded table that is broadcast; each row's position is its range's
    offset plus its position inside the range. Runs one Spark job itself.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order)
                         .withColumn("_range", F.spark_partition_id()), "numbering")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + inside).cast("int"))
            .drop("_range", "_offset"))


def number_within_groups(df: DataFrame, groups: list[str], order: list[Column],
                         name: str = "rank") -> DataFrame:
    """Adds positions 1, 2, ... within each group under ``order`` (a total order breaks ties).

    A window partitioned by ``groups``: rows move to their group's task once.
    When only the first row per group is wanted, ``top_per_group`` is cheaper.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("int"))


def top_per_group(df: DataFrame, group: str, value: str, measure: str) -> DataFrame:
    """Per ``group``, the ``value`` with the largest ``measure``; ties go to the smallest value.

    A plain aggregate (minimum of ``(-measure, value)``), so it is combined on
    the map side and a hot group costs no more than a cold one.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(value).alias("v")))
    return (df.groupBy(group).agg(best.alias("_best"))
            .select(group, F.col("_best.v").alias(value), (-F.col("_best.neg")).alias(measure)))


def joined_values(ranked: DataFrame, value: str, order: list[Column], sep: str,
                  name: str) -> DataFrame:
    """One row: the values of a small ranked result joined by ``sep`` in ``order``.

    NULL values are skipped; an empty input gives empty text. The input is a
    top-k or band result, so the collected list is bounded by k.
    """
    numbered = ranked.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    items = F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col(value).alias("v"))))
    joined = F.array_join(F.transform(items, lambda x: x["v"]), sep)
    return numbered.agg(F.coalesce(joined, F.lit("")).alias(name))
