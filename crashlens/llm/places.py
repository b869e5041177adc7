"""Places of rows in a total order, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize


def number_in_groups(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Adds ``nth``, the row's place from 0 within its ``group`` under ``order``, and ``size``, the group's rows.

    ``group`` is never null. Rows are dealt to ranges of group and order, so a
    large group has many ranges. A range's first place follows from the sizes
    of those before it. ``rows`` are read twice, so they should be stored.
    """
    ranged = materialize(rows.repartitionByRange(F.col(group), *order).withColumn("range", F.spark_partition_id()), "places")
    every = Window.partitionBy(group)
    before = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows")).select(
        group, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("rows").over(every).alias("size"))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return (ranged.withColumn("inside", inside).join(ranges, [group, "range"])
            .withColumn("nth", F.col("first") + F.col("inside") - 1).drop("range", "inside", "first"))
