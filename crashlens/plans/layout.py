"""Stores a table so that filters on any of several columns read few of its files.

A table sorted by one column only helps filters on that column. Here rows
follow a space-filling curve over all filter columns: each value becomes its
place among ``2 ** BITS`` quantiles of its column, and the bits of all places
take turns in one number. Files hold ranges of that number, so each spans a
narrow range of every column, and Parquet's minima and maxima let a scan skip
the others.

The quantiles come from ``SAMPLE_ROWS`` rows with the smallest hashes. They
only steer where rows lie; every row is written. Rows with equal places are
divided by a hash, so one frequent combination fills several files rather than
one large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

BITS = 6
SAMPLE_ROWS = 10_000
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64


def quantile_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """For each column the values that divide a sample of its rows into ``2 ** BITS`` equal parts."""
    sample = df.select(*columns, F.xxhash64(*df.columns).alias("_order")).orderBy("_order").limit(SAMPLE_ROWS).collect()
    parts, bounds = 1 << BITS, {}
    for column in columns:
        # Text sorts by its bytes in Spark, which is the order of code points.
        values = sorted(row[column] for row in sample if row[column] is not None)
        bounds[column] = [values[k * len(values) // parts] for k in range(1, parts)] if values else []
    return bounds


def curve_position(bounds: dict[str, list]) -> Column:
    """A row's place on the curve; missing values come first."""
    bits = []
    for nth, (column, limits) in enumerate(bounds.items()):
        place = F.lit(0)
        if limits:
            place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col(column))), F.lit(0))
            place = F.when(F.col(column).isNull(), 0).otherwise(place)
        bits += [F.shiftleft(F.shiftright(place, k).bitwiseAND(1).cast("long"), k * len(bounds) + nth) for k in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_for_skipping(df: DataFrame, columns: Sequence[str], folder: str, files: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to the new folder ``folder``, laid out for filters on ``columns``, and reads it back.

    ``files`` is how many files to write; by default one for every ``ROWS_PER_FILE`` rows, ``LEAST_FILES`` at least.
    """
    files = files or max(LEAST_FILES, -(-df.count() // ROWS_PER_FILE))
    placed = df.withColumns({"_place": curve_position(quantile_bounds(df, columns)), "_order": F.xxhash64(*df.columns)})
    (placed.repartitionByRange(files, "_place", "_order").sortWithinPartitions("_place", *columns)
     .drop("_place", "_order").write.parquet(folder))
    return df.sparkSession.read.parquet(folder)


def files_per_filter(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """How many files of a stored table a filter for one value has to read.

    One row per text column of ``columns`` and value: ``column``, ``value``, ``rows`` (with that value),
    ``files_read`` (files whose smallest and largest value enclose it) and ``files`` (all of them).
    """
    table = spark.read.parquet(folder).withColumn("_file", F.col("_metadata.file_path"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    cells = table.select("_file", pairs.alias("cell")).groupBy("_file", "cell.column", "cell.value").agg(F.count(F.lit(1)).alias("rows"))
    # Stored, since the ranges below would otherwise be found by sorting all rows of the table.
    cells = materialize(cells.where("value IS NOT NULL"), "values-by-file")
    spans = cells.groupBy("_file", "column").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    # Files begin before and end after a value of the same text, so running sums count those that enclose it.
    steps = (cells.groupBy("column", "value").agg(F.sum("rows").alias("rows")).select("column", "value", F.lit(1).alias("turn"), "rows", F.lit(0).alias("step"))
             .unionAll(spans.select("column", "low", F.lit(0), F.lit(None).cast("long"), F.lit(1)))
             .unionAll(spans.select("column", "high", F.lit(2), F.lit(None).cast("long"), F.lit(-1))))
    running = Window.partitionBy("column").orderBy("value", "turn").rowsBetween(Window.unboundedPreceding, 0)
    files = table.agg(F.count_distinct("_file").alias("files"))
    return (steps.withColumn("files_read", F.sum("step").over(running)).where("turn = 1")
            .select("column", "value", "rows", "files_read", files.scalar().alias("files")))
