"""Tables laid out for skipping: every row is stored, and filters on each column read few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans import layout
from crashlens.sources.catalog import CrashTables

COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"]


def _spans(spark, folder):
    files = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in COLUMNS for f in (F.min, F.max)])
    return files.collect()


def test_rows_stay_and_counts_of_files_match_their_ranges(spark, odd, scratch):
    units = CrashTables(spark, odd).raw("units")
    folder = os.path.join(scratch, "layer")
    stored = layout.write_for_skipping(units, COLUMNS, folder, files=12)
    assert stored.exceptAll(units).isEmpty() and units.exceptAll(stored).isEmpty()
    spans = _spans(spark, folder)
    found = {(r.column, r.value): r for r in layout.files_per_filter(spark, folder, COLUMNS).collect()}
    for column in COLUMNS:
        for row in units.where(F.col(column).isNotNull()).groupBy(column).count().collect():
            own = found.pop((column, row[0]))
            enclosing = [s for s in spans if s[f"min_{column}"] is not None and s[f"min_{column}"] <= row[0] <= s[f"max_{column}"]]
            assert (own["rows"], own.files_read, own.files) == (row[1], len(enclosing), len(spans))
    assert not found


def test_filters_on_every_column_read_fewer_files(spark, data_dir, scratch):
    units = CrashTables(spark, os.path.join(data_dir, "sf0.01")).raw("units").select("CRASH_ID", *COLUMNS)
    plain, laid_out = os.path.join(scratch, "plain"), os.path.join(scratch, "laid-out")
    units.repartition(64).write.parquet(plain)
    layout.write_for_skipping(units, COLUMNS, laid_out)

    def share(folder):
        rows = layout.files_per_filter(spark, folder, COLUMNS).groupBy("column").agg(F.avg(F.col("files_read") / F.col("files")))
        return {r[0]: r[1] for r in rows.collect()}

    before, after = share(plain), share(laid_out)
    print(before, after)
    assert all(after[c] < 0.6 * before[c] for c in COLUMNS)


def test_one_value_everywhere_is_divided_among_files(spark, scratch):
    rows = spark.range(20_000).select("id", F.lit("SAME").alias("make"), F.lit(None).cast("string").alias("state"))
    folder = os.path.join(scratch, "layer")
    layout.write_for_skipping(rows, ["make", "state"], folder, files=8)
    sizes = [r[1] for r in spark.read.parquet(folder).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 5_000
    only = layout.files_per_filter(spark, folder, ["make", "state"]).collect()
    assert [(r.column, r.value, r["rows"], r.files_read) for r in only] == [("make", "SAME", 20_000, 8)]


def test_ranges_of_files_are_found_without_sorting_the_table(spark, scratch):
    folder = os.path.join(scratch, "layer")
    layout.write_for_skipping(spark.range(100).select((F.col("id") % 3).cast("string").alias("make")), ["make"], folder, files=2)
    plan = layout.files_per_filter(spark, folder, ["make"])._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan


def test_an_empty_table_is_stored(spark, scratch):
    empty = spark.createDataFrame([], "id long, make string")
    assert layout.write_for_skipping(empty, ["make"], os.path.join(scratch, "layer")).count() == 0
