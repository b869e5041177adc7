"""Streams read a source in several batches, stop, restart, and end where a batch job ends."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from crashlens.plans import deliveries
from crashlens.plans.analyses import female_licence_states, make_casualties
from crashlens.sources.catalog import CrashTables
from crashlens.streaming import (
    archive_ingest_stream,
    female_licence_states_stream,
    make_casualties_stream,
    overdue_archives_stream,
    units_dedup_stream,
)


def _split(spark, path, folder, parts):
    df = spark.read.parquet(path)
    df.unionByName(df.limit(50)).repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_units_dedup_stream_restarts_without_loss_or_repeats(spark, small, scratch):
    staged = os.path.join(scratch, "staged")
    files = _split(spark, CrashTables(spark, small).path("units"), staged, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    result, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    units_dedup_stream(spark, source, result, checkpoint, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, source)
    out = units_dedup_stream(spark, source, result, checkpoint, files_per_batch=1)
    clean = CrashTables(spark, small).clean("units")
    assert out.count() == clean.count()
    assert _same(out, clean)


def test_running_totals_equal_batch_totals(spark, small, scratch):
    tables = CrashTables(spark, small)
    units_src = os.path.join(scratch, "units")
    _split(spark, tables.path("units"), units_src, 3)
    totals = make_casualties_stream(spark, units_src, os.path.join(scratch, "t"),
                                    os.path.join(scratch, "tc"), files_per_batch=1)
    assert _same(totals, make_casualties(tables.clean("units"), missing_as_zero=True))
    persons_src = os.path.join(scratch, "persons")
    _split(spark, tables.path("persons"), persons_src, 3)
    counts = female_licence_states_stream(spark, persons_src, os.path.join(scratch, "f"),
                                          os.path.join(scratch, "fc"), files_per_batch=1)
    assert _same(counts, female_licence_states(tables.clean("persons")))


def test_archive_ingest_stream_equals_batch_merge(spark, odd, scratch):
    source = os.path.join(scratch, "archives")
    spark.read.parquet(os.path.join(odd, "extract_archives.parquet")).repartition(2).write.parquet(source)
    target, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    streamed = archive_ingest_stream(spark, source, target, checkpoint, files_per_batch=1)
    again = archive_ingest_stream(spark, source, target, checkpoint, files_per_batch=1)
    batch_target = os.path.join(scratch, "b")
    deliveries.merge_archives(spark, batch_target, spark.read.parquet(source))
    merged = deliveries.merged_units(spark, batch_target)
    assert streamed.count() == merged.count() == again.count()
    assert _same(streamed, merged)


def test_running_totals_resume_after_a_stop(spark, small, scratch):
    tables = CrashTables(spark, small)
    staged = os.path.join(scratch, "staged")
    files = _split(spark, tables.path("units"), staged, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for f in files[:1]:
        shutil.copy(f, source)
    result, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    make_casualties_stream(spark, source, result, checkpoint, files_per_batch=1)
    for f in files[1:]:
        shutil.copy(f, source)
    totals = make_casualties_stream(spark, source, result, checkpoint, files_per_batch=1)
    assert _same(totals, make_casualties(tables.clean("units"), missing_as_zero=True))
    # Running again with nothing new keeps the same totals.
    again = make_casualties_stream(spark, source, result, checkpoint, files_per_batch=1)
    assert _same(again, totals)


def test_ingest_with_a_new_checkpoint_keeps_stored_rows(spark, odd, scratch):
    archives = spark.read.parquet(os.path.join(odd, "extract_archives.parquet"))
    names = sorted(r[0] for r in archives.select("archive_name").collect())
    target, source = os.path.join(scratch, "t"), os.path.join(scratch, "later")
    deliveries.merge_archives(spark, target, archives.where(F.col("archive_name") == names[0]))
    archives.where(F.col("archive_name") != names[0]).write.parquet(source)
    expected = deliveries.archive_units_scan(archives)[0].drop("archive_name").distinct()
    for checkpoint in ("first", "second"):
        streamed = archive_ingest_stream(spark, source, target, os.path.join(scratch, checkpoint))
        assert streamed.count() == expected.count()
        assert _same(streamed, expected)


def test_overdue_archives_raise_one_alert_each(spark, scratch):
    # Made-up deliveries of two series over several months.
    source, result, checkpoint = (os.path.join(scratch, x) for x in ("archives", "alerts", "ckpt"))

    def deliver(*rows):
        spark.createDataFrame(rows, "archive_name string, received_at string").select(
            "archive_name", F.to_timestamp("received_at").alias("received_at"), F.lit(b"").alias("archive_bytes")
        ).coalesce(1).write.mode("append").parquet(source)
        found = overdue_archives_stream(spark, source, result, checkpoint, patience="30 days", files_per_batch=1).collect()
        return sorted((r.series, r.number, str(r.due_at)[:10]) for r in found)

    first = [("north_", 2, "2026-01-31")]
    assert deliver(("north_001.zip", "2026-01-01"), ("south_8.zip", "2026-01-05"), ("south_7.zip", "2026-01-06"),
                   ("notes.zip", "2026-01-02"), (None, "2026-01-02"), ("south_50.zip", None)) == []
    # The ninth of the south comes in time; the second of the north is missed.
    assert deliver(("south_9.zip", "2026-02-02")) == first
    # Late after all, which raises nothing again; its successor comes in time, that of the south doesn't.
    assert deliver(("north_002.zip", "2026-02-10"), ("south_9.zip", "2026-02-11")) == first
    assert deliver(("north_003.zip", "2026-03-09")) == [*first, ("south_", 10, "2026-03-04")]
    assert deliver(("north_004.zip", "2026-03-10")) == [*first, ("south_", 10, "2026-03-04")]
