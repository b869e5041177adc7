"""Zipped extracts built in the test: scanning, quarantine, audits, inference and merging."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from builders import units
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import deliveries
from crashlens.schemas import UNIT_COLUMNS, UNITS_MEMBER
from crashlens.sources.catalog import CrashTables


def _unit_line(values: dict, header: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([values.get(c, "") for c in header])
    return out.getvalue()


def _zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("utf-8"))
    return buffer.getvalue()


@pytest.fixture()
def archives(spark):
    # Made-up deliveries for the test: a reordered header, CRLF line ends,
    # quoted commas and quotes, padding, an empty line, short and long lines.
    header = list(reversed(UNIT_COLUMNS))
    rows = [
        {"CRASH_ID": "1", "UNIT_NBR": "1", "VEH_MAKE_ID": "FORD", "VEH_TRANSP_DEST": "LOT 5, MAIN ST"},
        {"CRASH_ID": "1", "UNIT_NBR": "2", "VEH_MAKE_ID": "FORD ", "VEH_BODY_STYL_ID": 'SAY "HI"'},
        {"CRASH_ID": "2", "UNIT_NBR": "1", "VEH_MAKE_ID": "Nuñez", "DEATH_CNT": "01"},
    ]
    lines = [",".join(header)] + [_unit_line(r, header) for r in rows]
    lines.insert(3, "")
    lines.append("2,1,TRUNCATED")
    lines.append(_unit_line(rows[0], header) + ",EXTRA")
    first = "\r\n".join(lines) + "\r\n"
    second_rows = [rows[2], {"CRASH_ID": "3", "UNIT_NBR": "1", "VEH_MAKE_ID": "KIA"}]
    second = "\n".join([",".join(UNIT_COLUMNS)] + [_unit_line(r, UNIT_COLUMNS) for r in second_rows])
    persons = "CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_GNDR_ID,DEATH_CNT,DRVR_LIC_STATE_ID,DRVR_ZIP\n1,1,1,MALE,0,Texas,\n1,2\n"
    data = [
        ("a.zip", dt.datetime(2026, 1, 2), _zip({UNITS_MEMBER: first, "Data/Primary_Person_use.csv": persons})),
        ("b.zip", dt.datetime(2026, 1, 1), _zip({UNITS_MEMBER: second, "Data/readme.txt": "not csv"})),
    ]
    return spark.createDataFrame(data, "archive_name string, received_at timestamp, archive_bytes binary")


def test_units_scan_matches_header_names_and_quarantines(spark, archives):
    rows, quarantine = deliveries.archive_units_scan(archives)
    got = {(r["archive_name"], r["CRASH_ID"], r["UNIT_NBR"], r["VEH_MAKE_ID"]) for r in rows.collect()}
    assert got == {("a.zip", 1, 1, "FORD"), ("a.zip", 1, 2, "FORD "), ("a.zip", 2, 1, "Nuñez"),
                   ("b.zip", 2, 1, "Nuñez"), ("b.zip", 3, 1, "KIA")}
    by_key = {(r["CRASH_ID"], r["UNIT_NBR"]): r for r in rows.where("archive_name = 'a.zip'").collect()}
    assert by_key[(1, 1)]["VEH_TRANSP_DEST"] == "LOT 5, MAIN ST"
    assert by_key[(1, 2)]["VEH_BODY_STYL_ID"] == 'SAY "HI"'
    assert by_key[(2, 1)]["DEATH_CNT"] == "01"
    assert by_key[(1, 1)]["VIN"] is None
    bad = sorted((r["archive_name"], r["line_number"], r["line"]) for r in quarantine.collect())
    assert [b[:2] for b in bad] == [("a.zip", 6), ("a.zip", 7)]
    assert bad[0][2] == "2,1,TRUNCATED"


def test_member_audit_counts_lines(spark, archives):
    audit = {(r["archive_name"], r["member_name"]): tuple(r)[2:]
             for r in deliveries.archive_member_audit(archives).collect()}
    assert audit == {
        ("a.zip", UNITS_MEMBER): (37, 5, 3, 2),
        ("a.zip", "Data/Primary_Person_use.csv"): (7, 2, 1, 1),
        ("b.zip", UNITS_MEMBER): (37, 2, 2, 0),
    }


def test_schema_inference(spark, archives):
    types = {r[0]: r[1] for r in deliveries.archive_schema_inference(archives).collect()}
    assert types["CRASH_ID"] == "int"
    assert types["DEATH_CNT"] == "int"
    assert types["VEH_MAKE_ID"] == "string"
    assert types["VIN"] == "string"


def test_merge_is_idempotent_and_resumes(spark, archives, scratch, small):
    base = CrashTables(spark, small).raw("units")
    target = os.path.join(scratch, "merged")
    deliveries.merge_archives(spark, target, archives.where("archive_name = 'b.zip'"), base=base)
    deliveries.merge_archives(spark, target, archives, base=base)
    merged = deliveries.merged_units(spark, target)
    rows, _ = deliveries.archive_units_scan(archives)
    expected = base.unionByName(rows.drop("archive_name")).distinct()
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
    # A run that stops after writing rows but before its record is invisible.
    stray = os.path.join(target, "rows", "batch=b-stopped")
    deliveries._with_digest(expected.limit(5)).write.parquet(stray)
    assert deliveries.merged_units(spark, target).count() == expected.count()
    deliveries.merge_archives(spark, target, archives, base=base)
    again = deliveries.merged_units(spark, target)
    assert again.count() == expected.count() and again.exceptAll(expected).isEmpty()
    quarantine = deliveries.quarantine_of(spark, target)
    assert quarantine.count() == 2


def test_archive_jobs_on_delivered_tables(spark, odd):
    rows = jobs.archive_units_scan(spark, odd)
    audit = jobs.archive_member_audit(spark, odd)
    units_audit = audit.where(f"member_name = '{UNITS_MEMBER}'").groupBy().sum("good_rows").first()[0]
    assert rows.count() == units_audit
    assert jobs.archive_persons_scan(spark, odd).columns == [
        "archive_name", "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "DEATH_CNT",
        "DRVR_LIC_STATE_ID", "DRVR_ZIP"]


def test_only_rows_equal_in_every_column_count_as_stored(spark, small):
    fresh = deliveries._with_digest(CrashTables(spark, small).clean("units").limit(30))
    assert fresh.select(deliveries.DIGEST).distinct().count() == 30
    changed = fresh.withColumn("VEH_MAKE_ID", F.concat(F.coalesce("VEH_MAKE_ID", F.lit("")), F.lit("~")))
    assert deliveries._not_yet_stored(fresh, deliveries._with_digest(changed)).count() == 30
    assert deliveries._not_yet_stored(fresh, fresh).count() == 0
    half = fresh.orderBy("CRASH_ID", "UNIT_NBR").limit(10)
    assert deliveries._not_yet_stored(fresh, half).count() == 20


def test_digest_tells_null_from_empty_and_columns_apart(spark):
    rows = units(spark, [{"CRASH_ID": 1, "UNIT_NBR": 1, **more} for more in (
        {}, {"VIN": ""}, {"VIN": "A"}, {"VEH_MOD_YEAR": "A"}, {"VIN": 'A","VEH_MOD_YEAR":"A'},
        {"VIN": "A", "VEH_MOD_YEAR": "A"})])
    assert deliveries._with_digest(rows).select(deliveries.DIGEST).distinct().count() == 6


def test_merge_reads_only_digests_of_the_stored_table(spark, archives, scratch):
    target = os.path.join(scratch, "merged")
    deliveries.merge_archives(spark, target, archives)
    stored = deliveries._committed(spark, target, "rows", deliveries.STORED_SCHEMA)
    fresh = deliveries._with_digest(deliveries.archive_units_scan(archives)[0])
    plan = deliveries._not_yet_stored(fresh, stored)._jdf.queryExecution().executedPlan().toString()
    scans = [part.split("\n")[0] for part in plan.split("FileScan parquet ")[1:]]
    assert [s for s in scans if deliveries.DIGEST in s]
    assert not [s for s in scans if "VIN" in s]


def _delivery(spark, payloads):
    rows = [(name, dt.datetime(2026, 1, 1 + i), data) for i, (name, data) in enumerate(payloads.items())]
    return spark.createDataFrame(rows, "archive_name string, received_at timestamp, archive_bytes binary")


def _units_csv(*rows):
    return "\n".join([",".join(UNIT_COLUMNS)] + [_unit_line(r, UNIT_COLUMNS) for r in rows])


def test_odd_and_damaged_archives_are_read_as_far_as_possible(spark, scratch):
    # Made-up deliveries: a long field, a lone carriage return, a byte-order
    # mark, an empty member, bytes that are no archive, and a broken member.
    good = {"CRASH_ID": "1", "UNIT_NBR": "1"}
    member = _zip({UNITS_MEMBER: _units_csv(*[{**good, "UNIT_NBR": str(n), "VIN": f"V{n * 7919}"} for n in range(2000)])})
    broken = bytearray(member)
    broken[len(member) // 2] ^= 0xFF
    folder = os.path.join(scratch, "delivered")
    _delivery(spark, {
        "long.zip": _zip({UNITS_MEMBER: _units_csv({**good, "VEH_TRANSP_DEST": "x" * 200_000})}),
        "return.zip": _zip({UNITS_MEMBER: _units_csv(good).replace("1,1,,", "1,1,A\rB,", 1)}),
        "mark.zip": _zip({UNITS_MEMBER: "\ufeff" + _units_csv(good)}),
        "empty.zip": _zip({UNITS_MEMBER: ""}),
        "no.zip": b"not an archive",
        "broken.zip": bytes(broken),
    }).write.parquet(os.path.join(folder, "extract_archives.parquet"))

    store = os.path.join(scratch, "scan")
    rows = {r["archive_name"]: r for r in jobs.archive_units_scan(spark, folder, store).collect()}
    assert len(rows["long.zip"]["VEH_TRANSP_DEST"]) == 200_000
    assert rows["return.zip"]["UNIT_DESC_ID"] == "A\rB"
    assert rows["mark.zip"]["CRASH_ID"] == 1
    kept = {r["archive_name"]: r["problem"] for r in spark.read.parquet(f"{store}/quarantined=true").collect()}
    assert set(kept) == {"no.zip", "broken.zip"} and "unreadable" in kept["no.zip"]

    audit = {r["archive_name"]: tuple(r)[1:] for r in jobs.archive_member_audit(spark, folder).collect()}
    assert audit["empty.zip"] == (UNITS_MEMBER, 0, 0, 0, 0)
    assert audit["no.zip"] == (None, None, 0, 0, 0)
    assert audit["mark.zip"] == (UNITS_MEMBER, 37, 1, 1, 0)


def test_archives_of_one_row_group_are_opened_in_many_tasks(spark, data_dir):
    archives = spark.read.parquet(os.path.join(data_dir, "sf0.1", "extract_archives.parquet"))
    tasks = deliveries.archive_member_audit(archives).select(F.spark_partition_id()).distinct()
    assert tasks.count() > 1


def test_delivery_history_counts_each_row_once_as_new(spark):
    # Made-up deliveries; c.zip brings a row of a.zip again after b.zip did not.
    a, b, c = ({"CRASH_ID": str(n), "UNIT_NBR": "1"} for n in (1, 2, 3))
    archives = _delivery(spark, {
        "b.zip": _zip({UNITS_MEMBER: _units_csv(a, a, b)}), "a.zip": _zip({UNITS_MEMBER: _units_csv(c)}),
        "none.zip": _zip({"Data/other.csv": "X"}), "c.zip": _zip({UNITS_MEMBER: _units_csv(a, c)})})
    history = deliveries.archive_delivery_history(archives)
    assert sorted((tuple(r) for r in history.collect()), key=lambda r: r[1]) == [
        ("b.zip", 1, 2, 2, 0), ("a.zip", 2, 1, 1, 0), ("none.zip", 3, 0, 0, 0), ("c.zip", 4, 2, 0, 2)]


def test_schema_inference_without_good_lines_lists_every_column_as_text(spark, archives):
    from crashlens.sources.archives import infer_column_types

    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in UNIT_COLUMNS))
    types = [tuple(r) for r in infer_column_types(empty, UNIT_COLUMNS).collect()]
    assert types == [(c, "string") for c in UNIT_COLUMNS]


def test_extract_report_counts_rows_of_all_archives_once(spark, archives, scratch):
    archives.write.parquet(os.path.join(scratch, "extract_archives.parquet"))
    out = os.path.join(scratch, "report")
    for _ in range(2):
        report = {r["analysis"]: (r["answer"], r["stored_rows"])
                  for r in jobs.extract_report_run(spark, scratch, out, "parquet").collect()}
        # No male was killed, no motorcycle and no female delivered, and there are fewer than five makes.
        assert report == {"A1": ("0", 0), "A2": ("0", 0), "A3": (None, 0), "A4": (report["A4"][0], 0),
                          "A6": (report["A6"][0], 0)}
        assert not report["A4"][0] and not report["A6"][0]


def test_extract_report_agrees_with_the_scans(spark, small):
    report = {r["analysis"]: r for r in jobs.extract_report_run(spark, small).collect()}
    units_rows = jobs.archive_units_scan(spark, small).drop("archive_name").distinct()
    persons_rows = jobs.archive_persons_scan(spark, small).drop("archive_name").distinct()
    motorcycles = units_rows.where("VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'").count()
    states = persons_rows.where("PRSN_GNDR_ID = 'FEMALE'").select("DRVR_LIC_STATE_ID").distinct().count()
    assert report["A2"]["answer"] == str(motorcycles) and report["A2"]["stored_rows"] == motorcycles
    assert report["A3"]["stored_rows"] == states
    assert set(report) == {"A1", "A2", "A3", "A4", "A6"}
