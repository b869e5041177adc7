"""Jobs without an SQL answer, checked against plain-Python brute force on the delivered tables."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import duckdb
import pytest

from crashlens import jobs
from crashlens.plans.report import ANALYSIS_NAMES, run_report
from crashlens.schemas import ARCHIVE_PERSON_COLUMNS, PERSONS_MEMBER, UNIT_COLUMNS, UNITS_MEMBER
from crashlens.sources.catalog import CrashTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _decode(folder):
    """Every CSV member of every archive: (archive, member, header, [(line number, line)])."""
    con = duckdb.connect()
    path = os.path.join(folder, "extract_archives.parquet")
    for name, payload in con.execute(f"SELECT archive_name, archive_bytes FROM '{path}'").fetchall():
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            for member in archive.namelist():
                if not member.lower().endswith(".csv"):
                    continue
                lines = archive.read(member).decode("utf-8").split("\n")
                if lines and lines[-1] == "":
                    lines.pop()
                lines = [line[:-1] if line.endswith("\r") else line for line in lines]
                header = next(csv.reader([lines[0]]))
                yield name, member, header, list(enumerate(lines[1:], start=2))


def _fields(line):
    return next(csv.reader([line]))


def _rows(folder, member, columns, ids):
    out = []
    for name, m, header, lines in _decode(folder):
        if m != member:
            continue
        for _, line in lines:
            if line == "":
                continue
            fields = _fields(line)
            if len(fields) != len(header):
                continue
            by_name = dict(zip(header, fields))
            row = [None if by_name.get(c, "") == "" else by_name[c] for c in columns]
            row = [int(v) if c in ids and v is not None else v for c, v in zip(columns, row)]
            out.append((name, *row))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_units_scan(spark, folder):
    expected = _rows(folder, UNITS_MEMBER, UNIT_COLUMNS, {"CRASH_ID", "UNIT_NBR"})
    got = [tuple(r) for r in jobs.archive_units_scan(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_persons_scan(spark, folder):
    expected = _rows(folder, PERSONS_MEMBER, ARCHIVE_PERSON_COLUMNS, {"CRASH_ID", "UNIT_NBR", "PRSN_NBR"})
    got = [tuple(r) for r in jobs.archive_persons_scan(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_member_audit(spark, folder):
    expected = []
    for name, member, header, lines in _decode(folder):
        data = [line for _, line in lines if line != ""]
        good = sum(1 for line in data if len(_fields(line)) == len(header))
        expected.append((name, member, len(header), len(data), good, len(data) - good))
    got = [tuple(r) for r in jobs.archive_member_audit(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def _inferred(values):
    present = [v for v in values if v not in (None, "")]
    if not present:
        return "string"
    ints = all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present)
    if ints and all(-2**31 <= int(v) < 2**31 for v in present):
        return "int"
    if ints and all(-2**63 <= int(v) < 2**63 for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) for v in present):
        return "double"
    return "string"


def test_schema_inference(spark, folder):
    rows = _rows(folder, UNITS_MEMBER, UNIT_COLUMNS, set())
    expected = {c: _inferred([r[i + 1] for r in rows]) for i, c in enumerate(UNIT_COLUMNS)}
    got = {r[0]: r[1] for r in jobs.archive_schema_inference(spark, folder).collect()}
    assert got == expected


def _unit_tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_incremental_merge_and_stream_ingest(spark, folder):
    archive_rows = {r[1:] for r in _rows(folder, UNITS_MEMBER, UNIT_COLUMNS, {"CRASH_ID", "UNIT_NBR"})}
    base = {tuple(r) for r in CrashTables(spark, folder).raw("units").collect()}
    merged = _unit_tuples(jobs.archive_incremental_merge(spark, folder))
    assert merged == sorted(base | archive_rows, key=_key)
    streamed = _unit_tuples(jobs.stream_archive_ingest(spark, folder))
    assert streamed == sorted(archive_rows, key=_key)


def test_vin_components_match_union_find(spark, folder):
    units = CrashTables(spark, folder).raw("units").select("VIN", "CRASH_ID").collect()
    by_vin = {}
    for vin, crash in units:
        if vin is not None and len(vin) == 17:
            by_vin.setdefault(vin, set()).add(crash)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for crashes in by_vin.values():
        if len(crashes) > 1:
            ordered = sorted(crashes)
            linked.update(ordered)
            for c in ordered[1:]:
                a, b = find(ordered[0]), find(c)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for c in linked:
        groups.setdefault(find(c), []).append(c)
    expected = sorted((c, min(g)) for g in groups.values() for c in g)
    assert sorted(tuple(r) for r in jobs.vin_crash_components(spark, folder).collect()) == expected
