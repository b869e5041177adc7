"""Result sinks write every supported format and read it back unchanged."""

from __future__ import annotations

import os

import pytest

from crashlens.sources.csv import load_csv, load_csv_catalog, load_csv_inferred

# Made-up awkward texts: NULL versus empty, padding, commas, quotes, line breaks, non-ASCII.
ROWS = [(None, 1), ("", 2), (" padded ", 3), ("a,b", 4), ('say "x"', 5), ("Nuevo León", 6),
        ("line\nbreak", 7)]


def test_plain_csv_extract_keeps_text(spark, scratch):
    path = os.path.join(scratch, "units.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('CRASH_ID,VEH_MAKE_ID,VEH_TRANSP_DEST\n1,FORD ,"LOT 5, MAIN ST"\n2,NA,\n')
    rows = [tuple(r) for r in load_csv(spark, path).orderBy("CRASH_ID").collect()]
    assert rows == [("1", "FORD ", "LOT 5, MAIN ST"), ("2", "NA", None)]


def test_inferred_types_lose_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "zips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("CRASH_ID,OWNR_ZIP,VEH_MAKE_ID\n1,01234,FORD\n2,75001,\n")
    table = load_csv_inferred(spark, path)
    assert [t for _, t in table.dtypes] == ["int", "int", "string"]
    assert [tuple(r) for r in table.orderBy("CRASH_ID").collect()] == [(1, 1234, "FORD"), (2, 75001, None)]


def test_catalog_load_stores_clean_typed_tables(spark, scratch):
    # Made-up tables: a repeated row, a text with a line break, a code with a leading zero, and no rows at all.
    texts = {
        "units": 'id,big,share,zip,note,none\n1,3000000000,0.5,01234,"a ""b"",\nc",\n'
                 '1,3000000000,0.5,01234,"a ""b"",\nc",""\n-2,7,4,75001, x ,\n',
        "empty": "id,name\n",
    }
    paths = {name: os.path.join(scratch, f"{name}.csv") for name in texts}
    for name, text in texts.items():
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    store = os.path.join(scratch, "typed")
    for _ in range(2):
        columns = {tuple(r) for r in load_csv_catalog(spark, paths, store).collect()}
        assert columns == {
            ("units", "id", "int", 2, 2, 2), ("units", "big", "bigint", 2, 2, 2), ("units", "share", "double", 2, 2, 2),
            ("units", "zip", "string", 2, 2, 2), ("units", "note", "string", 2, 2, 2), ("units", "none", "string", 2, 0, 0),
            ("empty", "id", "string", 0, 0, 0), ("empty", "name", "string", 0, 0, 0)}
        rows = spark.read.parquet(os.path.join(store, "units")).orderBy("id").collect()
        assert [tuple(r) for r in rows] == [(-2, 7, 4.0, "75001", " x ", None),
                                            (1, 3000000000, 0.5, "01234", 'a "b",\nc', None)]
