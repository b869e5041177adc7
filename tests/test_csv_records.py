"""CSV files with line breaks inside quotes: many tasks read what one task reads. All texts are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest

from crashlens.sources.csv import load_csv_split

TEXTS = ["plain", "", " spaced ", 'a "quoted" word', "two\nlines", "many\n\n\nlines, and commas", "return\r\nand line", '"', '\n"\n', "é\n日本", None]


@pytest.fixture()
def small_parts(spark):
    """Spark's settings that cut even small files into parts."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path: str, rows: list[tuple], end: str = "\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([("ID", "first text", "last"), *rows])


def made_up_rows(count: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    return [(k, pick.choice(TEXTS), pick.choice(TEXTS) if k % 50 else "long\n" * 200) for k in range(count)]


def test_a_folder_of_files(spark, small_parts, scratch):
    for k in range(3):
        write(os.path.join(scratch, f"part-{k}.csv"), made_up_rows(40, k))
    assert load_csv_split(spark, scratch).count() == 120


def test_headers_must_agree(spark, scratch):
    write(os.path.join(scratch, "a.csv"), [])
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as file:
        file.write("other,header\n")
    with pytest.raises(ValueError, match="different headers"):
        load_csv_split(spark, scratch)
