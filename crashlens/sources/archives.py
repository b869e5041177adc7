"""Zipped CSV extracts as delivered: one row per archive file, members read on the executors.

Spark has no ZIP data source, so the only Python in this path is the decoder
that ``mapInArrow`` runs inside each task: it opens the archives of its
partition, splits each CSV member into physical lines (LF or CRLF) and splits
each line into fields under CSV quoting rules. It emits one row per line, in
bounded Arrow batches, with the line's field count, the header's field count,
and the values arranged by header name into the layout the caller asked for.
Every later step (validation, quarantine, typing, dedup, merge) is a Spark
operation on those rows. An audit needs no texts, so its lines are counted in
the decoder and only one row per member leaves it.

An archive is not splittable and its bytes are one value, so parallelism comes
from having many archives: they are dealt over the session's shuffle partitions
before they are opened, however few row groups they were stored in. Each one is
streamed member by member, line by line, and nothing is written to local disk.

What cannot be read never ends a job. A damaged archive, or the rest of a
member whose data breaks off, becomes one line row whose ``problem`` says why;
the lines read before the break are kept.
"""

from __future__ import annotations

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in executor Python workers; shipping this module by value
# means executors need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = (
    "archive_name string, received_at timestamp, member_name string, line_number bigint, "
    "is_header boolean, header_fields int, field_count int, line string, values array<string>, "
    "problem string"
)

_ARROW_SCHEMA = pa.schema([
    ("archive_name", pa.string()),
    ("received_at", pa.timestamp("us", tz="UTC")),
    ("member_name", pa.string()),
    ("line_number", pa.int64()),
    ("is_header", pa.bool_()),
    ("header_fields", pa.int32()),
    ("field_count", pa.int32()),
    ("line", pa.string()),
    ("values", pa.list_(pa.string())),
    ("problem", pa.string()),
])

COUNT_SCHEMA = ("archive_name string, member_name string, header_fields int, data_lines bigint, "
                "good_rows bigint, bad_lines bigint")

_ARROW_COUNTS = pa.schema([
    ("archive_name", pa.string()),
    ("member_name", pa.string()),
    ("header_fields", pa.int32()),
    ("data_lines", pa.int64()),
    ("good_rows", pa.int64()),
    ("bad_lines", pa.int64()),
])

BATCH_LINES = 8192
BATCH_CHARACTERS = 32 * 1024 * 1024

WRONG_FIELD_COUNT = "wrong field count"

#: What the standard library raises on damaged, encrypted or unsupported archives.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError,
              NotImplementedError, RuntimeError, ValueError)


class Line(NamedTuple):
    """One physical line of a member; ``fields`` is None where nothing could be read."""

    member: str | None
    number: int | None
    header: list[str] | None
    fields: list[str] | None
    text: str | None
    problem: str | None = None

    @property
    def is_header(self) -> bool:
        return self.fields is not None and self.fields is self.header


def _split(line: str) -> list[str]:
    """The fields of one line; a carriage return inside it is text like any other."""
    if "\r" not in line:
        return next(csv.reader((line,), strict=False), [])
    # The reader takes a carriage return for a line end, so a character that
    # the line does not hold stands in for it meanwhile.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in line)
    return [field.replace(stand_in, "\r") for field in _split(line.replace("\r", stand_in))]


def _member_lines(member: str, data: io.BufferedIOBase) -> Iterator[Line]:
    """The header and the non-empty data lines of a member, numbered from 1 as stored."""
    header: list[str] | None = None
    number = 0
    try:
        for number, raw in enumerate(data, start=1):
            text = raw.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
            if header is None:
                text = text.removeprefix("\ufeff")
                header = _split(text)
                yield Line(member, number, header, header, text)
            elif text:
                fields = _split(text)
                problem = None if len(fields) == len(header) else WRONG_FIELD_COUNT
                yield Line(member, number, header, fields, text, problem)
    except UNREADABLE as error:
        yield Line(member, number + 1, header, None, None, f"unreadable from here on: {error}")
    else:
        if header is None:
            header = []
            yield Line(member, 1, header, header, "")


def _lines(payload: bytes, members: frozenset | None) -> Iterator[Line]:
    """The lines of every wanted CSV member of one archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    except UNREADABLE as error:
        yield Line(None, None, None, None, None, f"unreadable archive: {error}")
        return
    with archive:
        for info in archive.infolist():
            member = info.filename
            if info.is_dir() or not member.lower().endswith(".csv"):
                continue
            if members is not None and member not in members:
                continue
            try:
                data = archive.open(info)
            except UNREADABLE as error:
                yield Line(member, 1, None, None, None, f"unreadable member: {error}")
                continue
            with data:
                yield from _member_lines(member, data)


def _archives_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    # The reader's own limit of 131,072 characters a field would end the job.
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i].as_py() for c in ("archive_name", "received_at", "archive_bytes"))


def _decode(batches: Iterator[pa.RecordBatch], members: frozenset | None,
            layouts: Mapping[str, list[str]]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    characters = 0

    def flush() -> pa.RecordBatch:
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW_SCHEMA)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)

    for name, received, payload in _archives_of(batches):
        position: list[int | None] = []
        for line in _lines(payload, members):
            layout = layouts.get(line.member)
            values = None
            if line.is_header:
                index = {h: k for k, h in enumerate(line.header)}
                position = [index.get(c) for c in layout or []]
            elif layout is not None and line.problem is None:
                values = [None if p is None or line.fields[p] == "" else line.fields[p] for p in position]
            rows.append((name, received, line.member, line.number, line.is_header,
                         None if line.header is None else len(line.header),
                         None if line.fields is None else len(line.fields),
                         line.text, values, line.problem))
            characters += len(line.text or "")
            if len(rows) >= BATCH_LINES or characters >= BATCH_CHARACTERS:
                yield flush()
                characters = 0
    if rows:
        yield flush()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, _, payload in _archives_of(batches):
        counts: dict[str | None, list] = {}
        for line in _lines(payload, None):
            count = counts.setdefault(line.member, [None, 0, 0])
            if line.is_header:
                count[0] = len(line.header)
            elif line.fields is not None:
                count[1] += 1
                count[2] += line.problem is None
        yield pa.RecordBatch.from_pylist([
            {"archive_name": name, "member_name": member, "header_fields": header, "data_lines": data,
             "good_rows": good, "bad_lines": data - good}
            for member, (header, data, good) in counts.items()], schema=_ARROW_COUNTS)


def _decoded(archives: DataFrame, decoder: Callable, schema: str) -> DataFrame:
    """Deals the archives over the session's shuffle partitions and decodes them there.

    Only the compressed bytes move. The number is given, so adaptive execution
    does not put the archives back together by their small compressed size.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (archives.select("archive_name", "received_at", "archive_bytes")
            .repartition(tasks, "archive_name").mapInArrow(decoder, schema))


def archive_lines(archives: DataFrame, members: list[str] | None = None,
                  layouts: Mapping[str, list[str]] | None = None) -> DataFrame:
    """One row per line of every CSV member of every archive.

    ``archives`` has ``archive_name``, ``received_at`` and ``archive_bytes``.
    ``members`` limits which members are read (all CSV members by default).
    ``layouts`` maps a member name to the column names its ``values`` should
    follow; values are matched to the header by name, empty fields become
    NULL, and a column missing from the header is NULL. Lines whose field
    count differs from the header's get NULL ``values`` and a ``problem``.
    Empty lines are skipped; line numbers count physical lines from 1 (the
    header). An empty member gives one header row without fields. An archive
    that cannot be opened gives one row with a NULL member and a ``problem``.
    """
    wanted = frozenset(members) if members is not None else None
    plan = dict(layouts or {})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(batches, wanted, plan)

    return _decoded(archives, decode, LINE_SCHEMA)


def member_rows(lines: DataFrame, member: str, columns: list[str],
                id_columns: tuple[str, ...] = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")) -> DataFrame:
    """Well-formed data lines of ``member`` as rows: ``archive_name`` then ``columns``.

    Identifier columns are read as whole numbers (bigint); all others stay text.
    ``lines`` must come from ``archive_lines`` with ``columns`` as the member's layout.
    """
    good = lines.where((F.col("member_name") == member) & ~F.col("is_header") & F.col("problem").isNull())
    projected = []
    for i, c in enumerate(columns):
        value = F.col("values")[i]
        projected.append((value.try_cast("bigint") if c in id_columns else value).alias(c))
    return good.select("archive_name", *projected)


def quarantined_lines(lines: DataFrame, member: str | None = None) -> DataFrame:
    """Everything that gave no row, with archive, line number and reason.

    That is data lines whose field count differs from the header's, broken
    members, and archives that could not be opened (whatever ``member`` is asked for).
    """
    bad = lines.where(F.col("problem").isNotNull())
    if member is not None:
        bad = bad.where((F.col("member_name") == member) | F.col("member_name").isNull())
    return bad.select("archive_name", "member_name", "line_number", "field_count",
                      "header_fields", "line", "problem")


def member_audit(archives: DataFrame) -> DataFrame:
    """Per CSV member of every archive: header fields, data lines, well-formed rows and malformed lines.

    An empty member has 0 header fields. An archive that cannot be opened has
    one row whose member and header fields are NULL.
    """
    return _decoded(archives, _count, COUNT_SCHEMA)


_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


_TYPE_NAMES = ["string", "int", "bigint", "double", "string"]


def infer_column_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, the narrowest of int, bigint, double and string that holds every non-empty value.

    Each value gets the rank of the narrowest type that holds it (0 empty,
    1 int, 2 bigint, 3 double, 4 string); a column's type is its largest rank,
    since every int is also a bigint and every bigint a decimal number. The
    values are unpivoted to (column, value) so one small expression ranks
    them all, and the maximum per column is combined on the map side.
    Numbers must not carry surrounding spaces.
    """
    values = rows.select(*columns).unpivot([], columns, "column_name", "value")
    v = F.col("value")
    whole = v.rlike(_INT)
    rank = (F.when(v.isNull() | (v == ""), 0)
            .when(whole & v.try_cast("int").isNotNull(), 1)
            .when(whole & v.try_cast("bigint").isNotNull(), 2)
            .when(v.rlike(_DECIMAL) & v.try_cast("double").isNotNull(), 3)
            .otherwise(4))
    widest = values.groupBy("column_name").agg(F.max(rank).alias("_rank"))
    # Every column gets a row, also when no line held a value for it; the
    # column list is as long as the header, so it is broadcast.
    listed = rows.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    names = F.array(*[F.lit(n) for n in _TYPE_NAMES])
    return (F.broadcast(listed).join(widest, "column_name", "left")
            .orderBy("_pos")
            .select("column_name",
                    F.element_at(names, F.coalesce(F.col("_rank"), F.lit(0)) + 1).alias("inferred_type")))
