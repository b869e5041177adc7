"""Jobs over delivered extract archives: scanning, auditing, schema inference, history and merging.

Merging keeps a units table that holds every distinct unit row ever delivered
exactly once. The table lives in one folder:

    <target>/rows/batch=<b>/        rows first added by batch b (Parquet)
    <target>/quarantine/batch=<b>/  malformed lines met by batch b
    <target>/applied/batch=<b>/     the sources batch b applied (the commit record)

A batch writes its rows and quarantine first and its ``applied`` record, a
single file, last; readers only see batches that have a record. Every batch has
a name of its own, so no run ever touches what another one wrote, whether that
one finished or not. A batch applied again finds its archives recorded and adds
nothing.

Every stored row carries the SHA-256 digest of its 37 columns. A new batch
looks up its rows by digest, so of the stored table only that column is read
and shuffled, however many rows are delivered again.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from crashlens.operators import dedup_table
from crashlens.operators.ranking import number_rows
from crashlens.schemas import (
    ARCHIVE_PERSON_COLUMNS,
    PERSONS_MEMBER,
    UNIT_COLUMNS,
    UNIT_SCHEMA,
    UNITS_MEMBER,
)
from crashlens.sources.archives import (
    archive_lines,
    infer_column_types,
    member_audit,
    member_rows,
    quarantined_lines,
)

BASE_SOURCE = "table:crash_units"


def units_lines(archives: DataFrame) -> DataFrame:
    """Line rows of the units member of every archive, laid out as the 37 unit columns."""
    return archive_lines(archives, members=[UNITS_MEMBER], layouts={UNITS_MEMBER: UNIT_COLUMNS})


def persons_lines(archives: DataFrame) -> DataFrame:
    """Line rows of the person member of every archive, laid out as its seven columns."""
    return archive_lines(archives, members=[PERSONS_MEMBER],
                         layouts={PERSONS_MEMBER: ARCHIVE_PERSON_COLUMNS})


def store_lines(lines: DataFrame, store: str) -> DataFrame:
    """Writes decoded lines to the new folder ``store`` and reads them back.

    The archives are opened once, for rows and quarantine alike. What gave no
    row lies apart, in ``<store>/quarantined=true``.
    """
    lines.withColumn("quarantined", F.col("problem").isNotNull()).write.partitionBy("quarantined").parquet(store)
    schema = T.StructType(lines.schema.fields + [T.StructField("quarantined", T.BooleanType())])
    return lines.sparkSession.read.schema(schema).parquet(store)


def archive_units_scan(archives: DataFrame, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): every well-formed units line as a typed unit row, and the rest.

    With ``store``, a new folder, both are kept there (see ``store_lines``).
    """
    lines = units_lines(archives)
    if store is not None:
        lines = store_lines(lines, store)
    return member_rows(lines, UNITS_MEMBER, UNIT_COLUMNS), quarantined_lines(lines, UNITS_MEMBER)


def archive_persons_scan(archives: DataFrame, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) for the person member of every archive, as ``archive_units_scan`` gives them."""
    lines = persons_lines(archives)
    if store is not None:
        lines = store_lines(lines, store)
    return (member_rows(lines, PERSONS_MEMBER, ARCHIVE_PERSON_COLUMNS),
            quarantined_lines(lines, PERSONS_MEMBER))


def archive_member_audit(archives: DataFrame) -> DataFrame:
    """Per archive and CSV member: header fields, data lines, good rows and bad lines."""
    return member_audit(archives)


def archive_delivery_history(archives: DataFrame) -> DataFrame:
    """Per archive, in order of arrival: distinct unit rows, how many were new and how many had come before.

    A row is new in the first archive that holds it. Only its digest moves; a
    row's window holds each archive once at most.
    """
    rows = member_rows(units_lines(archives), UNITS_MEMBER, UNIT_COLUMNS)
    arrivals = archives.select("archive_name", "received_at")
    held = (_with_digest(rows, "archive_name").select("archive_name", DIGEST).distinct()
            .join(arrivals, "archive_name"))
    arrival = F.struct("received_at", "archive_name")
    first = F.min(arrival).over(Window.partitionBy(DIGEST))
    counts = (held.select("archive_name", (first == arrival).alias("is_new"))
              .groupBy("archive_name").agg(F.count(F.lit(1)).alias("unit_rows"),
                                           F.count_if("is_new").alias("new_rows")))
    ordered = number_rows(arrivals, [F.asc("received_at"), F.asc("archive_name")], name="position")
    unit_rows, new_rows = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("unit_rows", "new_rows"))
    return ordered.join(counts, "archive_name", "left").select(
        "archive_name", "position", unit_rows.alias("unit_rows"), new_rows.alias("new_rows"),
        (unit_rows - new_rows).alias("repeated_rows"))


def archive_schema_inference(archives: DataFrame) -> DataFrame:
    """Inferred type of each units column over the well-formed lines of all archives."""
    texts = member_rows(units_lines(archives), UNITS_MEMBER, UNIT_COLUMNS, id_columns=())
    return infer_column_types(texts, UNIT_COLUMNS)


# --- Incremental merge -----------------------------------------------------------------------

def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


DIGEST = "row_digest"

# Layout of the stored rows: the 37 unit columns, their digest and the batch folder.
STORED_SCHEMA = T.StructType(
    UNIT_SCHEMA.fields + [T.StructField(DIGEST, T.BinaryType()), T.StructField("batch", T.StringType())])
APPLIED_SCHEMA = "source string, received_at timestamp, batch string"


def _with_digest(rows: DataFrame, *others: str) -> DataFrame:
    """The unit columns (and ``others``) with a digest that two rows share only if all 37 columns agree.

    The JSON text that is hashed names each column and leaves out NULLs, so
    no two different rows have the same text.
    """
    text = F.to_json(F.struct(*UNIT_COLUMNS))
    return rows.select(*others, *UNIT_COLUMNS, F.unhex(F.sha2(text, 256)).alias(DIGEST))


def _committed(spark: SparkSession, target: str, part: str,
               schema: T.StructType | None = None) -> DataFrame | None:
    """One part of a merged table (rows or quarantine), committed batches only."""
    applied = _read_or_none(spark, os.path.join(target, "applied"), APPLIED_SCHEMA)
    stored = _read_or_none(spark, os.path.join(target, part), schema)
    if applied is None or stored is None:
        return None
    return stored.join(applied.select("batch").distinct(), "batch", "left_semi")


def merged_units(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a merged units table (37 columns)."""
    rows = _committed(spark, target, "rows", STORED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], UNIT_SCHEMA)
    return rows.select(*UNIT_COLUMNS)


def _not_yet_stored(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` (with digests) equal to no row of ``stored``."""
    return fresh.join(stored.select(DIGEST), DIGEST, "left_anti")


def merge_archives(spark: SparkSession, target: str, archives: DataFrame,
                   base: DataFrame | None = None) -> str:
    """Adds the distinct unit rows of ``base`` and of the not-yet-applied ``archives`` to ``target``.

    Archives already recorded as applied are skipped, rows already present
    are skipped, and the batch is committed by writing its ``applied`` record
    last. Returns the name of the batch written. One merge at a time may write
    to a table.
    """
    batch = f"b-{uuid.uuid4().hex}"
    applied = _read_or_none(spark, os.path.join(target, "applied"), APPLIED_SCHEMA)
    pending = archives.select("archive_name", "received_at", "archive_bytes")
    if applied is not None:
        pending = pending.join(applied.select(F.col("source").alias("archive_name")),
                               "archive_name", "left_anti")

    # Decoded once, used for the rows and for the quarantine; recomputed from
    # the archives if an executor holding part of it is lost.
    lines = units_lines(pending).persist(StorageLevel.MEMORY_AND_DISK)
    candidates = member_rows(lines, UNITS_MEMBER, UNIT_COLUMNS).select(*UNIT_COLUMNS)
    if base is not None:
        candidates = candidates.unionByName(base.select(*UNIT_COLUMNS))
    fresh = _with_digest(dedup_table(candidates))
    stored = _committed(spark, target, "rows", STORED_SCHEMA)
    if stored is not None:
        fresh = _not_yet_stored(fresh, stored)

    fresh.write.parquet(os.path.join(target, "rows", f"batch={batch}"))
    quarantined_lines(lines, UNITS_MEMBER).write.parquet(os.path.join(target, "quarantine", f"batch={batch}"))

    record = pending.select(F.col("archive_name").alias("source"), "received_at")
    if base is not None:
        base_record = spark.createDataFrame([(BASE_SOURCE,)], "source string").select(
            "source", F.lit(None).cast("timestamp").alias("received_at"))
        record = base_record.unionByName(record)
    # One file, so that the record appears as a whole or not at all.
    record.repartition(1).write.parquet(os.path.join(target, "applied", f"batch={batch}"))
    lines.unpersist()
    return batch


def quarantine_of(spark: SparkSession, target: str) -> DataFrame | None:
    """Malformed lines met by committed batches of a merged table."""
    return _committed(spark, target, "quarantine")
