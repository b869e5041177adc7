"""Structured Streaming jobs over delivered tables and archives.

Each job reads its input as a file stream, keeps its state in a checkpoint
folder, and writes to a sink that is safe to replay:

* ``units_dedup_stream`` keeps every distinct unit row once. The dedup state
  holds the rows seen so far; the Parquet file sink records committed files
  in its own log, so a restarted query neither loses nor repeats rows.
* ``make_casualties_stream`` and ``female_licence_states_stream`` keep running
  totals. The input is first reduced to the rows the total needs, repeated
  rows are dropped against state, and every micro-batch replaces the result
  folder with the complete current totals, so a replayed batch rewrites the
  same answer.
* ``archive_ingest_stream`` applies each micro-batch of archives with the merge
  of ``crashlens.plans.deliveries``, which records the archives it applied, so a
  replayed micro-batch adds nothing and a new checkpoint may go on with a table
  that others have filled.
* ``overdue_archives_stream`` waits for the next archive of every numbered series
  and raises one alert for each that doesn't come in time.

Every job takes explicit source, result and checkpoint locations. With the
same checkpoint, running again continues where the last run stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import counter_or_zero, not_in_values
from crashlens.plans import deliveries
from crashlens.schemas import PERSON_SCHEMA, UNIT_SCHEMA

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("archive_bytes", T.BinaryType()),
])


#: Files taken up by one micro-batch, so that a stop loses the work of one batch at most.
FILES_PER_BATCH = 1000


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(_as_glob(source)))


def _as_glob(source: str) -> str:
    """A path the file stream source accepts whether it names a file or a folder.

    The source treats a plain path as its own base folder, which fails for a
    single file; a one-element glob ``{name}`` matches the same file or folder.
    """
    if any(ch in source for ch in "*?[]{}"):
        return source
    parent, name = os.path.split(source.rstrip("/"))
    return f"{parent}/{{{name}}}"


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def units_dedup_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streams unit rows from ``source`` and appends each distinct row once to ``result``.

    Runs until the source is drained, then returns the result table.
    """
    stream = _file_stream(spark, source, UNIT_SCHEMA, files_per_batch)
    query = (stream.dropDuplicates().writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(result))
    _run(query)
    return spark.read.schema(UNIT_SCHEMA).parquet(result)


def _complete_totals(spark: SparkSession, totals: DataFrame, result: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (totals.writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def make_casualties_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running injuries-plus-deaths totals per make over distinct unit rows.

    A missing or unreadable counter counts 0; NULL and 'NA' makes are left out.
    """
    stream = _file_stream(spark, source, UNIT_SCHEMA, files_per_batch)
    totals = (stream.where(not_in_values("VEH_MAKE_ID", ["NA"])).dropDuplicates()
              .groupBy("VEH_MAKE_ID")
              .agg(F.sum(counter_or_zero("TOT_INJRY_CNT") + counter_or_zero("DEATH_CNT"))
                   .cast("bigint").alias("TOT_CASUALTIES")))
    _complete_totals(spark, totals, result, checkpoint)
    return spark.read.parquet(result)


def female_licence_states_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                                 files_per_batch: int = FILES_PER_BATCH,
                                 gender: str = "FEMALE") -> DataFrame:
    """Running count of distinct person rows of ``gender`` per licence state (NULL a state)."""
    stream = _file_stream(spark, source, PERSON_SCHEMA, files_per_batch)
    totals = (stream.where(F.col("PRSN_GNDR_ID") == gender).dropDuplicates()
              .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    _complete_totals(spark, totals, result, checkpoint)
    return spark.read.parquet(result)


def archive_ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Applies archives as they arrive to the merged units table at ``target``.

    Returns the committed distinct unit rows; malformed lines are kept in the
    target's quarantine with archive name and line number.
    """
    stream = _file_stream(spark, source, ARCHIVE_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        deliveries.merge_archives(spark, target, batch)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    return deliveries.merged_units(spark, target)


def overdue_archives_stream(spark: SparkSession, source: str, result: str, checkpoint: str, patience: str = "30 days",
                            delay: str = "1 day", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Appends an alert to ``result`` for every archive that is overdue, and never a second one for the same archive.

    Archives are numbered at the end of their names. Once one has arrived, the next of its series is due within
    ``patience``; it is overdue when arrivals of any series have passed that time by ``delay`` without it. An archive
    that came before its predecessor is not overdue, and one sent again counts from its first arrival. Names without
    a number and missing arrival times are left out.

    Columns: ``series``, ``number`` (the overdue one), ``previous_archive`` and ``due_at``.
    """
    def arrivals() -> DataFrame:
        # The archives themselves are never read, only their names and times.
        name = r"^(.*?)([0-9]{1,18})(?:[.][^.]*)?$"
        return (_file_stream(spark, source, ARCHIVE_SCHEMA, files_per_batch)
                .where(F.col("archive_name").rlike(name) & F.col("received_at").isNotNull())
                .select("archive_name", "received_at", F.regexp_extract("archive_name", name, 1).alias("series"),
                        F.regexp_extract("archive_name", name, 2).cast("bigint").alias("number"))
                .withWatermark("received_at", delay).dropDuplicates(["series", "number"]))

    due = arrivals().select("series", (F.col("number") + 1).alias("number"), F.col("archive_name").alias("previous_archive"),
                            F.col("received_at").alias("waiting_since")).alias("due")
    came = arrivals().select("series", "number", "received_at").alias("came")
    in_time = F.expr(f"due.series = came.series AND due.number = came.number AND came.received_at <= due.waiting_since + INTERVAL {patience}")
    alerts = due.join(came, in_time, "left").where("came.received_at IS NULL").select(
        "due.series", "due.number", "due.previous_archive", F.expr(f"due.waiting_since + INTERVAL {patience}").alias("due_at"))
    _run(alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(result))
    return spark.read.schema(alerts.schema).parquet(result)
