"""The crash tables of one extract, by logical name.

A catalog maps the six logical names (units, persons, charges, damages,
endorsements, restrictions) to stored tables. ``raw`` gives a table as
delivered; ``clean`` gives it with exact repeated rows removed (all columns
compared, NULLs equal), which is what every analysis reads.

Removing repeats needs every column, so no filter or column pruning can reach
below it. The clean table of a delivered table is therefore computed once and
kept as Parquet in the session's shared checkpoint folder, under a name made
from the source's location and a signature of its files (count, total size,
latest modification time, names). Every later analysis of the same delivery
reads that clean layer, with its filters pushed into the scan and only the
columns it needs read; a changed delivery gets a new signature and a new
clean layer.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.operators.dedup import dedup_rows, dedup_table
from crashlens.schemas import TABLE_COLUMNS, TABLE_FILES, text_schema
from crashlens.session import work_dir
from crashlens.sources.csv import load_csv


class CrashTables:
    """Lazy access to the crash tables of one folder or of a configured catalog.

    ``paths`` maps logical names to locations; by default each table is the
    Parquet file ``<folder>/<crash_xxx>.parquet``. ``fmt`` is the stored
    format: parquet, orc, json or csv (csv read with a header, text columns).
    ``names`` limits the catalog to the tables a job reads, so only their
    files are looked at.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 paths: Mapping[str, str] | None = None, fmt: str = "parquet",
                 stage_clean: bool = True, names: list[str] | tuple[str, ...] | None = None):
        if folder is None and paths is None:
            raise ValueError("give a folder or a mapping of table paths")
        self.spark = spark
        self.fmt = fmt
        self.stage_clean = stage_clean
        suffix = {"parquet": ".parquet", "orc": ".orc", "json": ".json", "csv": ".csv"}[fmt]
        self.paths = dict(paths) if paths is not None else {
            name: os.path.join(folder, file + suffix) for name, file in TABLE_FILES.items()
        }
        if names is not None:
            self.paths = {name: self.paths[name] for name in names}
        self._signatures: dict[str, str] | None = None
        self._layers: dict[str, str] = {}
        self._clean: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths[name]

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, repeats included."""
        if self.fmt == "csv":
            columns = TABLE_COLUMNS.get(name)
            schema = text_schema(columns) if columns is not None else None
            return load_csv(self.spark, self.paths[name], schema)
        return self.spark.read.format(self.fmt).load(self.paths[name])

    def clean(self, name: str) -> DataFrame:
        """The table with exact repeated rows removed (NULLs compare equal).

        Staged once per delivery as Parquet (see the module notes) unless the
        catalog was made with ``stage_clean=False``.
        """
        if not self.stage_clean:
            return dedup_rows(self.raw(name))
        if name not in self._clean:
            if self._signatures is None:
                self._signatures, self._layers = signatures_and_layers(self.spark, self.paths)
            prefix = self._prefixes()[name]
            if prefix in self._layers:
                self._clean[name] = self.spark.read.parquet(self._layers[prefix])
            else:
                self._clean[name] = staged_clean(self.spark, self.raw(name), self.paths[name],
                                                 self._signatures.get(name))
        return self._clean[name]

    def _prefixes(self) -> dict[str, str]:
        return {name: layer_prefix(self.spark, path, self._signatures[name])
                for name, path in self.paths.items() if name in self._signatures}

    @property
    def names(self) -> list[str]:
        return list(self.paths)


def register_views(tables: CrashTables, clean: bool = True, prefix: str = "") -> list[str]:
    """Registers each table as a temporary view named after its logical name."""
    registered = []
    for name in tables.names:
        df = tables.clean(name) if clean else tables.raw(name)
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        registered.append(view)
    return registered


def _file_summary(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame | None:
    """One row per stored table that exists: ``name`` and a text summing up its files.

    The text holds their count, total size, latest change and names, taken
    from file metadata only. Every table is listed by a read of its own, so
    any path that Spark accepts will do: a URI, a glob, a folder or a relative path.
    """
    tables = []
    for name, path in paths.items():
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        except AnalysisException:
            continue
        tables.append(files.select(F.lit(name).alias("name"), "path", "length", "modificationTime"))
    if not tables:
        return None
    summary = F.to_json(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"), F.max("modificationTime").alias("latest"),
        F.bit_xor(F.xxhash64("path")).alias("names")))
    return reduce(DataFrame.unionByName, tables).groupBy("name").agg(summary.alias("value"))


def _digest(path: str, summary: str) -> str:
    return hashlib.sha1(f"{path}|{summary}".encode("utf-8")).hexdigest()[:20]


def source_signatures(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """Per stored table that exists, a digest of its files: count, total size, latest change and names."""
    summary = _file_summary(spark, paths)
    return {} if summary is None else {r["name"]: _digest(paths[r["name"]], r["value"]) for r in summary.collect()}


def layer_folder(spark: SparkSession, source: str) -> str:
    """The folder holding every clean layer of one source location."""
    name = re.sub(r"\W", "_", os.path.basename(source.rstrip("/")))
    place = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), "clean_layer", f"{name}-{place}")


def layer_prefix(spark: SparkSession, source: str, signature: str) -> str:
    """Folder-name prefix of the clean layers of ``source`` at one signature."""
    return os.path.join(layer_folder(spark, source), signature)


def signatures_and_layers(spark: SparkSession,
                          paths: Mapping[str, str]) -> tuple[dict[str, str], dict[str, str]]:
    """``source_signatures`` and the published clean layers of the sources, in one Spark job.

    Each source's layers live in a folder named from its location, so their
    markers are known before the signatures are; the file summary and the
    markers are read as one union and matched here.
    """
    summary = _file_summary(spark, paths)
    if summary is None:
        return {}, {}
    folders = [layer_folder(spark, p) for p in paths.values()]
    base = os.path.dirname(folders[0])
    names = ",".join(sorted({os.path.basename(f) for f in folders}))
    try:
        markers = spark.read.text(f"{base}/{{{names}}}/*.published")
        rows = summary.unionByName(markers.select(F.lit(None).cast("string").alias("name"), "value")).collect()
    except AnalysisException:
        rows = summary.collect()
    signatures = {r["name"]: _digest(paths[r["name"]], r["value"]) for r in rows if r["name"] is not None}
    layers: dict[str, str] = {}
    for folder in sorted(r["value"] for r in rows if r["name"] is None):
        layers.setdefault(folder.rsplit("-", 1)[0], folder)
    return signatures, layers


def published_layers(spark: SparkSession, prefixes: Mapping[str, str]) -> dict[str, str]:
    """For each prefix with a completed clean layer, the folder of its first one (one Spark job)."""
    if not prefixes:
        return {}
    # Braces may only group names within one path component, so the folder
    # and signature parts are grouped separately; the few combinations that
    # name no real layer simply match nothing.
    base = os.path.dirname(os.path.dirname(next(iter(prefixes.values()))))
    folders = ",".join(sorted({os.path.basename(os.path.dirname(p)) for p in prefixes.values()}))
    signatures = ",".join(sorted({os.path.basename(p) for p in prefixes.values()}))
    try:
        markers = spark.read.text(f"{base}/{{{folders}}}/{{{signatures}}}-*.published").collect()
    except AnalysisException:
        return {}
    found: dict[str, str] = {}
    for folder in sorted(r["value"] for r in markers):
        prefix = folder.rsplit("-", 1)[0]
        found.setdefault(prefix, folder)
    return found


def _published(spark: SparkSession, prefix: str) -> DataFrame | None:
    """The first completed clean layer whose folder starts with ``prefix``, if any."""
    try:
        markers = spark.read.text(f"{prefix}-*.published").orderBy("value").limit(1).collect()
    except AnalysisException:
        return None
    if not markers:
        return None
    return spark.read.parquet(markers[0]["value"])


def staged_clean(spark: SparkSession, raw: DataFrame, source: str,
                 signature: str | None = None) -> DataFrame:
    """The clean table of ``raw`` (stored at ``source``), computed once per delivery and reused.

    Each writer writes a complete folder of its own and then a small
    ``.published`` marker naming it; Spark makes a write visible only when it
    commits, so readers, which take the first marker, never see a
    half-written layer, and concurrent writers never mix files.
    """
    prefix = layer_prefix(spark, source, signature or source_signatures(spark, {source: source})[source])
    existing = _published(spark, prefix)
    if existing is not None:
        return existing
    folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
    dedup_table(raw).write.mode("overwrite").parquet(folder)
    spark.createDataFrame([(folder,)], "value string").write.mode("overwrite").text(f"{folder}.published")
    return _published(spark, prefix) or spark.read.parquet(folder)
