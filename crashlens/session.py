"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming state or stage intermediate tables write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be shared storage on a cluster. Only a local session without the setting
gets a fresh private folder, so tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders written by ``materialize`` for the function of ``stored_result`` that runs now.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str = "local[*]", app_name: str = "crashlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the analyses assume (ANSI on, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Archives reach the ZIP decoder as Arrow batches; bound them by bytes,
        # not only by rows, since one row can hold a large archive.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        # Streaming dedup keeps every distinct row seen; RocksDB keeps that
        # state off the JVM heap and checkpoints it incrementally.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set on a local session, a fresh folder is made and
    registered; on a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster")
    folder = tempfile.mkdtemp(prefix="crashlens-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    base = work_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}") if "://" not in base \
        else f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the work folder and reads it back.

    Cuts the lineage in one job (the rows are computed once and written), and
    the files live in the shared checkpoint folder, so a lost executor costs a
    re-read rather than a recompute. Inside a function of ``stored_result``
    the folder is temporary.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    if (written := _written.get()) is not None:
        written.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _delete(spark: SparkSession, folders: Iterable[str]) -> None:
    """Deletes folders in whatever store they lie."""
    context = spark.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored_result(purpose: str) -> Callable:
    """Decorates a function that returns a DataFrame: stores its rows and deletes what it materialized on the way.

    Intermediate tables can be many times larger than the result, which alone
    stays. When such functions call each other, the inner one's result lasts
    until the outer one's is stored.
    """
    def decorate(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(build)
        def run(*args, **kwargs) -> DataFrame:
            own: list[str] = []
            outer, token, result = _written.get(), _written.set(own), None
            try:
                result = materialize(build(*args, **kwargs), purpose)
            finally:
                _written.reset(token)
                kept = own.pop() if result is not None else None
                _delete(SparkSession.active(), own)
            if outer is not None:
                outer.append(kept)
            return result
        return run
    return decorate
