"""Plain CSV extracts.

The extract's CSV files have a header line, comma separators and double-quote
quoting (a doubled quote inside a quoted field is a literal quote). Text is
kept as delivered: no trimming, and ``NA`` is not read as NULL, because each
analysis decides which sentinels to drop. An empty field is NULL.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.dedup import dedup_table
from crashlens.session import materialize
from crashlens.sources.records import load_csv_records

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Reads a CSV file or folder with a header, one record per line.

    Without a schema every column is text. With one, columns are read by the
    declared types (identifiers as bigint, say) and every file's header must
    name the declared columns in order, so a file with other columns fails
    instead of being read into the wrong ones. ``multiline`` lets quoted texts
    hold line breaks; each file is then read by one task (see ``load_csv_split``).
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def load_csv_split(spark: SparkSession, path: str) -> DataFrame:
    """Reads what ``load_csv`` reads with ``multiline``, all columns as text, but each file by many tasks."""
    return load_csv_records(spark, path, _READ_OPTIONS)


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV with column types inferred from the data (one extra pass).

    Inference reads ZIP codes such as ``01234`` as numbers and drops their
    leading zero, so the analyses never use it; it serves exploration only.
    """
    return spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(path)


# The types that a column of texts can be stored as, narrowest first, and the numbers each one reads.
_TYPES = ["int", "bigint", "double", "string"]
_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_PADDED = r"^-?0[0-9]"

COLUMN_SCHEMA = ("table_name string, column_name string, inferred_type string, clean_rows bigint, "
                 "filled bigint, distinct_values bigint")


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column of texts: narrowest type, rows, filled rows and distinct texts.

    A type fits when it reads every text of the column. Texts with a leading
    zero, such as ZIP codes, are never numbers, so nothing is lost by storing a
    column as its type. All tables are described in one job, which counts equal
    texts of a column before it looks at them.
    """
    text = F.col("text")
    rank = (F.when(text.isNull(), 0)
            .when(text.rlike(_PADDED) | ~text.rlike(_DECIMAL), 4)
            .when(text.rlike(_WHOLE) & text.try_cast("int").isNotNull(), 1)
            .when(text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(), 2)
            .otherwise(3))
    texts = reduce(DataFrame.unionByName, [
        df.unpivot([], df.columns, "column_name", "text").withColumn("table_name", F.lit(name))
        for name, df in tables.items()])
    described = (
        texts.groupBy("table_name", "column_name", "text").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table_name", "column_name").agg(
            F.max(rank).alias("rank"), F.sum("n").alias("clean_rows"),
            F.sum(F.when(text.isNotNull(), F.col("n"))).alias("filled"), F.count("text").alias("distinct_values")))
    # Columns of empty tables have no texts but get their row.
    spark = texts.sparkSession
    listed = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns],
                                   "table_name string, column_name string")
    kind = F.coalesce(F.element_at(F.array(*map(F.lit, _TYPES)), F.nullif("rank", F.lit(0))), F.lit("string"))
    return listed.join(described, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", kind.alias("inferred_type"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clean_rows", "filled", "distinct_values")])


def load_csv_catalog(spark: SparkSession, paths: Mapping[str, str], store: str) -> DataFrame:
    """Loads CSV tables by name, removes repeated rows and stores each one typed, as Parquet in ``<store>/<name>``.

    ``paths`` maps each table's name to its file or folder. Empty fields are
    missing, quoted or not; all other text is kept as it is. Each column gets
    the narrowest type that reads all of its texts. Returns what
    ``describe_columns`` finds. Running again replaces the stored tables.
    """
    clean = {}
    for name, path in paths.items():
        texts = load_csv_split(spark, path)
        present = [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in texts.columns]
        delivered = materialize(texts.select(*present), f"csv_{name}")
        clean[name] = materialize(dedup_table(delivered), f"csv_{name}")
    columns = describe_columns(clean).collect()
    types = {(c["table_name"], c["column_name"]): c["inferred_type"] for c in columns}
    for name, df in clean.items():
        typed = [F.col(f"`{c}`").cast(types[name, c]).alias(c) for c in df.columns]
        df.select(*typed).write.mode("overwrite").parquet(os.path.join(store, name))
    return spark.createDataFrame(columns, COLUMN_SCHEMA)
