"""Exact repeated rows: removal, reports and audits.

Removal compares every column with NULLs equal and text exact, so ``'FORD'``
and ``'FORD '`` stay two rows. Spark plans it as a partial aggregate on each
map task followed by one shuffle hashed on all columns, so a large group of
identical copies is collapsed before it reaches the network.

Few rows of a delivery are repeated. In a large table those that may be are
found by their digests first, and only they are shuffled with all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.repeats import may_repeat
from crashlens.session import materialize

#: Tables up to this many rows are shuffled as a whole, which takes fewer jobs.
SMALL = 1_000_000


def dedup_rows(df: DataFrame) -> DataFrame:
    """Removes rows equal in every column (NULLs compare equal)."""
    return df.dropDuplicates()


def split_repeated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that occur once, and those that may occur more often."""
    digest = F.xxhash64(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])
    marked = df.withColumn("_repeated", may_repeat(materialize(df.select(digest.alias("digest")), "row-digests"))(digest))
    return marked.where("NOT _repeated").drop("_repeated"), marked.where("_repeated").drop("_repeated")


def dedup_table(df: DataFrame, small: int = SMALL) -> DataFrame:
    """What ``dedup_rows`` returns, for a stored table of any size: it is read several times, but hardly shuffled."""
    if df.count() <= small:
        return dedup_rows(df)
    single, repeated = split_repeated(df)
    return single.unionAll(dedup_rows(repeated))


def duplicate_report(df: DataFrame, count_column: str = "copies", small: int = SMALL) -> DataFrame:
    """Every distinct row occurring more than once, with its number of copies. Reads a stored table of any size."""
    if df.count() > small:
        _, df = split_repeated(df)
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column))
            .where(F.col(count_column) > 1))


def dedup_audit(df: DataFrame) -> DataFrame:
    """One row: raw_rows, clean_rows and repeated_rows, in one scan and one shuffle."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
    ).select(
        F.coalesce("raw_rows", F.lit(0).cast("bigint")).alias("raw_rows"),
        "clean_rows",
        (F.coalesce("raw_rows", F.lit(0).cast("bigint")) - F.col("clean_rows")).alias("repeated_rows"),
    )


def key_check(df: DataFrame, keys: list[str], already_clean: bool = False) -> DataFrame:
    """One row: clean_rows, repeated_keys (key values held by several clean rows), is_key."""
    clean = df if already_clean else dedup_rows(df)
    per_key = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"),
    ).withColumn("is_key", F.col("repeated_keys") == 0)
