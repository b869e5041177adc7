"""Exact deduplication that shuffles only texts which may occur more than once.

Texts are equal when they are identical after all ASCII white space is
deleted. Bloom filters over 64-bit digests find those that may be repeated (see
``crashlens.operators.repeats``). Only these rows are shuffled and grouped; the
rest pass straight through. The filter of repeated texts is full from 67 million
different ones on; then more and more rows are shuffled that need not be.

Of equal texts the row with the most code points in its original text stays,
then the one with the smallest id (a missing id counts as smallest). A missing
text counts as empty. Rows that repeat an id are separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.repeats import MAX_FILTER_BITS, may_repeat
from crashlens.session import materialize


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; empty when missing."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).
    """
    plain = squeezed(F.col(text_col))
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.unhex(F.sha2(plain, 256)).alias("sha"), F.xxhash64(plain).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("points")), "equal-texts")
    flagged = rows.withColumn("candidate", may_repeat(rows.select("digest"), MAX_FILTER_BITS)("digest"))
    candidates = flagged.where("candidate")
    # Stored, so that the join below reads both sides by shuffles that adaptive
    # execution can split where one text has very many copies.
    groups = materialize(candidates.groupBy("sha").agg(
        F.min(F.struct((-F.col("points")).alias("points"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size")), "equal-texts")
    repeated = candidates.join(groups, "sha").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "sha")
    single = flagged.where(~F.col("candidate")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return single.unionAll(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, without repeated texts."""
    plain = squeezed(F.col(text_col))
    digests = materialize(docs.select(F.xxhash64(plain).alias("digest")), "equal-texts")
    whole = F.struct(*[docs[c] for c in docs.columns])
    order = F.struct(-F.length(F.coalesce(F.col(text_col), F.lit(""))), F.col(id_col), F.xxhash64(whole))
    keyed = docs.select(whole.alias("whole"), order.alias("order"), F.xxhash64(plain).alias("digest"), plain.alias("plain"))
    keyed = keyed.withColumn("candidate", may_repeat(digests, MAX_FILTER_BITS)("digest"))
    # Copies meet in one aggregate that first keeps the best row of each task.
    best = (keyed.where("candidate").groupBy(F.sha2("plain", 256).alias("sha"))
            .agg(F.min_by("whole", "order").alias("whole")))
    return keyed.where(~F.col("candidate")).select("whole.*").unionAll(best.select("whole.*"))
