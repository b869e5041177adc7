"""Quality rules for documents: counts of the text itself, and lines that a host repeats on many pages.

Lines are compared after lower-casing ASCII letters and joining their words by
single blanks. For every host the distinct documents with a line are counted;
copies and near copies of one text are one document, so that a text that is
copied often does not lose its own lines. Near copies are looked for among the
texts that would lose lines, which are few. A line found in more than ``MAX_SHARE`` of a host's
documents, and in more than ``MIN_DOCUMENTS``, is furniture such as menus,
notices and licence lines, and is removed. A document that keeps less than
``LEAST_LEFT`` of its words is depleted and rejected.

Texts are read inside tasks in Arrow batches; only line hashes are shuffled. A
missing text counts as empty, a missing host is a host of its own, and rows
that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.ngram_join import near_duplicates
from crashlens.session import materialize, stored_result

MAX_SHARE = 0.05
MIN_DOCUMENTS = 20
LEAST_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

BLANK = xxhash.xxh3_64_intdigest(b"") - (1 << 63)
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, total, covered = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def measure(text: str) -> tuple[list[int], list[int], list[int]]:
    """The measures of one text, and a hash and the number of words of each of its lines."""
    data = text.encode()
    words, seen, repeats, hashes, widths = data.split(), set(), 0, [], []
    for line in data.split(b"\n"):
        own = line.lower().split()
        repeats += bool(own) and line in seen
        seen.add(line)
        hashes.append(xxhash.xxh3_64_intdigest(b" ".join(own)) - (1 << 63))
        widths.append(len(own))
    counts = [len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, SYMBOLS)),
              repeats, repeated_words(words)]
    return counts, hashes, widths


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            found = [measure(text or "") for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("id"), piece.column("host"), piece.column("copy"), piece.column("key"),
                 *(pa.array([x[0][k] for x in found], pa.int64()) for k in range(len(MEASURES))),
                 pa.array([x[1] for x in found], pa.list_(pa.int64())), pa.array([x[2] for x in found], pa.list_(pa.int32()))],
                ["row", "id", "host", "copy", "key", *MEASURES, "lines", "widths"])


def _over_limit(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Columns ``of`` (the host) and ``line``: the lines found in too many of the host's ``documents``."""
    limit = F.greatest(F.lit(MIN_DOCUMENTS), F.col("documents") * MAX_SHARE)
    return materialize(counts.join(hosts, counts["host"].eqNullSafe(hosts["host"])).where(F.col("count") > limit)
                       .select(counts["host"].alias("of"), "line"), "line-frequency")


@stored_result("line-frequency")
def _common_lines(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines to remove, as ``_over_limit`` gives them; ``texts`` has the ``text`` of every ``key``.

    Counts of different texts say which lines come into question. The texts that have them are then
    counted by classes of near copies. That lowers a host's number of documents and so its limit,
    which can bring more lines into question; they are added until there are no more.
    """
    different = rows.groupBy("host", F.xxhash64("lines").alias("own")).agg(F.any_value("lines").alias("lines"))
    all_hosts = materialize(different.groupBy("host").agg(F.count(F.lit(1)).alias("documents")), "line-frequency")
    all_counts = materialize(
        different.select("host", F.explode(F.array_distinct("lines")).alias("line")).where(F.col("line") != BLANK)
        .groupBy("host", "line").count().where(F.col("count") > MIN_DOCUMENTS), "line-frequency")
    lines = rows.select("host", "key", F.xxhash64("lines").alias("own"), F.explode(F.array_distinct("lines")).alias("line"))

    counts, hosts, known = all_counts, all_hosts, 0
    often = _over_limit(all_counts, hosts)
    while (number := often.count()) > known:
        known = number
        touched = materialize(lines.join(often.withColumnRenamed("line", "common"), lines["host"].eqNullSafe(F.col("of"))
                                         & (lines["line"] == F.col("common"))).select("host", "key", "own", "line"), "line-frequency")
        classes = near_duplicates(texts.join(touched.select("key").distinct(), "key", "left_semi"), id_col="key")
        members = materialize(touched.join(classes.select("key", "component_id").distinct(), "key"), "line-frequency")
        counts = members.groupBy("host", "line").agg(F.countDistinct("component_id").alias("count"))
        fewer = members.groupBy(F.col("host").alias("of")).agg(
            (F.countDistinct("own") - F.countDistinct("component_id")).alias("fewer"))
        hosts = materialize(all_hosts.join(fewer, all_hosts["host"].eqNullSafe(fewer["of"]), "left").select(
            "host", (F.col("documents") - F.coalesce("fewer", F.lit(0))).alias("documents")), "line-frequency")
        often = _over_limit(all_counts, hosts)
    return _over_limit(counts, hosts) if known else often


@stored_result("line-frequency")
def _rules(docs: DataFrame, key: Column, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row its ``copy`` key, measures, ``left`` (words not removed) and ``drop`` (places of removed lines, or null)."""
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(host_col).cast("string").alias("host"), key.alias("copy"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    schema = (f"row long, id {docs.schema[id_col].dataType.simpleString()}, host string, copy long, key long, "
              + "".join(f"{m} long, " for m in MEASURES) + "lines array<long>, widths array<int>")
    rows = materialize(given.mapInArrow(_measured, schema), "line-frequency")

    often = _common_lines(rows, given.select("key", "text"))
    lines = (rows.select("row", "host", F.posexplode(F.arrays_zip("lines", "widths")).alias("at", "x"))
             .select("row", "host", "at", F.col("x.lines").alias("hash"), F.col("x.widths").alias("width"))
             .where("width > 0"))
    removed = (lines.join(often, lines["host"].eqNullSafe(often["of"]) & (lines["hash"] == often["line"]))
               .groupBy("row").agg(F.sum("width").alias("gone"), F.collect_list("at").alias("drop")))
    return (rows.drop("key", "lines", "widths").join(removed, "row", "left")
            .withColumn("left", F.col("n_words") - F.coalesce("gone", F.lit(0))))


def _verdicts(rules: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (rules.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("left") >= LEAST_LEFT * F.col("n_words"))))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """One row per document: the id, MEASURES, ``base_failed``, ``kept`` and ``words_left`` after removing lines."""
    found = _verdicts(_rules(docs, F.lit(0).cast("long"), id_col, text_col, host_col))
    return found.select(F.col("id").alias(id_col), *MEASURES, "base_failed", "kept", F.col("left").alias("words_left"))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """The documents that the rules keep, with all their columns and without the removed lines."""
    key = F.xxhash64(id_col, host_col, text_col)
    found = _verdicts(_rules(docs, key, id_col, text_col, host_col)).where("not kept or drop is not null")
    # Rows that agree in id, host and text share one verdict.
    verdicts = found.groupBy("copy").agg(F.struct(F.any_value("kept").alias("kept"), F.any_value("drop").alias("drop")).alias("verdict"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key.alias("copy"))
    judged = whole.join(verdicts, "copy", "left").where("verdict is null or verdict.kept")
    text = F.col("doc")[text_col]
    rest = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains("verdict.drop", at)), "\n")
    return judged.withColumn("doc", F.col("doc").withField(
        f"`{text_col}`", F.when(F.col("verdict.drop").isNotNull(), rest).otherwise(text))).select("doc.*")
