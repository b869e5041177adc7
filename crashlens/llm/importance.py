"""Importance resampling: draws the documents whose words look most like a target's.

Every run of up to ``length`` consecutive words is a feature and falls in one
of ``buckets``. A bucket's gain is the logarithm, in thousandths, of how much
more often target texts have it than all documents do. A document's weight is
the sum of its features' gains. Weights with Gumbel noise, fixed by the seed
and the id, are scores; drawing the highest ones is drawing without
replacement in proportion to the weights.

Texts are read in batches, joined by a character that is in no word. One
regular expression finds the words of all of them; where each word begins tells
its document, and runs of words that end in another document are left out.
Texts are read once: the buckets of their features are kept, two to four bytes each.

Words are ASCII-lower-cased letters, digits and all characters beyond ASCII. A
missing text has no words and weight 0. Rows that repeat an id get the same
noise and are drawn one by one, a missing id counts as an empty one. Without
target texts, or without documents, all counts are 0 and smoothing decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.places import number_in_groups
from crashlens.session import materialize

SENTINEL = b"\n"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
TOGETHER = 1_000_000


def features(texts: list[str | None], length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of several texts: each one's number of words, the buckets of all features, and the text of each feature."""
    data = [(text or "").encode().lower() for text in texts]
    starts = np.cumsum([0, *(len(own) + 1 for own in data)])[:-1]
    words, places = [], []
    for found in WORD.finditer(SENTINEL.join(data)):
        words.append(found[0])
        places.append(found.start())
    owner = np.searchsorted(starts, places, "right") - 1
    hashes, own, texts_of = list(map(crc32, words)), [], []
    after = [b" " + word for word in words] if length > 1 else []
    for run in range(1, length + 1):
        if run > 1:  # the checksum of a longer run goes on from that of the run without its last word
            hashes = list(map(crc32, after[run - 1:], hashes))
        first = owner[:max(len(words) - run + 1, 0)]
        whole = first == owner[run - 1:]
        own.append(np.array(hashes[:len(first)], np.int64)[whole] % buckets)
        texts_of.append(first[whole])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(own), np.concatenate(texts_of)


def _together(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``TOGETHER`` characters, with the place of the first; a longer text ends its list."""
    held, characters, first = [], 0, 0
    for at, text in enumerate(texts):
        held.append(text.as_py())
        characters += len(held[-1] or "")
        if characters >= TOGETHER or at == len(texts) - 1:
            yield first, held
            held, characters, first = [], 0, at + 1


def _read(length: int, buckets: int):
    """Documents with their features, then the task's counts of each bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, ids = np.zeros(buckets, np.int64), None
        for batch in batches:
            ids = batch.column("id")
            for first, texts in _together(batch.column("text")):
                words, own, texts_of = features(texts, length, buckets)
                counts += np.bincount(own, minlength=buckets)
                sizes = np.bincount(texts_of, minlength=len(texts))
                ordered = own[np.argsort(texts_of, kind="stable")].astype(kind)
                ends = np.cumsum(sizes)
                data = [ordered[b - n:b].tobytes() for b, n in zip(ends, sizes, strict=True)]
                none = pa.nulls(len(texts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(words), pa.array(sizes), pa.array(data, pa.binary()), none, none],
                    ["id", "words", "size", "data", "bucket", "count"])
        seen = np.flatnonzero(counts)
        if len(seen):
            none = pa.nulls(len(seen), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(seen), ids.type), none, none, pa.nulls(len(seen), pa.binary()), pa.array(seen), pa.array(counts[seen])],
                ["id", "words", "size", "data", "bucket", "count"])
    return run


def _features(texts: DataFrame, id_col: str, text_col: str, length: int, buckets: int) -> tuple[DataFrame, np.ndarray]:
    """The documents with their features, and the number of features of each bucket."""
    rows = materialize(texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _read(length, buckets), f"id {texts.schema[id_col].dataType.simpleString()}, words long, size long, data binary, "
                                "bucket long, count long"), "importance")
    counts = np.zeros(buckets, np.int64)
    for row in rows.where("bucket is not null").groupBy("bucket").agg(F.sum("count")).collect():  # at most one per bucket
        counts[row[0]] = row[1]
    return rows.where("bucket is null").drop("bucket", "count"), counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, with one feature added to each."""
    all_documents, all_target = (float(x.sum() + len(x)) for x in (documents, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(gains: np.ndarray):
    kind = np.uint16 if len(gains) <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(gains[np.frombuffer(data.as_buffer(), kind)].sum()) for data in batch.column("data")]
            yield batch.drop_columns(["data"]).append_column("weight", pa.array(found, pa.int64()))
    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, length: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_features``, ``weight``, ``score`` and ``rank``, null for those not drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    """
    rows, found = _features(docs, id_col, text_col, length, buckets)
    _, wanted = _features(target.withColumn("_none", F.lit(0)), "_none", target_col, length, buckets)
    kind = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(
        rows.mapInArrow(_weights(bucket_gains(found, wanted)), f"id {kind}, words long, size long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .withColumn("eligible", F.col("words") >= least_words), "importance")
    ranked = number_in_groups(scored.withColumnRenamed("size", "features"), "eligible",
                              [F.desc("score"), F.col("id").asc_nulls_last(), F.col("weight")])
    drawn = F.col("eligible") & (F.col("nth") < F.floor(F.col("size") * percent / 100))
    return ranked.select(F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score",
                         F.when(drawn, F.col("nth") + 1).alias("rank"))
