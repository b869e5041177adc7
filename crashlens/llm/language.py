"""Language identification by compression.

For every language a zstandard dictionary of raw text is made from a sample of
labelled documents. Every text is reduced to its letters and compressed with
each dictionary, piece by piece so that the dictionary and not the text itself
decides; the language with the smallest sum is the prediction, of equal ones
the one with the most labelled documents. Every byte saved
against another language halves the odds of that language eight times, which
gives a score between 0 and 1. When the smallest size leads the second by less
than ``MIN_MARGIN`` of itself, the prediction is rejected.

The sample is bounded: ``SAMPLE_DOCUMENTS`` documents of each language, chosen
by a hash, share ``DICTIONARY_BYTES``: short texts are taken whole, and of longer
ones ``PIECES`` from all over the text, all of them with equal parts. Texts without a letter, and missing
ones, are ``und`` with score 0. Labels are any text; missing ones are not used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 128
DICTIONARY_BYTES = 64_000
PIECES = 5
MAX_LANGUAGES = 500
MIN_MARGIN = 0.01
PIECE_BYTES = 1000
UNKNOWN = "und"

#: Short matches matter in short texts.
SETTINGS = {"window_log": 17, "hash_log": 16, "chain_log": 16, "search_log": 4, "min_match": 4,
            "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False}
_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The lower-cased words of a text without digits and signs; nothing if no character is a letter."""
    words = _OTHERS.sub(" ", text.lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def _pieces(text: Column, part: Column) -> Column:
    """The text if it and a blank have at most ``part`` bytes, else so much of it in pieces at equal distances."""
    width = F.floor(F.length(text) * (part - PIECES) / F.octet_length(text) / PIECES)
    pieces = [F.substring(text, F.floor((F.length(text) - width) * k / (PIECES - 1)).cast("int") + 1, width.cast("int"))
              for k in range(PIECES)]
    return F.when(F.octet_length(text) < part, text).otherwise(F.concat_ws(" ", *pieces))


def fit_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "lang") -> dict[str, bytes]:
    """A dictionary of raw text for every label, the most frequent label first."""
    rows = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(label_col).cast("string").alias("label"), F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"),
        (F.octet_length(text_col) + 1).cast("long").alias("bytes"))
    labels = [r.label for r in rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(MAX_LANGUAGES + 1).collect()]
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is {label_col} a language column?")
    nth = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    chosen = rows.select("label", "order", "bytes").withColumn("nth", nth).where(F.col("nth") <= SAMPLE_DOCUMENTS)
    # Before each text, shortest first: what is left when all shorter ones are whole, divided among the others.
    label, shorter = Window.partitionBy("label"), Window.partitionBy("label").orderBy("bytes", "nth")
    left = DICTIONARY_BYTES - F.coalesce(F.sum("bytes").over(shorter.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (chosen.withColumn("part", left / (F.count(F.lit(1)).over(label) - F.row_number().over(shorter) + 1))
             .groupBy("label").agg(F.max("part").alias("part")))
    # At most SAMPLE_DOCUMENTS rows for each of MAX_LANGUAGES, so texts stay where they are.
    sample = (rows.join(F.broadcast(chosen.select("label", "order").distinct()), ["label", "order"], "left_semi").join(parts, "label")
              .select("label", "order", _pieces(F.col("text"), F.col("part")).alias("text")).collect())
    texts = {label: [letters(r.text) for r in sorted(sample) if r.label == label] for label in labels}
    return {label: b" ".join(own)[:DICTIONARY_BYTES] for label, own in texts.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``lang_pred``, ``score``, and ``accepted`` (its lead is wide enough)."""
    labels = list(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(text: str | None, coders: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
        data = letters(text or "")
        if not data or not coders:
            return UNKNOWN, 0.0, False
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(coder.compress(piece)) for piece in pieces) for coder in coders], float)
        best = int(sizes.argmin())
        lead = (np.delete(sizes, best) - sizes[best]).min(initial=np.inf)
        score = 1 / np.exp2(np.maximum(-8 * (sizes - sizes[best]), -1000)).sum()
        return labels[best], float(score), bool(lead >= MIN_MARGIN * sizes[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, settings = [], zstandard.ZstdCompressionParameters(**SETTINGS)
        for label in labels:
            raw = zstandard.ZstdCompressionDict(shared.value[label], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))
        for batch in batches:
            found = [predict(text.as_py(), coders) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], pa.bool_())], ["id", "lang_pred", "score", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
