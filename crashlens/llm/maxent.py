"""A language model for scoring corpora: hashed maximum entropy with a class-factored softmax.

The probability of a token is that of its class after the words before it,
times that of the token within its class:

* The first factor is a softmax over ``CLASSES`` classes. Its features are the
  four words before the token one by one (skip features) and the last two
  together (an n-gram), hashed into ``FEATURES`` rows of weights. Every task
  makes gradient steps over its own documents from the shared weights; the
  results are averaged by how often each feature was seen, ``ROUNDS`` times.
  Each round learns from its own part of the documents, so all are used once.
* The second factor has one weight per word, whose best values are known: the
  smoothed counts of the words in each class, over all documents learnt from.

Counts of all words are exact. The ``FREQUENT`` most frequent are broadcast;
tokens of rarer words, a few in a hundred, meet their counts in a join. So
memory stays bounded however many different words there are.

Words are ASCII-lower-cased; a text ends with a token of its own. A missing
text is empty. Rows that repeat an id are scored one by one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize

CLASSES = 32
FEATURES = 1 << 15
FREQUENT = 1 << 18
ROUNDS = 2
STEP_TOKENS = 4096
RATE = 0.2
SKIPS = 4
MAX_COUNTED = 400_000
END = b" "
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def word_class(word: bytes) -> int:
    """Words with the same ending, signs aside, are a class: endings tell languages and kinds of words apart."""
    return zlib.crc32(word.rstrip(b".,;:!?%$&*#\"')")[-2:]) % CLASSES


class Vocabulary(NamedTuple):
    """The frequent words and what every class holds; ``total`` and ``distinct`` are over all words."""

    words: bytes
    counts: np.ndarray
    class_total: np.ndarray
    class_distinct: np.ndarray
    least: int

    @property
    def total(self) -> int:
        return int(self.class_total.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_distinct.sum())


def count_words(texts: DataFrame) -> DataFrame:
    """Columns ``hash``, ``word``, ``class`` and ``count`` over a column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = list(counts)
            return pa.RecordBatch.from_pydict({
                "hash": pa.array([xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in words], pa.int64()),
                "word": pa.array(words, pa.binary()), "class": pa.array(map(word_class, words), pa.int32()),
                "count": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > MAX_COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(run, "hash long, word binary, class int, count long").groupBy(
        "hash", "word", "class").agg(F.sum("count").alias("count"))


def read_vocabulary(words: DataFrame) -> Vocabulary:
    """Chooses the least count for which at most FREQUENT words are frequent, from a histogram."""
    step = F.floor(F.log2("count") * 16)
    least, room = 1 << 62, FREQUENT
    for row in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("count").alias("least")).orderBy(
            F.desc("step")).collect():
        room -= row.words
        if room < 0:
            break
        least = row.least
    often = words.where(F.col("count") >= least).select("word", "count").toArrow()
    sums = np.zeros((2, CLASSES), np.int64)
    for row in words.groupBy("class").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("words")).collect():
        sums[:, row["class"]] = row.total, row.words
    return Vocabulary(b"\n".join(often.column("word").to_pylist()), often.column("count").to_numpy(), *sums, least)


class Reader:
    """Turns texts into arrays of token ids, classes and features."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        words = vocabulary.words.split(b"\n") if len(vocabulary.counts) else []
        self.ids = {word: k for k, word in enumerate(words)}
        self.classes = np.fromiter(map(word_class, words), np.int64, len(words))

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Of all tokens: id (-1: rare), class, features; the number of tokens of each text; the rare words."""
        found = [tokens(text) for text in texts]
        flat = [word for own in found for word in own]
        sizes = np.array([len(own) for own in found], np.int64)
        ids = np.fromiter((self.ids.get(word, -1) for word in flat), np.int64, len(flat))
        rare = np.flatnonzero(ids < 0)
        words = [flat[k] for k in rare]
        classes = self.classes[ids] if len(self.classes) else np.zeros(len(ids), np.int64)
        classes[rare] = np.fromiter(map(word_class, words), np.int64, len(words))
        # Rare words act in contexts by their hash; id 0 stands before the first word.
        names = ids + 1
        names[rare] = FREQUENT + np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = []
        for k in range(1, SKIPS + 1):
            past = np.zeros(len(flat), np.uint64)
            past[k:] = names[:-k]
            past[place < k] = 0
            before.append(past)
        mixed = [(past + np.uint64(1)) * _MIX[k] for k, past in enumerate(before)]
        mixed.append((mixed[0] ^ mixed[1] >> np.uint64(7)) * _MIX[4])
        features = np.stack([(x >> np.uint64(40)) % np.uint64(FEATURES) for x in mixed]).astype(np.int64)
        return ids, classes, features, sizes, words


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """One row of class probabilities for each token."""
    scores = weights.take(features[0], 0)
    for own in features[1:]:
        scores += weights.take(own, 0)
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def sums_by_name(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``names``, ascending, and for each the sum of its ``rows``."""
    order = np.argsort(names.astype(np.uint16), kind="stable")  # FEATURES fit, and short numbers sort in linear time
    ordered = names[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(starts, append=len(names))
    sums, several = rows.take(order[starts], 0), sizes > 1
    if several.any():  # most names occur once, and their row is the sum
        again = sizes[several]
        sums[several] = np.add.reduceat(rows.take(order[np.repeat(several, sizes)], 0), np.cumsum(again) - again)
    return ordered[starts], sums


def gradient_steps(weights: np.ndarray, speed: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """Steps of adaptive size over tokens in order, in place."""
    for at in range(0, len(classes), STEP_TOKENS):
        own, right = features[:, at:at + STEP_TOKENS], classes[at:at + STEP_TOKENS]
        wrong = class_probabilities(weights, own)
        wrong[np.arange(len(right)), right] -= 1
        for rows in own:
            names, slope = sums_by_name(rows, wrong)
            squares = speed.take(names, 0)
            squares += slope * slope
            speed[names] = squares
            slope *= RATE
            slope /= np.sqrt(squares, out=squares)
            weights[names] = weights.take(names, 0) - slope


def _batches(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def train(texts: DataFrame, vocabulary) -> np.ndarray:
    """Weights after ROUNDS rounds over the column ``text``; ``vocabulary`` is a broadcast one."""
    context, parts = texts.sparkSession.sparkContext, 16
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for number in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            reader, own = Reader(vocabulary.value), shared.value.copy()
            speed, seen = np.full_like(own, 1.0), np.zeros(FEATURES, np.float32)
            for batch in _batches(batches):
                _, classes, features, _, _ = reader.read(batch.column(0).to_pylist())
                gradient_steps(own, speed, features, classes)
                seen += np.bincount(features.ravel(), minlength=FEATURES)
            if seen.any():
                moved = np.column_stack([(own - shared.value) * seen[:, None], seen])
                yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()),
                                                  "data": [x.tobytes() for x in np.split(moved, parts)]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    sums[part] = sums.get(part, 0) + np.frombuffer(data.as_buffer(), np.float32).astype(float)
            for part, total in sums.items():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "data": [total.tobytes()]})

        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        found = own.mapInArrow(learn, "part int, data binary").repartition(parts, "part").mapInArrow(
            add, "part int, data binary").collect()
        if found:
            moved = np.concatenate([np.frombuffer(x.data) for x in sorted(found)]).reshape(FEATURES, CLASSES + 1)
            weights = weights + (moved[:, :-1] / np.maximum(moved[:, -1:], 1)).astype(np.float32)
    return weights


def score_texts(docs: DataFrame, learnt: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of ``docs``, scored by a model of ``learnt``.

    Columns: the id, ``n_tokens``, ``n_known`` (tokens seen in ``learnt``), ``train_tokens``, ``base_score``
    (log10 probability by word counts alone) and ``score`` (by the model).
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema[id_col].dataType.simpleString()
    texts = learnt.select(F.col(text_col).alias("text"))
    words = materialize(count_words(texts), "maxent")
    found = read_vocabulary(words)
    vocabulary = context.broadcast(found)
    weights = context.broadcast(train(texts, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        reader, logs = Reader(own), np.append(np.log10(own.counts + 1.0), 0)  # the last is for rare words
        within = np.log10(own.class_total + own.class_distinct + 1.0)
        for batch in _batches(batches):
            ids, classes, features, sizes, rare = reader.read(batch.column("text").to_pylist())
            chance = np.concatenate([
                class_probabilities(weights.value, features[:, at:at + STEP_TOKENS])[
                    np.arange(len(classes[at:at + STEP_TOKENS])), classes[at:at + STEP_TOKENS]]
                for at in range(0, len(classes), STEP_TOKENS)])
            starts = np.cumsum(sizes) - sizes
            hashes = pa.array([xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in rare], pa.int64())
            ends = np.r_[0, np.cumsum(np.add.reduceat(ids < 0, starts, dtype=np.int64))]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("id"), pa.array(sizes),
                pa.array(np.add.reduceat(ids >= 0, starts, dtype=np.int64)), pa.array(np.add.reduceat(logs[ids], starts)),
                pa.array(np.add.reduceat(np.log10(np.maximum(chance, 1e-30), dtype=float) - within[classes], starts)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hashes)],
                ["row", "id", "n_tokens", "known", "logs", "context", "rare"])

    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                   F.col(text_col).alias("text")).mapInArrow(
        score, f"row long, id {kind}, n_tokens long, known long, logs double, context double, rare array<long>"), "maxent")
    rare = rows.select("row", F.explode("rare").alias("hash")).join(
        words.where(F.col("count") < found.least).select("hash", "count"), "hash").groupBy("row").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(found.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(found.total + found.distinct + 1))).alias("base_score"),
        (logs + F.col("context")).alias("score"))
