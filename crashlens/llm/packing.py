"""Packing tokenised documents into as few sequences of fixed length as possible.

A document is its token ids and an end id. Only documents longer than a
sequence are cut, into full sequences and a rest. All pieces of one length are
alike, so the instance is the number of pieces of each length: at most
``capacity`` numbers however many documents there are.

* Dominance reduction after Martello and Toth: sets of pieces that are at
  least as good as every other way to fill a sequence around their longest
  piece are fixed for good, many at a time, which shrinks the instance.
* Best fit takes the remaining pieces, longest first, into the fullest
  sequence that has room.

The plan says for the n-th piece of each length where it goes. Pieces are
numbered in parallel, per task first. A missing text counts as empty. Rows
that repeat an id are packed one by one.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

#: Words kept by a worker, in each of two generations (about 50 MB each). Most words beyond these never come up again.
MAX_CACHED_WORDS = 150_000
#: New words tokenised in one call. Until their ids are taken, the tokenizer's answers need far more memory than the words.
NEW_WORDS = 4096
#: Texts are tokenised together up to so many characters, since each call to the tokenizer has a cost of its own.
TOGETHER = 1_000_000

#: The names of special tokens begin so, and so do the accents in UTF-8 that may join a small letter but not its capital.
CASE_MATTERS = (b"<|", b"\xcc")


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join text across white space.

    Each different word is tokenised once and its ids are kept. When a
    generation of words is full, the one before it is forgotten, but for the
    words that came up again, so frequent words stay.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _words(self, text: str) -> list[bytes]:
        """The words of a text, in lower case where that leads to the same ids and so to fewer different words."""
        data = text.encode()
        if self.ignores_case and not any(mark in data for mark in CASE_MATTERS):
            data = data.lower()
        return data.split()

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.words) > MAX_CACHED_WORDS:
            self.words, self.older = {}, self.words
        split = [self._words(text) for text in texts]
        missing = set().union(*split).difference(self.words)
        again = missing & self.older.keys()
        self.words.update((w, self.older[w]) for w in again)
        new = list(missing - again)
        for at in range(0, len(new), NEW_WORDS):
            own = new[at:at + NEW_WORDS]
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in own], add_special_tokens=False)
            self.words.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(own, coded, strict=True))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that its words are kept between them."""
    return WordTokenizer(path)


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``TOGETHER`` characters; a longer text ends its list."""
    held, characters = [], 0
    for text in texts:
        held.append(text)
        characters += len(text)
        if characters >= TOGETHER:
            yield held
            held, characters = [], 0
    if held:
        yield held


class Plan:
    """Where the pieces of each length go, as runs of pieces that are placed alike.

    A run is (length, first piece, first sequence, pieces per sequence, offset).
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).tolist()
        self.next = [0] * len(counts)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._reduce()
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.next[length], sequence, each, offset))
        self.next[length] += count
        self.left[length] -= count

    def _fix(self, lengths: list[int], times: int) -> None:
        offset = 0
        for length in lengths:
            self._place(length, times, self.sequences, 1, offset)
            offset += length
        self.sequences += times

    def _reduce(self) -> None:
        """Fixes dominating sets, longest pieces first."""
        left = self.left
        for long in range(self.capacity, 0, -1):
            while left[long]:
                room = self.capacity - long
                left[long] -= 1  # the piece itself is not its own partner
                small = next((x for x in range(1, room + 1) if left[x]), 0)
                best = next((x for x in range(room, 0, -1) if left[x]), 0)
                second = small and next((x for x in range(small, room + 1) if left[x] > (x == small)), room + 1)
                left[long] += 1
                if not best:
                    self._fix([long], left[long] if 2 * long > self.capacity else 1)
                elif best == room or small + second > room:
                    # Nothing else that fits is larger than the best partner, and no two pieces fit instead.
                    self._fix([long, best], min(left[long], left[best]) if best != long else left[long] // 2)
                else:
                    break

    def _best_fit(self) -> None:
        open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, number)
        rooms: list[int] = []

        def put(room: int, first: int, number: int) -> None:
            if room and number:
                if not open_bins[room]:
                    insort(rooms, room)
                open_bins[room].append((first, number))

        for length in range(self.capacity, 0, -1):
            while count := self.left[length]:
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, number = open_bins[room].pop()
                    if not open_bins[room]:
                        rooms.pop(at)
                else:
                    room = self.capacity
                    first, number = self.sequences, -(-count // (room // length))
                    self.sequences += number
                each = room // length
                full = min(number, count // each)
                self._place(length, full * each, first, each, self.capacity - room)
                put(room - each * length, first, full)
                if full < number:
                    rest = self.left[length] if full == count // each else 0
                    if rest:
                        self._place(length, rest, first + full, rest, self.capacity - room)
                        put(room - rest * length, first + full, 1)
                    put(room, first + full + bool(rest), number - full - bool(rest))

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs sorted for search: keys of (length, first piece), and their columns."""
        runs = np.array([r for r in sorted(self.runs)], np.int64).reshape(-1, 5)
        return (runs[:, 0] << 48) + runs[:, 1], runs


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _worker_tokenizer(path), np.array([end_id], "<u4").tobytes()
        numbered, task = [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            docs, rows = [], []
            texts = _together(text.as_py() or "" for text in batch.column("text"))
            for doc, ids in enumerate(chain.from_iterable(map(tokenizer.ids, texts))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    docs.append(doc)
                    rows.append((piece, at // 4, len(own) // 4, zlib.crc32(own), numbered[len(own) // 4]))
                    numbered[len(own) // 4] += 1
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(docs, pa.int64())), *map(pa.array, columns),
                 pa.array(np.full(len(docs), task))], ["id", "piece", "start", "length", "crc", "nth", "task"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(tokenizer, capacity, end_id),
        f"id {kind}, piece long, start long, length long, crc long, nth long, task long"), "packing")
    per_task = materialize(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count")), "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():  # at most one row per length
        counts[length] = count
    keys, runs = Plan(counts).lookup()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << 48) + nth.to_numpy(), "right") - 1]
        sequence, inside = np.divmod(nth.to_numpy() - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + inside * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (pieces.join(firsts, ["length", "task"])
            .withColumn("place", place("length", F.col("first") + F.col("nth")))
            .select(F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length",
                    F.col("crc").alias("ids_crc32"), "place.sequence_id", "place.offset"))
