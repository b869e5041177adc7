"""Finds rows that may occur more than once, so that only those need to be shuffled.

Every row has a 64-bit digest. Two passes with Bloom filters find the repeated ones:

1. Every task puts its digests into a filter and sends the positions of its set
   bits, a few bytes per row. Merged by range of positions, they tell which
   bits two or more rows set. A digest can only be repeated when all of its
   bits are among these; such digests are counted.
2. The digests that do occur twice or more fill a filter of their own.

A false positive costs one shuffled row and never changes a result. A filter
has ``BITS_PER_ROW`` bits for each digest and ``MAX_FILTER_BITS`` at most, so
what is broadcast stays bounded. Where the first pass needs more, it takes the
digests in slices, one filter after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 30
RANGE_BITS = 1 << 20
HASHES = 2


def _positions(digests: np.ndarray, bits: int) -> list[np.ndarray]:
    """The filter positions of 64-bit digests, one array for each hash function."""
    values = digests.view(np.uint64)
    return [((values >> np.uint64(32 * k)) & np.uint64(bits - 1)).astype(np.int64) for k in range(HASHES)]


def _set_bits(digests: DataFrame, bits: int, least: int) -> np.ndarray:
    """The filter of the bits that at least ``least`` rows set (1 or 2), packed eight to a byte."""

    def own_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _positions(batch.column(0).to_numpy(zero_copy_only=False), bits)
            # A digest sets each bit once, also when its hash functions agree.
            flat = np.concatenate([found[0], found[1][found[1] != found[0]]])
            flat.sort()
            ranges, starts = np.unique(flat // RANGE_BITS, return_index=True)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(ranges, pa.int64()),
                "bits": [(x % RANGE_BITS).astype("<u4").tobytes() for x in np.split(flat, starts[1:])]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                times = seen.setdefault(part, np.zeros(RANGE_BITS, np.uint8))
                at, hits = np.unique(np.frombuffer(blob.as_buffer(), "<u4"), return_counts=True)
                times[at] = np.minimum(times[at] + hits, 2)
        for part, times in seen.items():
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()), "bits": [np.packbits(times >= least).tobytes()]})

    rows = (digests.mapInArrow(own_bits, "part long, bits binary").repartition("part")
            .mapInArrow(merged, "part long, bits binary").collect())
    packed = np.zeros(max(bits, RANGE_BITS) // 8, np.uint8)
    for part, blob in rows:
        packed[part * RANGE_BITS // 8:(part + 1) * RANGE_BITS // 8] = np.frombuffer(blob, np.uint8)
    return packed


def _passes(digests: DataFrame, count: int, least: int, most_bits: int):
    """A column function that tells whether all bits of a digest are set by ``least`` of the ``count`` digests."""
    wanted = max(1, count) * BITS_PER_ROW
    bits = min(most_bits, max(1 << 16, 1 << (wanted - 1).bit_length()))
    shared = digests.sparkSession.sparkContext.broadcast(_set_bits(digests, bits, least))

    @F.pandas_udf("boolean")
    def test(digest: pd.Series) -> pd.Series:
        packed, hit = shared.value, np.ones(len(digest), bool)
        for at in _positions(digest.to_numpy(np.int64), bits):
            hit &= (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return pd.Series(hit)

    return test


def repeated_digests(digests: DataFrame, most_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The values of the column ``digest`` that occur twice or more; few others are shuffled to find them."""
    count = digests.count()
    slices = max(1, -(-count * BITS_PER_ROW // most_bits))
    found = []
    for k in range(slices):
        # Hashed again, since the filter takes its positions from the digest itself.
        own = digests.where(F.pmod(F.xxhash64("digest"), F.lit(slices)) == k) if slices > 1 else digests
        maybe = own.where(_passes(own, count // slices, least=2, most_bits=most_bits)("digest"))
        found.append(materialize(maybe.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests"))
    return reduce(DataFrame.unionAll, found)


def may_repeat(digests: DataFrame, most_bits: int = MAX_FILTER_BITS):
    """A column function that tells for a 64-bit digest whether it may occur twice in ``digests``."""
    repeated = repeated_digests(digests, most_bits)
    return may_occur(repeated, most_bits)


def may_occur(digests: DataFrame, most_bits: int = MAX_FILTER_BITS):
    """A column function that tells for a 64-bit digest whether it may be one of ``digests``."""
    return _passes(digests, digests.count(), least=1, most_bits=most_bits)
