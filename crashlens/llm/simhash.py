"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has a bit for every bit of a 64-bit hash: 1 if more than half of
the text's word n-grams, repeats included, have it. Documents are linked when
their fingerprints differ in at most ``radius`` bits, and links make classes.
All links are found:

* Equal fingerprints are one from the start, however many documents share it.
* The bits are cut into parts. Two fingerprints with ``radius`` differing bits
  agree in all parts but ``radius``, so those that agree in some choice of the
  other parts are brought together. There are as many parts as it takes for
  the choices to tell about ``GROUP`` fingerprints apart from the rest.
* Within such a group, fingerprints are stored by bit planes: a word holds one
  bit of 64 fingerprints. An XOR per plane and carry-save counters, themselves
  planes, update the distances to all of them at once, until all exceed the radius.
* Groups larger than ``BLOCK`` are compared two blocks at a time, and of the
  links found only those are returned that connect what was not connected yet.

A text with fewer words than an n-gram is one n-gram. Missing texts and those
without words have fingerprint zero, and are linked like others. A missing id
gets no class and links nothing. Of rows that repeat an id, each has the class of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import materialize, stored_result

BITS = 64
SEED = 42
GROUP = 2048
BLOCK = 4096
TOGETHER = 100_000  # n-grams whose bits are counted at once
ROWS = 512  # fingerprints that are compared with a block at once


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of the ASCII-lower-cased words of a text."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined, ends = b" ".join(own), np.cumsum([len(w) + 1 for w in own]) - 1
    last = ends[words - 1:].tolist() or [len(joined)]
    first = [0, *(ends + 1).tolist()][:len(last)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)), "<u8", len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), TOGETHER):
        part = hashes[at:at + TOGETHER].view(np.uint8).reshape(-1, BITS // 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])
    return run


def keys(prints: int, radius: int) -> list[list[tuple[int, int]]]:
    """The choices of parts, each (first bit, bits), of which similar fingerprints share at least one."""
    need = max(1, int(np.ceil(np.log2(max(prints, 1) / GROUP)))) if prints > GROUP else 1
    parts = radius + 1
    while (parts - radius) * (BITS // parts) < min(need, BITS // 2):
        parts += 1
    width = min(BITS // parts, -(-need // (parts - radius)))
    return [[(k * BITS // parts, width) for k in chosen] for chosen in combinations(range(parts), parts - radius)]


def _key(choice: list[tuple[int, int]]) -> Column:
    """The bits of the chosen parts as one number."""
    key = F.lit(0).cast("long")
    for first, width in choice:
        own = F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))
        key = F.shiftleft(key, width).bitwiseOR(own)
    return key


def planes(prints: np.ndarray) -> np.ndarray:
    """One row per bit; a word has that bit of 64 fingerprints. Places past the last repeat the first fingerprint."""
    padded = np.concatenate([prints, np.repeat(prints[:1], -len(prints) % 64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(own: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints of a block of planes are near each of ``own``, as words of bits."""
    digits = int(radius).bit_length()
    # The counters start so high that they overflow when a distance exceeds the radius.
    start = (1 << digits) - 1 - radius
    shape = (len(own), block.shape[1])
    counters = [np.full(shape, -(start >> k & 1), np.int64).view(np.uint64) for k in range(digits)]
    far = np.zeros(shape, np.uint64)
    for bit in range(BITS):
        flip = (0 - (own >> np.uint64(bit) & np.uint64(1))).astype(np.uint64)
        carry = block[bit] ^ flip[:, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        far |= carry
        if bit % 8 == 7 and far.all() and (far == ~np.uint64(0)).all():
            break
    return ~far


def link(low: np.ndarray, high: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which near pairs of ``low`` and ``high`` connect."""
    block, links = planes(high), []
    group = {int(x): int(x) for x in np.concatenate([low, high])}

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for at in range(0, len(low), ROWS):
        own = low[at:at + ROWS]
        near = within(own, block, radius)
        for row in np.flatnonzero(near.any(1)):
            places = np.flatnonzero(np.unpackbits(near[row].view(np.uint8), bitorder="little")[:len(high)])
            for other in high[places].tolist():
                a, b = top(int(own[row])), top(other)
                if a != b:
                    group[a] = b
                    links.append((int(own[row]), other))
    return links


def _links(radius: int):
    def run(group: pa.Table) -> pa.Table:
        prints, block = group.column("print").to_numpy().view(np.uint64), group.column("block").to_numpy()
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        found = np.array(link(prints[block == low], prints[block == high], radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"u": found[:, 0], "v": found[:, 1]})
    return run


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """Fingerprints that may be near each other: those of one ``choice``, ``key``, ``low`` and ``high`` block."""
    choices = keys(prints.count(), radius)
    dealt = prints.select("print", F.posexplode(F.array(*map(_key, choices))).alias("choice", "key"))
    sizes = dealt.groupBy("choice", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("all"))
    return (dealt.join(sizes.where(F.col("all") > 1), ["choice", "key"])
            .withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("choice", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "print"))


@stored_result("simhash")
def similar_fingerprints(docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id its links reach."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprints(words), f"id {kind}, print long"), "simhash")
    first = materialize(rows.groupBy("print").agg(F.min("id").alias("first")).where("first is not null"), "simhash")
    links = _groups(first.select("print"), radius).groupBy("choice", "key", "low", "high").applyInArrow(_links(radius), "u long, v long")
    classes = connected_components(links).select(F.col("node").alias("print"), "component")
    members = materialize(first.join(classes, "print", "left").withColumn("component", F.coalesce("component", "print")), "simhash")
    named = members.select("print", "component").join(
        members.groupBy("component").agg(F.min("first").alias("smallest")), "component").drop("component")
    return rows.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("smallest")).alias("component_id"))
