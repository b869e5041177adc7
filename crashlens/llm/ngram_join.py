"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two documents are linked when their sets share enough of their union, and the
links make classes. The join finds every link without comparing all pairs:

* Prefix filter, rare first: when each set is sorted by how rare its n-grams
  are in the corpus, two similar sets must share one among the first few. Only
  those are joined. Rarity comes from a sketch of fixed size over all
  documents; its errors only change the order, which stays the same for all.
* Length and positional filters drop pairs that can't reach the threshold given
  their sizes and where in the prefix the shared n-gram stands.
* A suffix filter compares how the sets spread over ranges of hashes, a few
  bytes each. N-grams shared by more than ``FEW`` documents give lists instead
  of pairs, which the filter turns into as few pairs as connect the same sets.
* Sets that such candidates connect are brought together once and their pairs
  verified. Pairs that are linked already through others are skipped, so a
  large group of near copies costs about one comparison each.

Equal sets are one set from the start. Groups larger than ``BLOCK`` are
compared block by block, so no task holds more than about two blocks of sets.

Sets are of 48-bit hashes, enough to tell the n-grams of two documents apart.
A missing or empty text has an empty set and is linked with nothing. A text
with fewer words than an n-gram is one n-gram. A missing id gets no class. Texts
that share an id are one document with the links of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.session import materialize, stored_result

WIDTH = 6  # bytes of a hash
SKETCH = 1 << 20
SKETCH_PARTS = 16
BLOCK = 4096
FEW = 16
NEAREST = 32
SPREAD = 128
FILTER_BITS = 1 << 24
BITMAP = 1 << 15
ENTRIES_PER_BUCKET = 500_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted hashes of the distinct n-grams of ASCII-lower-cased words."""
    own = text.encode().lower().split()
    if len(own) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(own)) >> 16] if own else [], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    mixed = each[:len(own) - words + 1].copy()
    for k in range(1, words):
        mixed *= _ODD[0]
        mixed ^= mixed >> np.uint64(32)
        mixed += each[k:len(own) - words + 1 + k]
    mixed *= _ODD[1]
    return np.unique((mixed ^ mixed >> np.uint64(29)) >> np.uint64(16))


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // WIDTH, 8), np.uint8)
    out[:, :WIDTH] = np.frombuffer(data, np.uint8).reshape(-1, WIDTH)
    return out.view("<u8").ravel()


def least_overlap(a, b, percent: int):
    """How many n-grams sets of ``a`` and ``b`` must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def _spread(hashes: np.ndarray) -> np.ndarray:
    """How many hashes lie in each of equal ranges. Large counts are cut, which can only bring two sets nearer."""
    return np.minimum(np.bincount((hashes >> np.uint64(41)).astype(np.int64), minlength=SPREAD), 255).astype(np.uint8)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what a task makes of one stays small."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def _read_sets(words: int):
    """Sets of documents; texts of one set send it once per task. Then the task's counts for the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(SKETCH, np.uint32), set()
        for batch in _slices(batches):
            sizes, keys, sets, spreads = [], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py() or "", words)
                data = _pack(own)
                key = xxhash.xxh3_64_intdigest(data) - (1 << 63)
                new = len(own) > 0 and key not in seen
                if new:
                    seen.add(key)
                    np.add.at(counts, own.astype(np.int64) % SKETCH, np.uint32(1))
                sizes.append(len(own))
                keys.append(key if len(own) else None)
                sets.append(data if new else None)
                spreads.append(_spread(own).tobytes() if new else None)
            none = pa.nulls(len(sizes), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(sets, pa.binary()), pa.array(spreads, pa.binary()), none],
                                             ["id", "size", "key", "data", "spread", "part"])
            kind = batch.column("id").type
        if seen:
            parts = [x.tobytes() for x in np.split(counts, SKETCH_PARTS)]
            none = pa.nulls(SKETCH_PARTS, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(SKETCH_PARTS, kind), none, none, pa.array(parts, pa.binary()),
                                              pa.nulls(SKETCH_PARTS, pa.binary()), pa.array(range(SKETCH_PARTS), pa.int32())],
                                             ["id", "size", "key", "data", "spread", "part"])
    return run


def _sketch(rows: DataFrame) -> np.ndarray:
    """How many sets have n-grams of each hash bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(data.as_buffer(), np.uint32).astype(np.int64)
        for part, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "data": [total.tobytes()]})

    found = rows.where("part is not null").select("part", "data").repartition(SKETCH_PARTS, "part").mapInArrow(
        add, "part int, data binary").collect()
    return np.concatenate([np.frombuffer(x.data, np.int64) for x in sorted(found)]) if found else np.zeros(SKETCH, np.int64)


#: One entry of a prefix: the n-gram, its set, the set's size and the n-gram's place in it.
ENTRY = np.dtype([("hash", "<u8"), ("key", "<i8"), ("size", "<i4"), ("at", "<i4")])


def _prefixes(shared, buckets: int, percent: int):
    """The first n-grams of every set, rare first, packed by bucket of their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in _slices(batches, 2000):
            found = []
            for key, data in zip(batch.column("key").to_pylist(), batch.column("data"), strict=True):
                own = _unpack(data.as_buffer())
                n = len(own) + percent * len(own) // -100 + 1
                order = np.lexsort((own, often[own.astype(np.int64) % SKETCH]))[:n]
                entries = np.empty(n, ENTRY)
                entries["hash"], entries["key"], entries["size"], entries["at"] = own[order], key, len(own), np.arange(n)
                found.append(entries)
            if found:
                entries = np.concatenate(found)
                bucket = (entries["hash"] >> np.uint64(20)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(names, pa.int64()),
                    "entries": [x.tobytes() for x in np.split(entries[order], starts[1:])]})
    return run


def _fit(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of entries of one n-gram can be similar by length and position."""
    x, y = a["size"].astype(np.int64), b["size"].astype(np.int64)
    return (100 * np.minimum(x, y) >= percent * np.maximum(x, y)) & (
        np.minimum(x - a["at"], y - b["at"]) >= least_overlap(x, y, percent))


def _lists(percent: int):
    """Candidates: pairs of sets that share an n-gram of their prefixes, and all members where it is shared by many."""
    def run(group: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x.as_buffer(), ENTRY) for x in group.column("entries")])
        entries = entries[np.lexsort((entries["key"], entries["hash"]))]
        other = entries["hash"][1:] != entries["hash"][:-1]
        entries = entries[np.r_[True, other | (entries["key"][1:] != entries["key"][:-1])]]  # equal sets of several tasks
        starts = np.flatnonzero(np.r_[True, entries["hash"][1:] != entries["hash"][:-1]])
        counts = np.diff(np.r_[starts, len(entries)])
        pairs, lists = [], {}
        for count in np.unique(counts[counts > 1]).tolist():
            first = starts[counts == count]
            if count <= FEW:
                for i, j in zip(*np.triu_indices(count, 1), strict=True):
                    a, b = entries[first + i], entries[first + j]
                    fit = _fit(a, b, percent)
                    pairs.append(np.stack([a["key"][fit], b["key"][fit]], 1))
            else:
                members = (entries["key"][at:at + count] for at in first)
                lists.update((x.tobytes(), x) for x in members)
        found = [*(np.unique(np.concatenate(pairs), axis=0) if pairs else []), *lists.values()]
        names = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) for x in found]
        return pa.table({"list": pa.array(names, pa.int64()), "members": pa.array(found, pa.list_(pa.int64()))})
    return run


def _similar_spread(percent: int):
    """Keeps pairs whose sets spread alike: the suffix filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, SPREAD).astype(np.int16)
                    for x in ("spread_u", "spread_v"))
            x, y = batch.column("size_u").to_numpy(), batch.column("size_v").to_numpy()
            near = np.abs(a - b).sum(1) <= x + y - 2 * least_overlap(x, y, percent)
            yield batch.select(["u", "v"]).filter(pa.array(near))
    return run


def _involved(members: DataFrame, spark):
    """A filter for rows whose ``key`` may be among the members: exact joins then shuffle little else."""
    at = F.pmod("key", F.lit(FILTER_BITS))
    found = members.groupBy(F.floor(at / BITMAP).alias("part")).agg(F.bitmap_construct_agg(at % BITMAP).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, data in found:
        bits[part * BITMAP // 8:(part + 1) * BITMAP // 8] = np.frombuffer(data, np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("key").to_numpy() % FILTER_BITS
            yield batch.filter(pa.array(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1))
    return run


def connect(keys: list[int], size: np.ndarray, spread: np.ndarray, percent: int, same=None) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect; pairs connected already are not compared.

    ``same(k, other)`` counts the n-grams that two sets share; without it, sets that may be similar count as such.
    """
    order = np.lexsort((keys, size))
    size, spread, group, links = size[order], spread[order].astype(np.int16), np.arange(len(keys)), []
    for k in range(1, len(keys)):
        first = int(np.searchsorted(100 * size[:k], percent * size[k]))
        # Sets nearest in size come first, few at a time: once one of them is linked, all that are connected to it drop out.
        last, step = k, NEAREST
        while last > first:
            at = max(first, last - step)
            others = at + np.flatnonzero(group[at:last] != group[k])
            need = least_overlap(size[others], size[k], percent)
            near = np.abs(spread[others] - spread[k]).sum(1) <= size[others] + size[k] - 2 * need
            for other, least in zip(others[near][::-1].tolist(), need[near][::-1].tolist(), strict=True):
                if group[other] != group[k] and (not same or same(order[k], order[other]) >= least):
                    links.append((keys[order[k]], keys[order[other]]))
                    group[group == group[k]] = group[other]
            last, step = at, BLOCK
    return links


def link_sets(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """``connect`` on whole sets."""
    def same(k: int, other: int) -> int:
        at = np.searchsorted(sets[k], sets[other])
        return np.count_nonzero(sets[k][np.minimum(at, len(sets[k]) - 1)] == sets[other])

    return connect(keys, np.array([len(x) for x in sets]), np.stack([_spread(x) for x in sets]), percent, same)


def _pairs(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"u": pa.array([x[0] for x in links], pa.int64()), "v": pa.array([x[1] for x in links], pa.int64())})


def _candidates(percent: int):
    def run(group: pa.Table) -> pa.Table:
        spread = np.frombuffer(b"".join(group.column("spread").to_pylist()), np.uint8).reshape(-1, SPREAD)
        return _pairs(connect(group.column("key").to_pylist(), group.column("size").to_numpy(), spread, percent))
    return run


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        return _pairs(link_sets(group.column("key").to_pylist(), [_unpack(x.as_buffer()) for x in group.column("data")], percent))
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Rows of ``group``, ``all`` (its size) and ``key``, once for every two blocks of the group to compare."""
    blocks = F.ceil(F.col("all") / BLOCK)
    return (members.withColumn("block", F.pmod(F.xxhash64("key"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key"))


def merged_lists(lists: DataFrame) -> DataFrame:
    """Rows of ``group`` and ``key``: the members of all lists that have the same first member.

    The n-grams of a text that has many near copies give lists that are nearly
    alike. Most of these share their first member, so they are compared once.
    """
    return lists.select(F.col("members")[0].alias("group"), F.explode("members").alias("key")).distinct()


@stored_result("near-duplicates")
def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the smallest id its links reach."""
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _read_sets(words), f"id {kind}, size long, key long, data binary, spread binary, part int"), "near-duplicates")
    shared = spark.sparkContext.broadcast(_sketch(rows))
    sets = rows.where("part is null and data is not null").select("key", "data")
    total = rows.agg(F.sum(F.when(F.col("part").isNull() & F.col("data").isNotNull(), F.col("size")))).first()[0] or 0
    buckets = 64 + total * (100 - percent) // 100 // ENTRIES_PER_BUCKET

    lists = materialize(sets.mapInArrow(_prefixes(shared, buckets, percent), "bucket long, entries binary").groupBy("bucket")
                        .applyInArrow(_lists(percent), "list long, members array<long>"), "near-duplicates")
    lists = lists.dropDuplicates(["list"])
    spreads = materialize(rows.where("spread is not null").select("key", "size", "spread").dropDuplicates(["key"]), "near-duplicates")
    pairs = lists.where(F.size("members") == 2).select(F.col("members")[0].alias("u"), F.col("members")[1].alias("v"))
    for side in "uv":
        pairs = pairs.join(spreads.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"),
                                          F.col("spread").alias(f"spread_{side}")), side)
    alike = materialize(merged_lists(lists.where(F.size("members") > 2)), "near-duplicates")
    many = _blocks(alike.join(alike.groupBy("group").agg(F.count(F.lit(1)).alias("all")), "group"))
    candidates = pairs.mapInArrow(_similar_spread(percent), "u long, v long").unionAll(
        many.join(spreads, "key").groupBy("group", "low", "high").applyInArrow(_candidates(percent), "u long, v long"))

    near = materialize(connected_components(candidates).select(F.col("component").alias("group"), F.col("node").alias("key")), "near-duplicates")
    sizes = near.groupBy("group").agg(F.count(F.lit(1)).alias("all"))
    whole = sets.mapInArrow(_involved(near, spark), "key long, data binary").dropDuplicates(["key"])
    links = (_blocks(near.join(sizes, "group")).join(whole, "key").groupBy("group", "low", "high")
             .applyInArrow(_links(percent), "u long, v long"))

    documents = rows.where("part is null").select("id", "size", "key")
    first = materialize(documents.where("key is not null").groupBy("key").agg(F.min("id").alias("first")).where("first is not null"), "near-duplicates")
    edges = links.join(first.select(F.col("key").alias("u"), F.col("first").alias("a")), "u").join(
        first.select(F.col("key").alias("v"), F.col("first").alias("b")), "v").select(F.col("a").alias("u"), F.col("b").alias("v"))
    classes = connected_components(edges)
    named = first.join(classes, first["first"] == classes["node"], "left").select(
        "key", F.coalesce("component", "first").alias("component"))
    return documents.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose document stays: the smallest id of each class. Rows without an id stay."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    gone = found.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["gone"], "left_anti")
