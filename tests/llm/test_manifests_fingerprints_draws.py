"""Merkle manifests, SimHash classes and importance resampling against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from crashlens.llm import importance, merkle, queries, simhash

FOLDERS = ["sf0.001", "odd"]


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[list[list[tuple]], str]:
    """Each leaf's siblings on its left and right, level by level, and the root."""
    siblings, nodes, level = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for k, own in enumerate(siblings):
            at = k // level
            first = at - at % 3
            own.append((nodes[first:at], nodes[at + 1:first + 3]))
        nodes, level = [sha(nodes[k:k + 3]) for k in range(0, len(nodes), 3)], level * 3
    return siblings, nodes[0]


def folded(siblings: list[tuple], leaf: str) -> str:
    for left, right in siblings:
        leaf = sha([*left, leaf, *right])
    return leaf


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def rows_of(spark, folder: str, table: str = "documents"):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()


def test_manifest_of_documents(spark, folder):
    docs = rows_of(spark, folder)

    def leaf(row, text):
        values = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    sources = sorted({r.source for r in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in docs if r.source == s), key=lambda r: r.doc_id) for s in sources]
    trees = [tree([leaf(r, r.text) for r in group]) for group in groups]
    above, root = tree([subroot for _, subroot in trees])
    want = {}
    for group, (siblings, subroot), higher in zip(groups, trees, above, strict=True):
        for row, own in zip(group, siblings, strict=True):
            lost = row.text is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0
            now = leaf(row, row.text.replace("\n", "") if lost else row.text)
            path = own + higher
            found = folded(path, now)
            want[row.doc_id] = (row.doc_id, leaf(row, row.text), subroot, root,
                                sha(x for left, right in path for x in left + right), found, found == root)
    assert {r.doc_id: tuple(r) for r in queries.document_manifest(spark, folder).collect()} == want


def test_a_group_of_several_builders(spark):
    count = merkle.RUN * 3 + 5
    docs = spark.createDataFrame([(k, f"text {k}", "one") for k in range(count)], "doc_id long, text string, source string")
    found = merkle.build_manifest(docs, merkle.leaf_digest("text")).orderBy("doc_id").collect()
    siblings, root = tree([sha([f"{len(f'text {k}')}:text {k}"]) for k in range(count)])
    assert {(r.subroot, r.root, r.folded_root) for r in found} == {(root, root, root)}
    steps = ["".join("".join(left) + "*" + "".join(right) + "/" for left, right in own) for own in siblings]
    assert [r.proof for r in found] == steps


def test_places_in_a_log_follow_from_subtree_sizes():
    for leaves in range(1, 60):
        height = merkle.levels(leaves)
        nodes = [[str(k) for k in range(leaves)]]
        while len(nodes[-1]) > 1:
            nodes.append([merkle.digest("".join(nodes[-1][k:k + 3])) for k in range(0, len(nodes[-1]), 3)])
        log = merkle.append_log(nodes[0], height)
        assert len(log) == sum(map(len, nodes))
        assert all(log[merkle.place(level, k, leaves, height)] == node for level, own in enumerate(nodes) for k, node in enumerate(own))


def bits(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints: np.ndarray, radius: int) -> list[int]:
    near, group = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, list(range(len(prints)))
    for a in range(len(prints)):
        for b in np.flatnonzero(near[a, :a]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_fingerprints_of_documents(spark, folder):
    docs = sorted(rows_of(spark, folder), key=lambda r: r.doc_id)
    prints = np.array([bits(r.text) for r in docs], np.uint64)
    want = [(r.doc_id, f"{p:016x}", docs[c].doc_id) for r, p, c in zip(docs, prints.tolist(), classes(prints, 3), strict=True)]
    assert sorted(map(tuple, queries.document_fingerprints(spark, folder).collect())) == want


def near_prints() -> np.ndarray:
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2)
    flips = [np.bitwise_or.reduce([np.uint64(1) << pick.integers(0, 64, 40, dtype=np.uint64) for _ in range(k)]) for k in range(1, 6)]
    return np.unique(np.concatenate([base, *(base ^ flip for flip in flips)]))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_planes_give_all_distances(radius):
    prints = near_prints()
    found = np.unpackbits(simhash.within(prints, simhash.planes(prints), radius).view(np.uint8), axis=1, bitorder="little")
    assert (found[:, :len(prints)] == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()


@pytest.mark.parametrize("count", [10, 10**6, 10**10])
def test_near_fingerprints_share_a_key(count):
    prints, choices = near_prints(), simhash.keys(count, 3)
    masks = [np.uint64(sum(((1 << width) - 1) << first for first, width in choice)) for choice in choices]
    apart = prints[:, None] ^ prints[None, :]
    shared = np.logical_or.reduce([apart & mask == 0 for mask in masks])
    assert shared[np.bitwise_count(apart) <= 3].all()


def test_draws_of_documents(spark, folder):
    def buckets(text: str | None) -> list[int]:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    own = {r.doc_id: buckets(r.text) for r in rows_of(spark, folder)}
    s, t = (Counter(b for x in each for b in x) for each in (own.values(), [buckets(r.text) for r in rows_of(spark, folder, "benchmark")]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want = {}
    for doc, found in own.items():
        chance = (int(sha([f"2024:{doc}"])[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in found)
        want[doc] = [doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    eligible = sorted((d for d in own if len(own[d]) >= 20), key=lambda d: (-want[d][3], d))
    for rank, doc in enumerate(eligible[:len(eligible) // 10], 1):
        want[doc][4] = rank
    assert {r.doc_id: list(r) for r in queries.document_resampling(spark, folder).collect()} == want


def test_runs_of_words_stay_within_a_text():
    texts = ["A b c", "", "D é1 f g x", None, "b c"]
    words, own, texts_of = importance.features(texts, 3, 1000)
    split = [(text or "").lower().split() for text in texts]
    want = Counter((k, zlib.crc32(" ".join(x[i:i + n]).encode()) % 1000)
                   for k, x in enumerate(split) for n in (1, 2, 3) for i in range(len(x) - n + 1))
    assert Counter(zip(texts_of.tolist(), own.tolist(), strict=True)) == want and words.tolist() == [3, 0, 5, 0, 2]
