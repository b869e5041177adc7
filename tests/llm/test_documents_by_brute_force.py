"""What the corpus queries return for whole tables of documents, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import exact_dedup, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def by_id(found) -> dict:
    rows = found.collect()
    result = {r.doc_id: r for r in rows}
    assert len(result) == len(rows)
    return result


def test_strong_secrets(spark, folder, docs):
    found = by_id(queries.document_secrets(spark, folder))
    assert found.keys() == docs.keys()
    for key, doc in docs.items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, group, least)) in enumerate(KINDS.items())
                 for m in pattern.finditer(doc.text or "") if len(m.group(group)) >= least]
        listed, own = [s[2] for s in sorted(spans)], found[key]
        counts = Counter(s.split(":")[0] for s in listed)
        assert (own.n_assign, own.n_access, own.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert own.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(own.spans.split(","))


def test_quality_measures(spark, folder, docs):
    found = by_id(queries.document_quality(spark, folder))
    assert found.keys() == docs.keys()
    for key, doc in docs.items():
        text, own = doc.text or "", found[key]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        assert (own.n_words, own.word_chars, own.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (own.n_dup_lines, own.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert own.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (own.base_failed and own.kept)


@pytest.mark.parametrize("filter_bits", [exact_dedup.MAX_FILTER_BITS, 1 << 10])
def test_groups_of_equal_texts(spark, folder, docs, filter_bits, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", filter_bits)
    groups = defaultdict(list)
    for key, doc in docs.items():
        groups["".join(WORD.findall(doc.text or ""))].append((-len(doc.text or ""), key))
    found = by_id(queries.equal_documents(spark, folder))
    assert found.keys() == docs.keys()
    for text, members in groups.items():
        first = min(members)[1]
        for _, key in members:
            own = found[key]
            assert (own.keep_id, own.group_size, own.kept) == (first, len(members), key == first)
            assert own.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_mix_of_sources(spark, folder, docs):
    size = {key: len(WORD.findall(doc.text or "")) for key, doc in docs.items()}
    held = Counter()
    for key, doc in docs.items():
        held[doc.source] += size[key]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(held.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * held[s]}
        if not over:
            target |= share
            break
        target |= {s: 2.0 * held[s] for s in over}
        left, free = left - sum(2 * held[s] for s in over), free - over
    found, taken = by_id(queries.document_mix(spark, folder)), Counter()
    assert found.keys() == docs.keys()
    for key, own in found.items():
        source = docs[key].source
        taken[source] += own.taken
        assert (own.size, own.source_size) == (size[key], held[source]) and 0 <= own.taken <= 2 * own.size
        assert math.isclose(own.target, target[source], rel_tol=1e-9, abs_tol=1e-6)
    assert all(abs(taken[s] - target[s]) <= max(3, target[s] / 100) for s in order)


def test_packed_pieces(spark, folder, docs):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.document_packing(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == docs.keys()
    for key, doc in docs.items():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[key], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_scores_by_counts_alone(spark, folder, docs):
    def tokens(text: str | None) -> list[str | None]:
        return [*WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")), None]

    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in docs}
    counts = Counter(t for key, doc in docs.items() if not held_out[key] for t in tokens(doc.text))
    total = sum(counts.values())
    found = by_id(queries.document_scores(spark, folder))
    assert found.keys() == docs.keys()
    for key, doc in docs.items():
        own, said = found[key], tokens(doc.text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in said)
        assert (own.held_out, own.n_tokens, own.n_known, own.train_tokens) == (held_out[key], len(said), sum(t in counts for t in said), total)
        assert math.isclose(own.base_score, base, rel_tol=1e-9) and own.score < 0


def test_shards_of_equal_bytes(spark, folder, docs):
    found = by_id(queries.document_shards(spark, folder))
    assert found.keys() == docs.keys()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for key, doc in docs.items():
        own, data = found[key], (doc.text or "").encode()
        assert (own.size, own.text_crc32, own.law) == (len(data) + 8, zlib.crc32(data), "bytes")
        slots[own.shard].append(own.slot)
        shard_of[data].add(own.shard)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())


def test_languages_of_held_out_documents(spark, folder, docs):
    found = by_id(queries.document_languages(spark, folder))
    assert found.keys() == docs.keys()
    learnt = {d.lang for key, d in docs.items() if d.lang is not None and zlib.crc32(str(key).encode()) % 5}
    judged = []
    for key, doc in docs.items():
        own, blank = found[key], not any(map(str.isalpha, doc.text or ""))
        assert own.held_out == (zlib.crc32(str(key).encode()) % 5 == 0) and 0 <= own.score <= 1
        assert own.lang_pred == "und" if blank else own.lang_pred in learnt
        if own.held_out and doc.lang in learnt and not blank:
            judged.append(own.lang_pred == doc.lang)
    assert np.mean(judged) > 0.9
