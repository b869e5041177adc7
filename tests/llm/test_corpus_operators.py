"""The corpus operators against brute force, on small tables with odd rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm.chat import rotate_perspectives
from crashlens.llm import importance, merkle, packing, simhash
from crashlens.llm.exact_dedup import drop_equal_texts, group_equal_texts
from crashlens.llm.language import fit_dictionaries, identify_language
from crashlens.llm.line_frequency import clean_documents, judge_documents
from crashlens.llm.maxent import score_texts, sums_by_name
from crashlens.llm.mixing import fit_budget, mix_sources, mixed_documents
from crashlens.llm.ngram_join import drop_near_duplicates, merged_lists, near_duplicates
from crashlens.llm.packing import Plan, WordTokenizer, pack_documents
from crashlens.llm.secrets import find_secrets
from crashlens.llm.sharding import shard_documents

# The last column has a name that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(count))


def change(text: str, at: int) -> str:
    return " ".join("changed" if k == at else word for k, word in enumerate(text.split()))


BASE = words(1, 120)
ROWS = [
    (1, BASE, "xx", "a", "s"), (2, change(BASE, 60), "xx", "a", None), (3, BASE.upper(), "xx", "b", "s"),
    (4, BASE + "  \n", None, "b", "s"), (5, None, "xx", None, "s"), (6, "", "yy", None, "s"),
    (7, words(2, 3), "yy", "a", "s"), (8, words(3, 30_000), "yy", "c", "s"), (9, words(4, 90), "yy", None, "s"),
    (9, words(4, 90), "yy", None, "s"), (None, words(5, 70), None, "c", "s"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "secrets": find_secrets, "similar": near_duplicates, "quality": judge_documents, "equal": group_equal_texts,
    "mix": mix_sources, "packing": lambda d: pack_documents(d, tokenizer()), "shards": shard_documents,
    "scores": lambda d: score_texts(d, d), "language": lambda d: identify_language(d, fit_dictionaries(d)),
    "without copies": drop_equal_texts, "without near copies": drop_near_duplicates, "clean": clean_documents,
    "mixed": mixed_documents, "fingerprints": simhash.similar_fingerprints,
    "manifest": lambda d: merkle.build_manifest(d, merkle.leaf_digest("doc_id", "text")), "draw": lambda d: importance.resample(d, d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["secrets", "similar", "quality", "equal", "mix", "shards", "scores", "language",
                                  "fingerprints", "manifest", "draw"])
def test_every_row_has_a_result(docs, name):
    found = [r.doc_id for r in OPERATORS[name](docs).collect()]
    assert sorted(found, key=str) == sorted((r[0] for r in ROWS), key=str)


def test_equal_texts_keep_the_longest_then_the_first(docs):
    found = {r.doc_id: r for r in group_equal_texts(docs).collect()}
    assert (found[1].keep_id, found[4].keep_id, found[1].group_size, found[1].kept, found[4].kept) == (4, 4, 2, False, True)
    assert found[5].keep_id == found[6].keep_id == 5 and found[3].group_size == 1
    assert found[4].text_sha256 == hashlib.sha256(re.sub(r"\s", "", BASE).encode()).hexdigest()
    left = drop_equal_texts(docs)
    assert left.columns == docs.columns and sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, [2, 3, 4, 5, 7, 8, 9, None]))


def test_lists_of_one_class_are_compared_once(spark):
    lists = spark.createDataFrame([([1, *range(k, 60)],) for k in range(2, 40)] + [([2, 70, 71],)], "members array<long>")
    groups = {r.group: r.n for r in merged_lists(lists).groupBy("group").agg(F.count("key").alias("n")).collect()}
    assert groups == {1: 59, 2: 3}


def test_near_duplicates_match_all_pairs(spark):
    texts = [words(k % 12, 40 + k % 12 * 9) for k in range(60)]
    texts = [change(change(t, 3 * k % 40), 7) if k >= 12 else t for k, t in enumerate(texts)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert 12 <= len(set(group)) < len(texts)


def test_five_equal_words_and_more_of_them_are_linked(spark):
    rows = [(1, "a a a a a"), (2, "a a a a a a"), (3, "a a a a"), (4, "A a\ta a")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_weak_secrets_need_their_complement(spark):
    # All credentials here are invented.
    mixed = "Ab3dEf6hIj9lMn2pQr5t"
    texts = [f"id ann@mail.example.com then {mixed} end", f"only {mixed} here", "only ann@mail.example.com here",
             f"ann@mail.example.com {'x ' * 300}{mixed}", "é password = 'abcdefgh12345678' https://db.example.com/x"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == [("user", 3, 23), ("mixed", 29, 49)]
    assert found[1] == found[2] == found[3] == []
    assert found[4] == [("assign", 2, 30)]


def test_lines_of_many_pages_are_removed(spark):
    menu = "home about contact"
    rows = [(k, f"{menu}\n{words(k, 60)}", "host") for k in range(30)] + [(99, "\n".join([menu] * 30), "host")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert found[0].kept and found[0].words_left == 60 and found[0].n_words == 63
    assert not found[99].kept and found[99].n_dup_lines == 29
    left = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert left == {k: words(k, 60) for k in range(30)}


def test_a_large_family_of_near_copies_keeps_one_whole_document(spark):
    lines = [words(1000 + k, 12) for k in range(20)]
    menu = "home about contact"
    family = [(k, "\n".join(change(line, 5) + str(k) if at == k % 20 else line for at, line in enumerate(lines)), "host")
              for k in range(100)]
    pages = [(100 + k, f"{menu}\n{words(k, 60)}", "host") for k in range(30)]
    docs = spark.createDataFrame(family + pages, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    for stage in (corpus_pipeline.quality, corpus_pipeline.exact_copies, corpus_pipeline.near_copies):
        docs = stage(spark, docs, "")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {0: family[0][1]} | {100 + k: words(k, 60) for k in range(30)}


def test_a_budget_is_met_to_the_word():
    sizes, counts = np.array([3, 50, 77, 410, 999]), np.array([5, 40, 30, 20, 9])
    for budget in (0, 1000, 7777, int(sizes @ counts)):
        taken = fit_budget(sizes, counts, budget, seed=1)
        assert (taken >= 0).all() and (taken <= counts).all() and sizes @ taken == budget


def test_sources_meet_their_targets(spark):
    rows = [(k, words(k, 5 + k % 17), "abc"[k % 3] if k % 5 else None) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    for name in ["a", "b", "c", None]:
        own = [r for r in found if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    assert sum({source[r.doc_id]: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())


def test_packing_plans_place_every_piece_once():
    pick = np.random.default_rng(3)
    for counts in (pick.integers(0, 5, 65), pick.integers(0, 900, 65), np.eye(65, dtype=int)[40] * 7):
        counts[0] = 0
        plan = Plan(counts)
        bins = {}
        runs = sorted(plan.runs)
        for k, (length, first, sequence, each, offset) in enumerate(runs):
            end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
            for nth in range(end - first):
                bins.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
        assert sum(map(len, bins.values())) == counts.sum()
        for pieces in bins.values():
            ends = np.cumsum([0] + [x[1] for x in sorted(pieces)])
            assert [x[0] for x in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
        assert len(bins) <= max(-(-(counts * np.arange(65)).sum() // 64) * 1.12 + 1, counts[33:].sum())


def test_pieces_that_fill_sequences_exactly_waste_no_room():
    counts = np.zeros(65, int)
    counts[[40, 10]] = 64, 128
    assert Plan(counts).sequences == 64


def test_token_ids_equal_those_of_whole_texts():
    texts = ["Mixed CASE, don't! É é", "H\u0331 h\u0331 ΑΣ ½²", "<|ENDOFTEXT|> <|endoftext|>x", "", "mixed case"]
    words = WordTokenizer(tokenizer())
    want = [np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert words.ids(texts) == want == words.ids(texts)


def test_long_documents_are_cut_and_others_are_not(docs):
    pieces = pack_documents(docs.where("doc_id in (1, 8)"), tokenizer(), capacity=2048).collect()
    long = sorted(r.piece for r in pieces if r.doc_id == 8)
    assert long == list(range(len(long))) and len(long) > 10
    assert all(r.length == 2048 for r in pieces if r.doc_id == 8 and r.piece < len(long) - 1)
    assert [r.piece for r in pieces if r.doc_id == 1] == [0]


def test_shards_keep_equal_texts_together(spark):
    docs = spark.createDataFrame([(k, words(k % 300, 5 + k % 300 % 7)) for k in range(900)], "doc_id long, text string")
    found = shard_documents(docs, shards=6).collect()
    sizes = [sum(r.size for r in found if r.shard == k) for k in range(6)]
    assert len({(r.text_crc32, r.shard) for r in found}) == 300 and max(sizes) < 1.1 * sum(sizes) / 6
    for k in range(6):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))


def test_a_very_large_group_leaves_no_shard_empty(spark):
    rows = [(k, words(k, 20)) for k in range(2000)] + [(2000 + k, words(5000, 20)) for k in range(1000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=24).collect()
    sizes = sorted(sum(r.size for r in found if r.shard == k) for k in range(24))
    assert len({r.shard for r in found if r.doc_id >= 2000}) == 1 and sizes[-1] < 1.05 * sum(sizes) / 3
    fair = sum(sizes[:-1]) / 23
    assert sizes[-2] < 1.2 * fair and sizes[1] > 0.8 * fair and sizes[0] > 0


def test_languages_are_told_apart_and_empty_texts_are_not(spark):
    tongues = {"one": "kalo mira tesun velo", "two": "schtrung beiheit grauf einz"}
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choices(tongues[t].split(), k=30)), t) for k in range(40) for t in tongues]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_dictionaries(docs.where("doc_id < 30"))
    got = identify_language(docs.where("doc_id >= 30").select("doc_id", "text"), models).collect()
    want = [r[2] for r in rows if r[0] >= 30]
    assert sorted((r.doc_id, r.lang_pred) for r in got) == sorted(zip([r[0] for r in rows if r[0] >= 30], want, strict=True))
    odd = identify_language(spark.createDataFrame([(1, None), (2, "12 ! 5² ½")], "doc_id long, text string"), models).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 2


def test_few_long_documents_fill_a_dictionary_from_their_whole_texts(spark):
    notice = words(7, 200)
    rows = [(k, f"{notice} {words(100 + k, 5000)}", "rare") for k in range(5)] + [(9, "short text", "rare")]
    model = fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["rare"]
    assert 60_000 < len(model) <= 64_000 and b"short text" in model
    for _, text, _ in rows[:5]:
        assert all(text[at:at + 1000].encode() in model for at in (0, len(text) - 1000))


def test_context_improves_held_out_scores(spark):
    pick = random.Random(6)
    rows = [(k, " ".join(pick.choices(("alpha beta gamma" if k % 2 else "uno due tre").split(), k=80))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs.where("doc_id >= 240"), docs.where("doc_id < 240")).collect()
    assert len(found) == 60 and all(r.n_tokens == r.n_known == 81 and r.train_tokens == 240 * 81 for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_every_speaker_gets_a_view(spark):
    # An invented talk of three people.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hey"), (1, 3, "eve", None), (1, 2, "bob", "hey"), (2, None, None, "x")]
    found = {r.assistant: r for r in rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {"ann", "bob", "eve"}
    for name, row in found.items():
        at, learnt = 0, ""
        for span in row["mask"]:
            learnt += row.text[at:at + span.length] if span.learn else ""
            at += span.length
        assert at == len(row.text) and learnt == {"ann": "hi", "bob": "hey", "eve": ""}[name] + "<|im_end|>"
        assert row.text.count("user name=") == 2 and row.text.count("hey") == 1


def test_messages_without_a_turn_number_fill_rows_of_bounded_length(spark):
    # An invented dialogue: two turns in order, 500 messages without a number and 200 that share one.
    rows = [(1, 0, "ann", "first"), (1, 1, "bob", "second"), *((1, None, "ann", f"late {k}") for k in range(500)),
            *((1, 5, "bob", f"same {k}") for k in range(200))]
    found = [r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
             if r.assistant == "ann"]
    assert max(r.text.count("<|im_end|>") for r in found) <= 128
    said = [m for r in found for m in re.findall(r"\n((?:first|second|late|same)[ \d]*)<", r.text)]
    assert sorted(said) == sorted(r[3] for r in rows)
    assert len({(r.part, r.piece) for r in found}) == len(found)
    assert [r.text.count("<|im_end|>") for r in found if r.piece is None] == [2]


def test_new_words_reach_the_tokenizer_in_small_groups():
    words, sizes = WordTokenizer(tokenizer()), []

    class Noted:
        def __init__(self, own):
            self.own = own

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return self.own.encode_batch_fast(texts, **options)

    text = " ".join(f"w{n}x" for n in range(10_000))
    want = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    words.tokenizer = Noted(words.tokenizer)
    assert words.ids([text]) == [want]
    assert sum(sizes) == 10_000 and max(sizes) <= packing.NEW_WORDS


@pytest.mark.parametrize("different", [1, 40, 30_000])
def test_sums_by_name_equal_plain_sums(different):
    pick = np.random.default_rng(5)
    names, rows = pick.integers(0, different, 500), pick.integers(-9, 9, (500, 4)).astype(np.float32)
    found, sums = sums_by_name(names, rows)
    assert found.tolist() == sorted(set(names.tolist()))
    assert all((rows[names == name].sum(0) == own).all() for name, own in zip(found, sums, strict=True))
