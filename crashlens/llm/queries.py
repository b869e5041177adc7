"""The corpus operators applied to the tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.chat import rotate_perspectives
from crashlens.llm.exact_dedup import group_equal_texts
from crashlens.llm.importance import resample
from crashlens.llm.language import fit_dictionaries, identify_language
from crashlens.llm.line_frequency import judge_documents
from crashlens.llm.maxent import score_texts
from crashlens.llm.merkle import OWN, STEP, build_manifest, leaf_digest
from crashlens.llm.mixing import mix_sources
from crashlens.llm.ngram_join import near_duplicates
from crashlens.llm.packing import pack_documents
from crashlens.llm.secrets import find_secrets
from crashlens.llm.sharding import shard_documents
from crashlens.llm.simhash import similar_fingerprints


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest and all places found."""
    found = find_secrets(_documents(spark, folder))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda x: x["strong"])), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return group_equal_texts(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes that keep equal texts together."""
    return shard_documents(_documents(spark, folder), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_documents(_documents(spark, folder))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a weighted mix of the sources."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "repeats")


def word_tokenizer() -> str:
    """The tokenizer that packs documents, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(_documents(spark, folder), word_tokenizer(), capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs, held_out = _documents(spark, folder), _held_out(5, 0)
    found = identify_language(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training examples, one from each speaker's view."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: five-word n-grams, 80% or more in common."""
    return near_duplicates(_documents(spark, folder), words=5, percent=80)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of six sevenths of them."""
    docs, held_out = _documents(spark, folder), _held_out(7, 2)
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, checked after every other document lost its line breaks."""
    docs, others = _documents(spark, folder), ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = build_manifest(docs, leaf_digest(*others, "text"), leaf_digest(*others, text))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", OWN + STEP, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of three-word shingles, and its class of fingerprints that differ in three bits or fewer."""
    return similar_fingerprints(_documents(spark, folder), words=3, radius=3)


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for words as benchmark texts have them."""
    return resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=10, seed=2024)
