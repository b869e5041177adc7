"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.exact_dedup import drop_equal_texts
from crashlens.llm.line_frequency import clean_documents
from crashlens.llm.mixing import mixed_documents
from crashlens.llm.ngram_join import drop_near_duplicates
from crashlens.llm.packing import pack_documents
from crashlens.llm.queries import word_tokenizer
from crashlens.session import materialize


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out poor documents, and from the others the lines that their host repeats everywhere."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_equal_texts(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that every source has its share of the words."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return pack_documents(docs, word_tokenizer(), capacity=2048)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near duplicates", near_copies),
    ("source mix", mix),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
