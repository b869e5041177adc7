"""Mixing sources to target weights, to the word.

Every source gets a share of the words by its weight, at most ``max_repeats``
times what it has; what a source can't take is shared among the others. A
source then takes all its documents as often as they fit, and documents for
what is left of its budget. Which ones is a subset-sum problem over sizes:

* the documents of each exact size are counted, so that an instance is as
  large as the number of different sizes, not of documents;
* a seeded share of each size fills most of the budget, and bounded-knapsack
  dynamic programming over the rest of the counts hits what remains;
* a seeded order chooses the documents of each size.

A missing text has size 0. Sources are ordered by code point, a missing source
last. Rows that repeat an id are separate documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import number_rows
from crashlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are chosen in so many parts, so that no part is one task's work alone.
SLOTS = 64


def subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take so that their sum comes as near to ``budget`` from below as can be."""
    reach, steps, full = 1, [], (1 << (budget + 1)) - 1
    for k, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist(), strict=True)):
        part = 1
        while count > 0 and size * part <= budget and not reach >> budget & 1:
            n = min(part, count)
            steps.append((k, n, reach))
            reach |= reach << size * n & full
            count, part = count - n, part * 2
    taken, at = np.zeros(len(sizes), np.int64), reach.bit_length() - 1
    for k, n, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += n
            at -= int(sizes[k]) * n
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """Seeded numbers of documents of each size whose words sum to ``budget`` where that is possible."""
    random, total = np.random.default_rng(seed), int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total) + random.random(len(sizes))).astype(np.int64).clip(0, counts)
    order, rest, room = random.permutation(len(sizes)), budget - int(sizes @ taken), 2 * int(sizes.max())
    for k in order:  # back below the budget with room to choose, then near enough to it
        if rest < room // 2 and sizes[k]:
            n = min(taken[k], -((rest - room // 2) // sizes[k]))
            taken[k], rest = taken[k] - n, rest + n * sizes[k]
    for k in order:
        if rest > room and sizes[k]:
            n = min(counts[k] - taken[k], (rest - room) // sizes[k] + 1)
            taken[k], rest = taken[k] + n, rest - n * sizes[k]
    some = order[sizes[order] > 0]
    taken[some] += subset_sum(sizes[some], (counts - taken)[some], int(rest))
    return taken


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``."""
    ranked = materialize(number_rows(sources, [F.col("source").asc_nulls_last()]).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)), "mixing")
    most, level, capped = F.col("source_size") * max_repeats, 0.0, -1
    while True:
        full = F.col("weight") * level > most
        now = ranked.agg(F.count_if(full).alias("capped"), F.sum(F.when(full, most).otherwise(0)).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("weights"), F.sum("source_size").alias("all")).first()
        if now.capped == capped or not now.weights:
            return ranked.select("source", "source_size", F.least(F.col("weight") * level, most).cast("double").alias("target"))
        capped, level = now.capped, (share * now["all"] - now.given) / now.weights


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: the id, ``size`` (words), ``source_size``, ``target`` of its source, ``repeats``, ``taken``.

    ``repeats`` is how often the mix has the document and ``taken`` the words that makes. Sources weigh
    ``weights`` in turn and together take ``share`` times all words. ``copy`` is a hash of id, source and text.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, source_col, text_col).alias("copy"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("order", F.xxhash64(F.lit(seed), "id", "copy"))
        .withColumn("slot", F.pmod("order", F.lit(SLOTS)).cast("int")), "mixing")
    cells = materialize(rows.groupBy("source", "size", "slot").agg(F.count(F.lit(1)).alias("count")), "mixing")
    targets = materialize(source_targets(
        cells.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")), weights, share, max_repeats), "mixing")
    sizes = cells.groupBy("source", "size").agg(F.sum("count").alias("count"))
    sizes = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["source"], "size", "count", "source_size", "target")

    def choose(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("size", ignore_index=True)
        total, target = int(own.source_size[0]), own.target[0]
        always = int(target // total) if total else 0
        extra = fit_budget(own["size"].to_numpy(), own["count"].to_numpy(), round(target) - always * total, seed) \
            if total and always < max_repeats else np.zeros(len(own), np.int64)
        return own.assign(always=always, extra=extra)[["source", "size", "source_size", "target", "always", "extra"]]

    plan = sizes.groupBy("source").applyInPandas(
        choose, "source string, size long, source_size long, target double, always long, extra long")
    # The parts of a size are used up in order: whole ones, one in part, then none.
    before = F.coalesce(F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = cells.withColumn("before", before).alias("c").join(
        plan.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")) & (F.col("c.size") == F.col("p.size"))).select(
        F.col("c.source").alias("source"), F.col("c.size").alias("size"), "slot", "source_size", "target", "always",
        (F.col("extra") - F.col("before")).alias("wanted"))
    parts = materialize(parts, "mixing")
    nth = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("order", "id"))
    repeats = F.col("always") + (F.col("nth") <= F.col("wanted")).cast("long")
    return (rows.withColumn("nth", nth).alias("r").join(
        parts.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))
        & (F.col("r.slot") == F.col("p.slot")))
        .select(F.col("id").alias(id_col), F.col("r.size").alias("size"), "source_size", "target",
                repeats.alias("repeats"), (repeats * F.col("r.size")).alias("taken"), "copy"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken."""
    chosen = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    repeats = chosen.groupBy("copy").agg(F.max("repeats").alias("repeats")).where("repeats > 0")
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                        F.xxhash64(id_col, source_col, text_col).alias("copy"))
    return whole.join(repeats, "copy").select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")
