"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Every document is a leaf. The leaves of a group (a source, say), in the order
of their ids, make a tree in which up to ``ARITY`` neighbours become the
digest of their digests. The groups' roots, in the order of the groups, make
the tree above them in the same way.

* Builders take aligned runs of ``ARITY ** HEIGHT`` leaves, so that each one
  writes a whole subtree, and append every node when it is complete: children
  before their parent. A builder's last node is a leaf for the builders of the
  next stage, until one node is left.
* In such a log the place of a node follows from the sizes of the subtrees
  before it, so proofs read their siblings from the log without an index.

A proof is text with one step per level, up to the root: the siblings' digests
with ``*`` where the own digest belongs, and ``/`` after each step.

Missing ids come first; rows that repeat an id are leaves of their own, in the
order of their digests. Missing groups are a group of their own, the first.
An empty table has no tree and no rows.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.places import number_in_groups
from crashlens.session import materialize

ARITY = 3
HEIGHT = 6
RUN = ARITY ** HEIGHT
DIGEST = 64  # characters
OWN, STEP = "*", "/"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(leaves: int) -> int:
    """How many levels a tree has above its leaves."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height``, in the order in which they are complete. The root is the last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, digest("".join(run)))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def place(level: int, nth: int, leaves: int, height: int) -> int:
    """Where the log of a tree of ``leaves`` has the ``nth`` node of a level: after all subtrees before it and its own."""
    start = nth * ARITY ** level
    own = min(ARITY ** level, leaves - start)
    return (sum(start // ARITY ** k for k in range(height + 1))
            + sum(-(-own // ARITY ** k) for k in range(level + 1)) - 1)


def steps(log: str, leaves: int, height: int) -> list[list[str]]:
    """For every level below the root, the proof's step for each of its nodes."""
    found = []
    for level in range(height):
        places = [place(level, k, leaves, height) * DIGEST for k in range(-(-leaves // ARITY ** level))]
        nodes = [log[at:at + DIGEST] for at in places]
        found.append(["".join(nodes[k - k % ARITY:k]) + OWN + "".join(nodes[k + 1:k - k % ARITY + ARITY]) + STEP
                      for k in range(len(nodes))])
    return found


def fold(proof: str, leaf: str) -> str:
    """The root that follows from a leaf and its proof."""
    for step in proof.split(STEP)[:-1]:
        leaf = digest(step.replace(OWN, leaf))
    return leaf


def _height(size: int) -> int:
    """A builder's height in a tree of ``size`` leaves: all of it, if the tree has no other builder."""
    return HEIGHT if size > RUN else levels(size)


def _height(size: int) -> int:
    """A builder's height in a tree of ``size`` leaves: all of it, if the tree has no other builder."""
    return HEIGHT if size > RUN else levels(size)


def _write(rows: pa.Table) -> pa.Table:
    rows, size = rows.sort_by("nth"), rows.column("size")[0].as_py()
    log = append_log(rows.column("digest").to_pylist(), _height(size))
    return pa.table({"tree": rows.column("tree")[:1], "run": rows.column("run")[:1], "log": ["".join(log)],
                     "size": pa.array([-(-size // RUN)], pa.int64())})


def _read(leaves: pa.Table, builder: pa.Table) -> pa.Table:
    """Every leaf of a builder with its proof: first within the builder's log, then that of the builder itself."""
    leaves = leaves.sort_by("nth")
    height, above = _height(leaves.column("size")[0].as_py()), builder.column("above")[0].as_py()
    found = steps(builder.column("log")[0].as_py(), len(leaves), height)
    proofs = ["".join(own[k // ARITY ** level] for level, own in enumerate(found)) + above for k in range(len(leaves))]
    return (leaves.drop(["size", "run"]).append_column("proof", pa.array(proofs, pa.string()))
            .append_column("subroot", pa.array(builder.column("subroot").to_pylist() * len(leaves), pa.string())))


def _write_logs(leaves: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The leaves and logs of every stage, and each tree's root. Leaves have ``tree``, ``nth``, ``size`` and ``digest``."""
    stages, last = [], F.substring("log", -DIGEST, DIGEST).alias("digest")
    while leaves:
        leaves = leaves.withColumn("run", F.floor(F.col("nth") / RUN))
        logs = materialize(leaves.select("tree", "run", "nth", "size", "digest").groupBy("tree", "run").applyInArrow(
            _write, "tree string, run long, log string, size long"), "merkle")
        stages.append((leaves, logs))
        more = logs.where("size > 1").select("tree", F.col("run").alias("nth"), "size", last)
        leaves = None if more.isEmpty() else more
    roots = reduce(DataFrame.unionByName, [logs.where("size = 1").select("tree", last) for _, logs in stages])
    return stages, roots


def _read_proofs(stages: list[tuple[DataFrame, DataFrame]], trees: DataFrame) -> DataFrame:
    """Adds ``proof`` and ``subroot`` to the leaves of the first stage. ``trees`` has what lies ``above`` each tree."""
    found = None
    for leaves, logs in reversed(stages):
        above = logs.where("size = 1").join(trees, "tree")
        if found:
            higher = found.select("tree", F.col("nth").alias("run"), F.col("proof").alias("above"), "subroot")
            above = above.unionByName(logs.where("size > 1").join(higher, ["tree", "run"]))
        kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in leaves.drop("size", "run").schema)
        found = leaves.groupBy("tree", "run").cogroup(above.groupBy("tree", "run")).applyInArrow(
            _read, f"{kinds} proof string, subroot string")
    return found


def build_manifest(docs: DataFrame, leaf: Column, current: Column | None = None, id_col: str = "doc_id",
                   group_col: str = "source") -> DataFrame:
    """One row per document: the id, ``leaf``, ``subroot`` (its group's), ``root``, ``proof``, ``current``, ``folded_root``.

    ``leaf`` is the digest recorded for a row, see ``leaf_digest``, and
    ``current`` that of the row as it is now. ``folded_root`` follows from the
    latter and the proof: the row is unchanged if it equals ``root``.
    """
    group = F.col(group_col).cast("string")
    rows = materialize(docs.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(id_col).alias("id"),
        leaf.alias("digest"), (leaf if current is None else current).alias("now"))
        .withColumn("now", F.nullif("now", "digest")), "merkle")
    stages, roots = _write_logs(number_in_groups(rows, "tree", [F.col("id").asc_nulls_first(), F.col("digest"), F.col("now")]))

    groups = materialize(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "merkle")
    above, top = _write_logs(number_in_groups(groups, "tree", [F.col("group")]))
    root = next((r.digest for r in top.take(1)), None)
    trees = _read_proofs(above, top.select("tree", F.lit("").alias("above"), F.lit("").alias("subroot"))).select(
        F.col("group").alias("tree"), F.col("proof").alias("above"), F.col("digest").alias("subroot"))

    @F.pandas_udf("string")
    def folded(proofs: pd.Series, leaves: pd.Series) -> pd.Series:
        return pd.Series([fold(*x) for x in zip(proofs, leaves, strict=True)], dtype=object)

    now = F.coalesce("now", "digest")
    return _read_proofs(stages, materialize(trees, "merkle")).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"),
        "proof", now.alias("current"), folded("proof", now).alias("folded_root"))
