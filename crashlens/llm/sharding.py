"""Shards of nearly equal size that never split a group of equal texts.

Texts are ordered by a hash and cut into contiguous runs. The ordered atoms
of that order are ranges of the hash, so equal texts always share an atom and
their number is bounded whatever the data size. The smallest capacity for
which the atoms fit into the wanted number of shards is found by binary
search; each trial fills shards greedily in order. No shard exceeds it. Within
that bound, shards are cut where they come nearest to an equal part of what is
left, so that one very large group of equal texts doesn't leave others empty.

Everything is Spark SQL. The search runs over one array of at most ``ATOMS``
sizes; only the cuts, one number per shard, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

ATOM_BITS = 15
ATOMS = 1 << ATOM_BITS
#: Parts of an atom that are numbered apart, so that a text with very many copies is not one task's work.
SPLITS = 16
ROW_OVERHEAD = 8

# sizes: ordered atom sizes. Fills shards up to a capacity and returns how many are used.
_SHARDS_USED = """
aggregate(sizes, struct(1L AS used, 0L AS fill), (a, s) ->
    if(a.fill + s <= {capacity}, struct(a.used AS used, a.fill + s AS fill), struct(a.used + 1L AS used, s AS fill))).used
"""

# Halves the range of possible capacities until one is left. Twice the largest of the mean and
# the largest atom is always enough, since two neighbouring shards together exceed the capacity.
_SMALLEST_CAPACITY = """
aggregate(sequence(1, 63), struct(least_size AS low, 2L * least_size AS high), (r, i) ->
    if(r.low >= r.high, r,
       if({used} <= {shards}, struct(r.low AS low, (r.low + r.high) div 2 AS high),
          struct((r.low + r.high) div 2 + 1L AS low, r.high AS high)))).high
"""

# The size of equal shards when atoms above that size have shards of their own.
_LEVEL = """
aggregate(sequence(1, {shards}), aggregate(sizes, 0L, (t, s) -> t + s) div {shards}, (level, i) ->
    aggregate(sizes, struct(0L AS rest, {shards}L AS free), (a, s) ->
        if(s > level, struct(a.rest AS rest, a.free - 1L AS free), struct(a.rest + s AS rest, a.free AS free)),
        a -> a.rest div a.free))
"""

# Fills shards from the end: the atoms from the k-th of these on fit into k shards.
_LAST = """
aggregate(reverse(all), struct(0L AS fill, 0 AS first, cast(array() AS array<int>) AS begins), (a, x) ->
    if(a.fill + x.size <= {capacity}, struct(a.fill + x.size AS fill, x.atom AS first, a.begins AS begins),
       struct(x.size AS fill, x.atom AS first, array_append(a.begins, a.first) AS begins))).begins
"""

# The atoms at which a new shard begins. ``small`` is what a shard holds besides atoms above the level,
# ``rest`` all that is not in closed shards, and ``free`` the number of shards for it.
_CUTS = """
aggregate(all, struct(0L AS fill, 0L AS small, false AS large, {rest}L AS rest, {free}L AS free, cast(array() AS array<int>) AS cuts), (a, x) ->
    if(a.fill > 0 and (a.fill + x.size > {capacity} or (
           ({shards} - 1 - size(a.cuts) > size({last}) or coalesce(x.atom >= get({last}, {shards} - 2 - size(a.cuts)), false))
           and (a.large or x.size > {level} or (2L * a.fill + x.size) * a.free > 2L * a.rest))),
       struct(x.size AS fill, if(x.size > {level}, 0L, x.size) AS small, x.size > {level} AS large, a.rest - a.small AS rest,
              if(a.large, a.free, greatest(a.free - 1L, 1L)) AS free, array_append(a.cuts, x.atom) AS cuts),
       struct(a.fill + x.size AS fill, a.small + if(x.size > {level}, 0L, x.size) AS small, a.large or x.size > {level} AS large,
              a.rest AS rest, a.free AS free, a.cuts AS cuts))).cuts
"""


def minimax_cuts(atoms: DataFrame, shards: int) -> list[int]:
    """Where to cut ordered atoms so that the largest of at most ``shards`` runs is as small as possible, and the others near equal.

    ``atoms`` has ``atom`` (int, the order) and ``size`` (long, above 0), a bounded number of rows.
    Returns the atoms that begin the second and later runs.
    """
    row = materialize(atoms.groupBy().agg(F.sort_array(F.collect_list(F.struct("atom", "size"))).alias("all"))
                      .withColumn("sizes", F.col("all.size"))
                      .withColumn("least_size", F.expr(
                          f"greatest(array_max(sizes), aggregate(sizes, 0L, (t, s) -> t + s) div {shards})")), "shards")
    used = _SHARDS_USED.format(capacity="(r.low + r.high) div 2")
    capacity = row.select(F.expr(_SMALLEST_CAPACITY.format(used=used, shards=shards))).first()[0]
    if capacity is None:
        return []
    # Results are put in as numbers: as expressions they would be searched anew for every atom.
    level, last = row.select(F.expr(_LEVEL.format(shards=shards)), F.expr(_LAST.format(capacity=capacity))).first()
    rest, large = row.select(F.expr(f"aggregate(sizes, 0L, (t, s) -> t + if(s > {level}, 0L, s))"),
                             F.expr(f"size(filter(sizes, s -> s > {level}))")).first()
    return row.select(F.expr(_CUTS.format(
        capacity=capacity, shards=shards, level=level, rest=rest, free=max(shards - large, 1),
        last=f"cast(array({', '.join(map(str, last))}) AS array<int>)"))).first()[0]


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document and its place there.

    Columns: the id, ``size`` (bytes of the text in UTF-8 and ``ROW_OVERHEAD``),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).
    A missing text counts as empty. Repeated rows are separate rows of one group.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS).cast("int").alias("atom"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SPLITS)).cast("int").alias("split")), "shards")
    cells = materialize(rows.groupBy("atom", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")), "shards")
    cuts = minimax_cuts(cells.groupBy("atom").agg(F.sum("size").alias("size")), shards)
    shard = sum((F.col("atom") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    before = Window.partitionBy("shard").orderBy("atom", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("shard", shard).select(
        "atom", "split", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("atom", "split").orderBy("id", "crc", "size"))
    return (rows.withColumn("place", place).join(starts, ["atom", "split"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot")))
