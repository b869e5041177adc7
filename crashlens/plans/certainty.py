"""How sure a ranking is: the ranks that each make could have had by chance.

Crashes are drawn anew with replacement, many times, and the makes ranked each
time. How often a crash is drawn follows a Poisson distribution with mean 1, so
every crash gets its numbers by itself, from a seed and its id: one pass over
the crashes serves all redraws, and the same input gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import counter_or_zero, not_in_values
from crashlens.operators import number_rows
from crashlens.plans import analyses
from crashlens.session import materialize

REDRAWS = 2000
#: Makes whose sums a task holds at once (16 kB each).
MAX_MAKES = 5000


def _redrawn(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"make": pa.array(list(sums), pa.string()), "sums": pa.array(
                [x.tobytes() for x in sums.values()], pa.binary())})

        for batch in batches:
            for crash, makes in zip(batch.column("CRASH_ID").to_pylist(), batch.column("makes").to_pylist(), strict=True):
                drawn = np.random.Generator(np.random.Philox(key=[seed, crash % (1 << 64)])).poisson(1, REDRAWS)
                for own in makes:
                    sums[own["make"]] = sums.get(own["make"], 0) + drawn * own["n"]
                if len(sums) > MAX_MAKES:
                    yield rows()
                    sums.clear()
        yield rows()
    return run


def _added(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in group.column("sums"))
    return pa.table({"make": group.column("make")[:1], "sums": pa.array([total.tolist()], pa.list_(pa.int64()))})


def make_rank_certainty(units: DataFrame, first: int = 5, last: int = 15, seed: int = 42) -> DataFrame:
    """Every make with its rank by casualties, the bounds of the middle 95% of its ranks over redraws of the
    crashes, and ``band_share``, its chance of ranking ``first`` to ``last``."""
    makes = materialize(analyses.make_casualties(units, missing_as_zero=True), "makes")
    harm = counter_or_zero("TOT_INJRY_CNT") + counter_or_zero("DEATH_CNT")
    crashes = (units.where(not_in_values("VEH_MAKE_ID", ["NA"])).groupBy("CRASH_ID", F.col("VEH_MAKE_ID").alias("make"))
               .agg(F.sum(harm).alias("n")).where("n > 0").groupBy("CRASH_ID").agg(F.collect_list(F.struct("make", "n")).alias("makes")))
    sums = crashes.mapInArrow(_redrawn(seed), "make string, sums binary").groupBy("make").applyInArrow(_added, "make string, sums array<bigint>")
    none = F.array_repeat(F.lit(0).cast("bigint"), REDRAWS)
    redrawn = makes.select(F.col("VEH_MAKE_ID").alias("make")).join(sums, "make", "left").select(
        "make", F.posexplode(F.coalesce("sums", none)).alias("redraw", "total"))
    place = F.row_number().over(Window.partitionBy("redraw").orderBy(F.desc("total"), "make"))
    ranks = redrawn.withColumn("place", place).groupBy("make").agg(
        F.percentile("place", F.lit(0.025)).alias("low"), F.percentile("place", F.lit(0.975)).alias("high"),
        F.avg(F.col("place").between(first, last).cast("int")).alias("band_share"))
    ranked = number_rows(makes, analyses.casualty_order())
    return ranked.join(ranks, ranked["VEH_MAKE_ID"] == ranks["make"]).select(
        "VEH_MAKE_ID", "TOT_CASUALTIES", "rank", F.round("low").cast("int").alias("rank_low"),
        F.round("high").cast("int").alias("rank_high"), "band_share")
