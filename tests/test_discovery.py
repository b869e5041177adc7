"""Keys, inclusions, rank certainty and misspelt texts against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from builders import units

from crashlens import jobs
from crashlens.plans.certainty import make_rank_certainty
from crashlens.schemas import TABLE_FILES


def tables(spark, folder: str) -> dict:
    return {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in TABLE_FILES.values()}


def smallest_keys(columns: list[str], rows: list[tuple]) -> dict[str, int]:
    codes = [np.unique([repr(row[k]) for row in rows], return_inverse=True)[1].astype(np.int64) for k in range(len(columns))]
    found: dict[tuple, int] = {}
    for size in (1, 2, 3):
        for own in combinations(range(len(columns)), size):
            if not any(set(f) <= set(own) for f in found):
                mixed = sum(codes[c] * (len(rows) + 1) ** k for k, c in enumerate(own))
                if 100 * (len(rows) - (n := len(np.unique(mixed)))) <= len(rows):
                    found[own] = n
    return {",".join(columns[c] for c in own): n for own, n in found.items()}


def test_candidate_keys(spark, odd):
    want = set()
    for name, table in tables(spark, odd).items():
        rows = [tuple(r) for r in table.distinct().collect()]
        want |= {(name, key, len(rows), n, n == len(rows)) for key, n in smallest_keys(table.columns, rows).items()}
    assert {tuple(r) for r in jobs.candidate_keys(spark, odd).collect()} == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_column_inclusions(spark, data_dir, scale):
    folder, values = os.path.join(data_dir, scale), {}
    for name, table in tables(spark, folder).items():
        rows = table.collect()
        values |= {(name, c): {str(r[c]) for r in rows} - {"None", "NA"} for c in table.columns}
    want = {(*a, *b, len(x), len(x & y)) for a, x in values.items() for b, y in values.items()
            if a != b and x and 100 * len(x & y) >= 95 * len(x)}
    assert {tuple(r) for r in jobs.column_inclusions(spark, folder).collect()} == want


def test_ranks_by_chance_match_redraws(spark):
    # Made-up makes, some of them close to each other.
    pick = random.Random(4)
    rows = [{"CRASH_ID": k, "UNIT_NBR": n, "VEH_MAKE_ID": f"M{min(int(pick.expovariate(0.2)), 19):02}", "TOT_INJRY_CNT": str(pick.randrange(4))}
            for k in range(400) for n in range(1 + k % 3)] + [{"CRASH_ID": 1, "UNIT_NBR": 9, "VEH_MAKE_ID": "NONE HURT"}]
    found = {r.VEH_MAKE_ID: r for r in make_rank_certainty(units(spark, rows)).collect()}
    names = sorted({r["VEH_MAKE_ID"] for r in rows})
    harm = np.zeros((400, len(names)), int)
    for r in rows:
        harm[r["CRASH_ID"], names.index(r["VEH_MAKE_ID"])] += int(r.get("TOT_INJRY_CNT", 0))
    draws = np.random.default_rng(1).multinomial(400, np.full(400, 1 / 400), 20_000)
    ranks = np.argsort(np.argsort(-(draws @ harm), axis=1, kind="stable"), axis=1) + 1
    order = np.argsort(np.argsort(-harm.sum(0), kind="stable")) + 1
    for k, name in enumerate(names):
        own, got = ranks[:, k], found[name]
        assert (got.TOT_CASUALTIES, got["rank"]) == (harm[:, k].sum(), order[k])
        assert (own < got.rank_low).mean() <= 0.04 and (own <= got.rank_low).mean() >= 0.01
        assert (own > got.rank_high).mean() <= 0.04 and (own >= got.rank_high).mean() >= 0.01
        assert abs(((own >= 5) & (own <= 15)).mean() - got.band_share) < 0.05
    assert sorted(found.values()) == sorted(make_rank_certainty(units(spark, rows).repartition(5)).collect())
