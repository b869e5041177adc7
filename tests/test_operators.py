"""Operators checked against brute force and against each other."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import units
from crashlens import jobs
from crashlens.operators import (
    dedup_rows,
    dedup_table,
    desc_then_key,
    duplicate_report,
    joined_row_counts,
    rank_band,
    top_per_group,
)
from crashlens.operators.components import connected_components, star_edges
from crashlens.operators.dedup import split_repeated
from crashlens.operators.sampling import sample_groups
from crashlens.plans.profiles import duplicate_rows_report
from crashlens.session import materialize, stored_result
from crashlens.sources.catalog import CrashTables

keys = st.integers(min_value=1, max_value=4)
labels = st.sampled_from(["a", "b", None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.tuples(keys, labels), max_size=12),
       right=st.lists(st.tuples(keys, labels), max_size=12))
def test_joined_row_counts_equal_a_real_join(spark, left, right):
    lf = spark.createDataFrame(left, "k int, a string")
    rf = spark.createDataFrame(right, "k int, b string")
    expected = {}
    for k1, a in left:
        for k2, b in right:
            if k1 == k2:
                expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r["a"], r["b"]): r["n"] for r in
           joined_row_counts([(lf, ["a"]), (rf, ["b"])], on=["k"], name="n").collect()}
    assert got == expected


def test_chained_weighted_counts_equal_a_three_way_join(spark):
    a = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1)], "c int, u int, p int")
    b = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 2, 1), (2, 1, 2)], "c int, u int, p int")
    units = spark.createDataFrame([(1, 1, "X"), (1, 1, "Y"), (1, 2, "X"), (2, 1, "Z")], "c int, u int, m string")
    first = joined_row_counts([(a, []), (b, [])], on=["c", "u", "p"], name="w", keep=["c", "u"])
    got = {r["m"]: r["n"] for r in
           joined_row_counts([(first, [], "w"), (units, ["m"])], on=["c", "u"], name="n").collect()}
    brute = (a.join(b, ["c", "u", "p"]).join(units, ["c", "u"]).groupBy("m").count().collect())
    assert got == {r["m"]: r["count"] for r in brute}


def test_counts_per_key_are_never_broadcast_whole(spark):
    left, right = (spark.range(100).select((F.col("id") % 9).alias("k"), F.col("id").alias(name)) for name in "ab")
    counts = joined_row_counts([(left, []), (right, ["b"])], on=["k"])
    assert counts.count() == 100
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_rows_are_sorted_by_many_tasks(spark):
    rows = units(spark, [{"CRASH_ID": k % 400, "UNIT_NBR": 1} for k in range(800)] + [{"CRASH_ID": 7, "UNIT_NBR": 1}])
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = duplicate_rows_report(rows).select("CRASH_ID", "copies", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(name, before)
    assert (found[0].CRASH_ID, found[0].copies) == (7, 3) and [r.copies for r in found[1:]] == [2] * 399
    tasks = [r.task for r in found]
    assert max(map(tasks.count, set(tasks))) < 200


def test_dedup_is_idempotent_and_ignores_copies(spark, odd):
    units = CrashTables(spark, odd).raw("units")
    once = dedup_rows(units)
    assert once.count() == dedup_rows(once).count()
    assert dedup_rows(units.unionByName(units)).exceptAll(once).isEmpty()


def test_only_rows_that_may_repeat_are_shuffled_whole(spark, odd):
    units = CrashTables(spark, odd).raw("units")
    once, expected = dedup_table(units, small=0), dedup_rows(units)
    assert once.exceptAll(expected).isEmpty() and expected.exceptAll(once).isEmpty()
    single, repeated = split_repeated(units)
    assert single.count() > 10 * repeated.count() >= 10 * (units.count() - expected.count())
    assert duplicate_report(units, small=0).exceptAll(duplicate_report(units)).isEmpty()
    assert duplicate_report(units, small=0).count() == duplicate_report(units).count() > 0


def test_band_equals_difference_of_two_limits(spark):
    df = spark.createDataFrame([(f"m{i}", i % 7) for i in range(30)], "k string, v bigint")
    order = desc_then_key("v", "k")
    band = [tuple(r) for r in rank_band(df, order, 5, 14).collect()]
    first14 = df.orderBy(*order).limit(14).collect()
    first4 = df.orderBy(*order).limit(4).collect()
    assert band == [tuple(r) for r in first14 if r not in first4]


def test_top_per_group_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("g", "b", 3), ("g", "a", 3), ("g", "c", 1), ("h", "z", 2)],
                               "g string, v string, n bigint")
    assert sorted(tuple(r) for r in top_per_group(df, "g", "v", "n").collect()) == [
        ("g", "a", 3), ("h", "z", 2)]


def test_analyses_do_not_depend_on_copies_or_partitioning(spark, odd, scratch):
    import os
    import shutil

    # A copy of the odd tables with every row of every table delivered twice.
    for name in ["crash_units", "crash_persons", "crash_charges", "crash_damages",
                 "crash_endorsements", "crash_restrictions"]:
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        df.unionByName(df).repartition(7).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    shutil.copy(os.path.join(odd, "extract_archives.parquet"), scratch)
    for name in ["casualty_make_band", "top_ethnicity_by_body_style", "alcohol_zip_codes",
                 "speeding_makes", "female_licence_states", "insured_severe_crash_count"]:
        job = getattr(jobs, name)
        once, twice = job(spark, odd), job(spark, scratch)
        assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty(), name


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_on_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, j) for j in range(101, 130)]
    reversed_chain = [(300 - i, 299 - i) for i in range(20)]
    edges = chain + star + reversed_chain + [(5, 5)]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find([e for e in edges if e[0] != e[1]])


def test_star_edges_never_pair_group_members(spark):
    df = spark.createDataFrame([("V1", c) for c in range(10)] + [("V2", 3), ("V3", 9), (None, 1)],
                               "g string, n bigint")
    edges = star_edges(df, "g", "n").collect()
    assert len(edges) == 9 and {r["v"] for r in edges} == {0}


def test_sampled_crashes_are_whole_and_repeatable(spark, data_dir):
    import os

    units = CrashTables(spark, os.path.join(data_dir, "sf0.01")).clean("units")
    sample = sample_groups(units, "CRASH_ID", 0.2, seed=7)
    again = sample_groups(units, "CRASH_ID", 0.2, seed=7)
    assert sample.exceptAll(again).isEmpty() and again.exceptAll(sample).isEmpty()
    chosen = sample.select("CRASH_ID").distinct()
    assert units.join(chosen, "CRASH_ID", "left_semi").exceptAll(sample).isEmpty()
    crashes = units.select("CRASH_ID").distinct().count()
    picked = chosen.count()
    sd = (crashes * 0.2 * 0.8) ** 0.5
    assert abs(picked - 0.2 * crashes) <= 4 * sd
    other = sample_groups(units, "CRASH_ID", 0.2, seed=8).select("CRASH_ID").distinct()
    assert other.exceptAll(chosen).count() > 0


def test_sample_keeps_nothing_at_zero_and_everything_at_one(spark, small):
    units = CrashTables(spark, small).clean("units")
    assert sample_groups(units, "CRASH_ID", 0.0).count() == 0
    assert sample_groups(units, "CRASH_ID", 1.0).count() == units.count()


def test_preview_rows_are_distinct_clean_rows(spark, odd):
    preview = jobs.units_preview(spark, odd)
    clean = CrashTables(spark, odd).clean("units")
    assert preview.count() == 20
    assert preview.distinct().count() == 20
    assert preview.exceptAll(clean).isEmpty()
    assert preview.where(F.col("CRASH_ID").isNull()).count() == 0


def test_clean_layer_follows_a_changed_delivery(spark, scratch):
    import os
    import time

    path = os.path.join(scratch, "crash_damages.parquet")
    rows = [(1, "NONE"), (1, "NONE"), (2, None)]
    spark.createDataFrame(rows, "CRASH_ID bigint, DAMAGED_PROPERTY string").write.parquet(path)
    tables = CrashTables(spark, paths={"damages": path})
    assert tables.clean("damages").count() == 2
    assert CrashTables(spark, paths={"damages": path}).clean("damages").count() == 2
    time.sleep(1.1)
    more = rows + [(3, "FENCE"), (3, "FENCE"), (4, "POLE")]
    spark.createDataFrame(more, "CRASH_ID bigint, DAMAGED_PROPERTY string").write.mode("overwrite").parquet(path)
    fresh = CrashTables(spark, paths={"damages": path})
    assert fresh.clean("damages").count() == 4
    unstaged = CrashTables(spark, paths={"damages": path}, stage_clean=False).clean("damages")
    assert fresh.clean("damages").exceptAll(unstaged).isEmpty()


def test_numbering_within_groups_matches_the_group_winner(spark):
    from crashlens.operators import number_within_groups

    df = spark.createDataFrame([("g", "b", 3), ("g", "a", 3), ("g", "c", 1), ("h", "z", 2)],
                               "g string, v string, n bigint")
    numbered = number_within_groups(df, ["g"], desc_then_key("n", "v"))
    firsts = sorted(tuple(r) for r in numbered.where("rank = 1").drop("rank").collect())
    assert firsts == sorted(tuple(r) for r in top_per_group(df, "g", "v", "n").select("g", "v", "n").collect())
    assert sorted(r["rank"] for r in numbered.where("g = 'g'").collect()) == [1, 2, 3]


def test_global_numbering_is_consecutive_across_ranges(spark):
    from crashlens.operators import number_rows

    rows = [(f"k{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(5)
    order = desc_then_key("v", "k")
    numbered = number_rows(df, order, parts=7).orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["k"], r["v"]) for r in numbered] == expected
    assert [r["rank"] for r in numbered] == list(range(1, 201))


def test_catalog_with_a_missing_table_still_cleans_the_others(spark, small, scratch):
    import os

    paths = {"units": os.path.join(small, "crash_units.parquet"),
             "persons": os.path.join(scratch, "not_delivered.parquet")}
    tables = CrashTables(spark, paths=paths)
    assert tables.clean("units").count() == CrashTables(spark, small, stage_clean=False).clean("units").count()


def test_published_layers_are_found_in_one_lookup(spark, small):
    from crashlens.sources.catalog import layer_prefix, published_layers, source_signatures

    tables = CrashTables(spark, small, names=["units", "damages"])
    tables.clean("units")
    tables.clean("damages")
    signatures = source_signatures(spark, tables.paths)
    prefixes = {n: layer_prefix(spark, p, signatures[n]) for n, p in tables.paths.items()}
    found = published_layers(spark, prefixes)
    assert set(found) == set(prefixes.values())


def test_catalog_tables_are_queryable_by_name(spark, small):
    from crashlens.sources.catalog import register_views

    tables = CrashTables(spark, small, names=["units", "damages"])
    views = register_views(tables, clean=True, prefix="clean_")
    assert views == ["clean_units", "clean_damages"]
    count = spark.sql("SELECT count(*) AS n FROM clean_units").first()["n"]
    assert count == tables.clean("units").count()


def test_null_profile_lists_columns_of_an_empty_table(spark):
    from crashlens.plans.profiles import column_null_profile

    empty = spark.createDataFrame([], "CRASH_ID bigint, CHARGE string")
    rows = sorted(tuple(r) for r in column_null_profile({"crash_charges": empty}).collect())
    assert rows == [("crash_charges", "CHARGE", 0, 0, 0, 0), ("crash_charges", "CRASH_ID", 0, 0, 0, 0)]


def test_clean_tables_on_every_kind_of_path(spark, small, scratch):
    import os

    expected = CrashTables(spark, small, stage_clean=False).clean("damages").count()
    copy = os.path.join(scratch, "damages")
    spark.read.parquet(os.path.join(small, "crash_damages.parquet")).repartition(3).write.parquet(copy)
    # Relative paths are resolved against the folder in which Spark was started.
    relative = os.path.relpath(copy, spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"))
    for path in (f"file://{copy}", f"file:{copy}", f"{copy}/part-*.parquet", copy, f"{copy}/", relative):
        for _ in range(2):  # the second catalog finds the stored clean table
            assert CrashTables(spark, paths={"damages": path}).clean("damages").count() == expected


def test_unit_cases_hold_each_unit_once(spark):
    import builders
    from crashlens.plans.explore import unit_case_layer

    # Made-up crash records.
    unit, person = {"CRASH_ID": 1, "UNIT_NBR": 1}, {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1}
    codes = "CRASH_ID bigint, UNIT_NBR bigint, {} string"
    layer = unit_case_layer(
        builders.units(spark, [{**unit, "VEH_MAKE_ID": "X "}, {**unit, "VEH_MAKE_ID": "X"}, {**unit, "UNIT_NBR": 2}]),
        builders.persons(spark, [{**person, "PRSN_INJRY_SEV_ID": "KILLED"}, {**person, "PRSN_AGE": "NA"},
                                 {**person, "PRSN_NBR": 2}, {**person, "CRASH_ID": 9}]),
        builders.charges(spark, [{**person, "CHARGE": "A"}, {**person, "CHARGE": "B"}]),
        builders.damages(spark, [{"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"}]),
        spark.createDataFrame([(1, 1, "B"), (1, 1, "A"), (1, 1, None)], codes.format("DRVR_LIC_ENDORS_ID")),
        spark.createDataFrame([], codes.format("DRVR_LIC_RESTRIC_ID")))
    columns = ["UNIT_NBR", "VEH_MAKE_ID", "persons", "killed", "charges", "endorsements", "restrictions", "damage_rows"]
    assert [tuple(r) for r in layer.orderBy("UNIT_NBR").select(columns).collect()] == [
        (1, "X", 2, 1, 2, ["A", "B"], [], 1), (2, None, 0, 0, 0, [], [], 1)]


def test_only_the_stored_result_stays(spark):
    made = []

    @stored_result("kept")
    def inner():
        made.append(materialize(spark.range(5), "dropped"))
        return made[-1].where("id > 1")

    @stored_result("kept")
    def outer():
        made.append(inner())
        return made[-1].where("id > 2")

    result = outer()
    assert sorted(r.id for r in result.collect()) == [3, 4]
    folders = [os.path.dirname(df.inputFiles()[0]).removeprefix("file:") for df in (*made, result)]
    assert [os.path.exists(f) for f in folders] == [False, False, True]
