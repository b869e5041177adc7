"""The crash report: the eight standard analyses run together, stored, and summarised.

The six tables are read by name from a catalog and each is cleaned once:
the catalog stages every clean table as Parquet in the session's shared
checkpoint folder, which cuts its lineage. The eight analyses and their
headlines read the staged files instead of each repeating the scan and the
all-column shuffle of the raw tables, and a lost executor costs a re-read of
files, not a recompute.

Each analysis's detail table is written to its own folder in the configured
format, replacing earlier contents. The eight writes are independent Spark
jobs and are submitted together from a few driver threads, so small ones
do not wait for large ones. The headline of each analysis is then computed
from its stored table, which is small, rather than by running the analysis
again; so headlines and stored tables always agree.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import dedup_table, desc_then_key, joined_values, top_k
from crashlens.plans import analyses
from crashlens.session import materialize
from crashlens.sources.catalog import CrashTables
from crashlens.sources.sinks import read_result, write_result

ANALYSIS_NAMES = ["A1", "A2", "A3", "A4", "A5", "A6", "A7", "A8"]


def clean_tables(tables: CrashTables) -> dict[str, DataFrame]:
    """Every table of the catalog with repeats removed (staged once per delivery)."""
    return {name: tables.clean(name) for name in tables.names}


def report_tables(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The detail table of each analysis, from clean tables."""
    u, p, c, d = clean["units"], clean["persons"], clean["charges"], clean["damages"]
    return {
        "A1": analyses.male_fatalities(p),
        "A2": analyses.two_wheelers(u),
        "A3": analyses.female_licence_states(p),
        "A4": analyses.casualty_make_band(u),
        "A5": analyses.top_ethnicity_by_body_style(p, u),
        "A6": analyses.alcohol_zip_codes(u, p),
        "A7": analyses.insured_severe_no_property_damage(u, d),
        "A8": analyses.speeding_makes(c, p, u),
    }


def stored_headlines(stored: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored analysis: its headline computed from its stored detail table."""
    def answer(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("analysis"), F.col(column).cast("string").alias("answer"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    def top_state(df: DataFrame) -> DataFrame:
        return top_k(df, desc_then_key("count", "DRVR_LIC_STATE_ID"), 1).agg(F.first("DRVR_LIC_STATE_ID").alias("n"))

    def joined(column: str, measure: str, separator: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: joined_values(df, column, desc_then_key(measure, column), separator, "n")

    headlines = {
        "A1": rows,
        "A2": rows,
        "A3": top_state,
        "A4": joined("VEH_MAKE_ID", "TOT_CASUALTIES", ", "),
        "A5": lambda df: df.agg(F.lit(None).alias("n")),
        "A6": joined("DRVR_ZIP", "count", ","),
        "A7": lambda df: df.agg(F.count_distinct("CRASH_ID").alias("n")),
        "A8": joined("VEH_MAKE_ID", "count", ", "),
    }
    return reduce(DataFrame.unionByName, [answer(name, headlines[name](df), "n") for name, df in stored.items()])


def store_tables(details: Mapping[str, DataFrame], outputs: Mapping[str, str], fmt: str,
                 parallel_writes: int = 4) -> dict[str, DataFrame]:
    """Writes each analysis table to its folder, replacing earlier contents, and reads it back."""
    missing = [a for a in details if a not in outputs]
    if missing:
        raise ValueError(f"no output folder for {missing}")
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        writes = [pool.submit(write_result, detail, outputs[name], fmt)
                  for name, detail in details.items()]
        for done in writes:
            done.result()
    return {name: read_result(detail.sparkSession, outputs[name], fmt, detail.schema)
            for name, detail in details.items()}


def run_report(spark: SparkSession, tables: CrashTables, outputs: Mapping[str, str],
               fmt: str = "csv", parallel_writes: int = 4) -> DataFrame:
    """Cleans the six tables, stores each analysis table, returns the headlines.

    ``outputs`` maps A1..A8 to output folders; each is replaced by this run.
    The returned headlines are computed from the stored tables, read back
    with their declared schemas.
    """
    return stored_headlines(store_tables(report_tables(clean_tables(tables)), outputs, fmt, parallel_writes))


def run_extract_report(units: DataFrame, persons: DataFrame, outputs: Mapping[str, str],
                       fmt: str = "csv") -> DataFrame:
    """The analyses that zipped extracts have the columns for, stored and summed up.

    ``units`` and ``persons`` are the rows of all archives, so a row delivered
    twice is removed here. ``outputs`` maps A1, A2, A3, A4 and A6 to folders,
    each replaced by this run. Returns ``analysis``, ``answer`` and
    ``stored_rows``, the length of the stored table.
    """
    u, p = materialize(dedup_table(units), "extract_units"), materialize(dedup_table(persons), "extract_persons")
    stored = store_tables({
        "A1": analyses.male_fatalities(p),
        "A2": analyses.two_wheelers(u),
        "A3": analyses.female_licence_states(p),
        "A4": analyses.casualty_make_band(u),
        "A6": analyses.alcohol_zip_codes(u, p),
    }, outputs, fmt)
    lengths = reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("stored_rows")) for name, df in stored.items()])
    return stored_headlines(stored).join(lengths, "analysis")
