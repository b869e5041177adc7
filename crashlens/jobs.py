"""Ready-to-run jobs: each reads the crash tables of one extract folder and returns a result.

Every job has the signature ``job(spark, folder) -> DataFrame``: ``folder``
holds the extract's tables as ``crash_units.parquet``, ``crash_persons.parquet``
and so on (see ``crashlens.sources.CrashTables``). Jobs that count rows read
clean tables; jobs that only ask which crashes, keys or values exist read the
raw tables, since removing repeated rows cannot change a set and skipping it
saves a full shuffle of every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.sampling import sample_groups
from crashlens.plans import analyses, approximate, as_asked, certainty, deliveries, discovery, explore, layout, models, profiles, report
from crashlens.plans import persons as person_plans
from crashlens.schemas import ARCHIVES_FILE, STUDY_FILES, TABLE_FILES
from crashlens.session import fresh_folder, materialize
from crashlens.sources import sinks
from crashlens.sources.catalog import CrashTables
from crashlens.streaming import streams


def _tables(spark: SparkSession, folder: str, *names: str) -> CrashTables:
    return CrashTables(spark, folder, names=names or None)


# --- The eight standard analyses and their headlines ------------------------------------

def male_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows of males killed in a crash."""
    return analyses.male_fatalities(_tables(spark, folder, "persons").clean("persons"))


def male_fatality_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of male persons killed."""
    return analyses.male_fatality_count(_tables(spark, folder, "persons").clean("persons"))


def two_wheelers(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows of motorcycle body styles."""
    return analyses.two_wheelers(_tables(spark, folder, "units").clean("units"))


def two_wheeler_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of motorcycle-type unit rows."""
    return analyses.two_wheeler_count(_tables(spark, folder, "units").clean("units"))


def female_licence_states(spark: SparkSession, folder: str) -> DataFrame:
    """Female persons per driver licence state."""
    return analyses.female_licence_states(_tables(spark, folder, "persons").clean("persons"))


def top_female_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    """The licence state with most female persons."""
    return analyses.top_female_licence_state(_tables(spark, folder, "persons").clean("persons"))


def casualty_make_band(spark: SparkSession, folder: str) -> DataFrame:
    """Makes ranked 5th to 14th by injuries plus deaths."""
    return analyses.casualty_make_band(_tables(spark, folder, "units").clean("units"))


def casualty_make_band_list(spark: SparkSession, folder: str) -> DataFrame:
    """The 5th to 14th makes as one text."""
    return analyses.casualty_make_band_list(_tables(spark, folder, "units").clean("units"))


def make_casualty_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every make numbered by injuries plus deaths."""
    return analyses.make_casualty_ranking(_tables(spark, folder, "units").clean("units"))


def top_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent ethnicity per body style over crash-level pairs."""
    t = _tables(spark, folder, "persons", "units")
    return analyses.top_ethnicity_by_body_style(t.clean("persons"), t.clean("units"))


def alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Five driver ZIPs with most alcohol-related crash pairs."""
    t = _tables(spark, folder, "persons", "units")
    return analyses.alcohol_zip_codes(t.clean("units"), t.clean("persons"))


def alcohol_zip_list(spark: SparkSession, folder: str) -> DataFrame:
    """The five ZIPs as one text."""
    t = _tables(spark, folder, "persons", "units")
    return analyses.alcohol_zip_list(t.clean("units"), t.clean("persons"))


def insured_severe_no_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Severely damaged insured units paired with no-damage property records."""
    t = _tables(spark, folder, "damages", "units")
    return analyses.insured_severe_no_property_damage(t.clean("units"), t.clean("damages"))


def insured_severe_crash_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes among analysis 7's pairs (existence only: raw tables suffice)."""
    t = _tables(spark, folder, "damages", "units")
    return analyses.insured_severe_crash_count(t.raw("units"), t.raw("damages"))


def insured_severe_any_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 7's crash count accepting three insurance types."""
    t = _tables(spark, folder, "damages", "units")
    return analyses.insured_severe_any_policy(t.raw("units"), t.raw("damages"))


def top_plate_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 most frequent non-numeric plate states."""
    return analyses.top_plate_states(_tables(spark, folder, "units").clean("units"))


def top_vehicle_colours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent colour codes."""
    return analyses.top_vehicle_colours(_tables(spark, folder, "units").clean("units"))


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Top five makes among speeding charges of licensed drivers."""
    t = _tables(spark, folder, "charges", "persons", "units")
    return analyses.speeding_makes(t.clean("charges"), t.clean("persons"), t.clean("units"))


def speeding_make_list(spark: SparkSession, folder: str) -> DataFrame:
    """The five makes as one text."""
    t = _tables(spark, folder, "charges", "persons", "units")
    return analyses.speeding_make_list(t.clean("charges"), t.clean("persons"), t.clean("units"))


# --- The questions as worded ------------------------------------------------------------

def male_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes in which a male person was killed."""
    return as_asked.male_fatal_crashes(_tables(spark, folder, "persons").raw("persons"))


def female_crash_states(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes involving a female person, per real licence state."""
    return as_asked.female_crash_states(_tables(spark, folder, "persons").raw("persons"))


def casualty_make_band_as_asked(spark: SparkSession, folder: str) -> DataFrame:
    """Makes ranked 5th to 15th, missing counters as zero."""
    return as_asked.casualty_make_band_as_asked(_tables(spark, folder, "units").clean("units"))


def body_style_ethnicity_unit_level(spark: SparkSession, folder: str) -> DataFrame:
    """Top ethnicity per body style, persons paired with their own unit."""
    t = _tables(spark, folder, "persons", "units")
    return as_asked.body_style_ethnicity_unit_level(t.clean("persons"), t.clean("units"))


def alcohol_car_crash_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Five ZIPs with most crashes of passenger cars with alcohol as a factor."""
    t = _tables(spark, folder, "persons", "units")
    return as_asked.alcohol_car_crash_zips(t.raw("units"), t.raw("persons"))


def undamaged_property_insured_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes with a severely damaged insured unit and no real property damage."""
    t = _tables(spark, folder, "damages", "units")
    return as_asked.undamaged_property_insured_crashes(t.raw("units"), t.raw("damages"))


def speeding_makes_unit_level(spark: SparkSession, folder: str) -> DataFrame:
    """Top five makes for speeding charges joined to their own person and unit."""
    t = _tables(spark, folder, "charges", "persons", "units")
    return as_asked.speeding_makes_unit_level(t.clean("charges"), t.clean("persons"), t.clean("units"))


# --- Data-quality profiles ----------------------------------------------------------------

def _raw_by_file(t: CrashTables, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {TABLE_FILES[n]: t.raw(n) for n in (names or list(TABLE_FILES))}


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after removing exact repeats, per crash table."""
    t = _tables(spark, folder)
    return profiles.dedup_audit_report(
        {TABLE_FILES[n]: (t.raw(n), t.clean(n)) for n in TABLE_FILES})


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows delivered more than once, with their number of copies."""
    return profiles.duplicate_rows_report(_tables(spark, folder, "units").raw("units"))


def grain_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each table's grain columns identify its clean rows."""
    t = _tables(spark, folder)
    grains = profiles.default_grains()
    return profiles.grain_key_report({
        TABLE_FILES[n]: (t.clean(n), grains[TABLE_FILES[n]])
        for n in ["units", "persons", "charges", "endorsements", "restrictions"]},
        already_clean=True)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, 'NA' and blank counts per table and column, as delivered."""
    return profiles.column_null_profile(_raw_by_file(_tables(spark, folder)))


def units_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every text column of clean units, with its row count."""
    return profiles.units_value_frequencies(_tables(spark, folder, "units").clean("units"))


def alcohol_factor_values(spark: SparkSession, folder: str) -> DataFrame:
    """Contributing-factor texts mentioning alcohol, per factor column."""
    return profiles.factor_values_mentioning(_tables(spark, folder, "units").raw("units"), "ALCOHOL")


def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of dependent tables whose crash has no unit rows."""
    t = _tables(spark, folder)
    dependents = _raw_by_file(t, ["persons", "charges", "damages", "endorsements", "restrictions"])
    return profiles.orphan_rows_report(t.raw("units"), dependents)


def units_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty clean unit rows for inspection."""
    return profiles.preview(_tables(spark, folder, "units").clean("units"), 20)


def clean_units_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed units written as Parquet to a fresh folder under the work folder, read back."""
    target = fresh_folder(spark, "clean_units")
    clean = _tables(spark, folder, "units").clean("units")
    profiles.clean_units_layer(clean, already_clean=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def clean_layer_skipping(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed units laid out for filters on make, body style and plate state; how many files each such filter reads."""
    target, columns = fresh_folder(spark, "units_by_filter"), ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"]
    units = profiles.clean_units_layer(_tables(spark, folder, "units").clean("units"), already_clean=True)
    layout.write_for_skipping(units, columns, target)
    return layout.files_per_filter(spark, target, columns)


def clean_persons_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed persons written as Parquet to a fresh folder under the work folder, read back."""
    target = fresh_folder(spark, "clean_persons")
    clean = _tables(spark, folder, "persons").clean("persons")
    profiles.clean_persons_layer(clean, already_clean=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def persons_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every text column of clean persons, with its row count."""
    return profiles.persons_value_frequencies(_tables(spark, folder, "persons").clean("persons"))


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of columns that identify the clean rows of each table, but for 1%."""
    t = _tables(spark, folder)
    return discovery.candidate_keys({TABLE_FILES[n]: t.clean(n) for n in TABLE_FILES})


def column_inclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values nearly all occur in another column."""
    return discovery.column_inclusions(_raw_by_file(_tables(spark, folder)))


# --- Further questions ---------------------------------------------------------------------

def crash_casualty_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash: units, persons, charges, deaths and injuries."""
    t = _tables(spark, folder, "charges", "persons", "units")
    return explore.crash_casualty_summary(t.clean("units"), t.clean("persons"), t.clean("charges"))


def charge_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Charges per normalised charge text."""
    return explore.charge_text_counts(_tables(spark, folder, "charges").clean("charges"))


def fatal_crash_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges in fatal crashes per normalised charge text."""
    t = _tables(spark, folder, "charges", "persons", "units")
    return explore.fatal_crash_charges(t.clean("charges"), t.raw("units"), t.raw("persons"))


def plate_state_charge_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Plate states ranked by charges filed for their vehicles."""
    t = _tables(spark, folder, "charges", "units")
    return explore.plate_state_charge_ranking(t.clean("charges"), t.clean("units"))


def speeding_driver_licence_types(spark: SparkSession, folder: str) -> DataFrame:
    """Licence types of persons charged with speeding."""
    t = _tables(spark, folder, "charges", "persons")
    return explore.speeding_driver_licence_types(t.raw("persons"), t.raw("charges"))


def restraint_fatality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons killed per restraint use."""
    return explore.restraint_fatality_rates(_tables(spark, folder, "persons").clean("persons"))


def motorcyclist_helmet_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Helmet use and deaths of persons on motorcycle-type units."""
    t = _tables(spark, folder, "persons", "units")
    return explore.motorcyclist_helmet_outcomes(t.raw("persons"), t.raw("units"))


def contributing_factor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Contributing factors by the units listing them."""
    return explore.contributing_factor_ranking(_tables(spark, folder, "units").clean("units"))


def unit_damage_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Units per highest damage level."""
    return explore.unit_damage_levels(_tables(spark, folder, "units").clean("units"))


def death_hour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per hour of day of death."""
    return explore.death_hour_histogram(_tables(spark, folder, "persons").clean("persons"))


def alcohol_positive_by_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    """Alcohol test outcomes per licence state."""
    return explore.alcohol_positive_by_licence_state(_tables(spark, folder, "persons").clean("persons"))


def repeat_vins(spark: SparkSession, folder: str) -> DataFrame:
    """VINs involved in more than one crash."""
    return explore.repeat_vins(_tables(spark, folder, "units").raw("units"))


def licence_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Units per licence endorsement and restriction code."""
    t = _tables(spark, folder, "endorsements", "restrictions")
    return explore.licence_code_counts(t.raw("endorsements"), t.raw("restrictions"))


def makes_without_speeding_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Makes never seen in a crash with a speeding charge."""
    t = _tables(spark, folder, "charges", "units")
    return explore.makes_without_speeding_charges(t.raw("units"), t.raw("charges"))


def police_motorcycle_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    """Ethnicities of person-unit pairs of police motorcycles."""
    t = _tables(spark, folder, "persons", "units")
    return explore.police_motorcycle_ethnicity(t.clean("persons"), t.clean("units"))


def body_style_ethnicity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ethnicities ranked within each body style."""
    t = _tables(spark, folder, "persons", "units")
    return analyses.body_style_ethnicity_ranking(t.clean("persons"), t.clean("units"))


def factor_pair_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Contributing factors that share crashes more or less often than by chance."""
    return explore.factor_pair_associations(_tables(spark, folder, "units").raw("units"))


def unit_case_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unit joined from all six tables, stored as Parquet under the work folder and read back."""
    t = _tables(spark, folder)
    names = ["units", "persons", "charges", "damages", "endorsements", "restrictions"]
    return materialize(explore.unit_case_layer(*map(t.clean, names)), "unit_cases")


def make_rank_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """Every make's rank by casualties, with the ranks it could have had by chance."""
    return certainty.make_rank_certainty(_tables(spark, folder, "units").clean("units"))


def persons_public_release(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Persons without ids and rare combinations of traits, written as Parquet to the new folder ``out`` and read back."""
    out = out or fresh_folder(spark, "public_persons")
    person_plans.persons_public_release(_tables(spark, folder, "persons").raw("persons")).write.parquet(out)
    return spark.read.parquet(out)


# --- Approximate answers and samples ---------------------------------------------------------

def approx_crashes_by_plate_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crashes per plate state."""
    return approximate.approx_crashes_by_plate_state(_tables(spark, folder, "units").raw("units"))


def approx_person_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of person age."""
    return approximate.approx_person_age_quantiles(_tables(spark, folder, "persons").clean("persons"))


def approx_heavy_casualty_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Makes carrying a large share of all casualties."""
    return approximate.heavy_casualty_makes(_tables(spark, folder, "units").clean("units"))


def sampled_crash_units(spark: SparkSession, folder: str) -> DataFrame:
    """All clean unit rows of a 1% sample of crashes (seed 42)."""
    return sample_groups(_tables(spark, folder, "units").clean("units"), "CRASH_ID", 0.01, 42)


# --- Delivered archives ----------------------------------------------------------------------

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, ARCHIVES_FILE + ".parquet"))


def archive_units_scan(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Unit rows of every well-formed line of every archive's units member.

    Malformed lines are kept in ``<store>/quarantined=true``; ``store`` is a
    new folder, by default one under the session's work folder.
    """
    rows, _ = deliveries.archive_units_scan(_archives(spark, folder), store or fresh_folder(spark, "units_scan"))
    return rows


def archive_persons_scan(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Person rows of every well-formed line of every archive's person member, stored as units are."""
    rows, _ = deliveries.archive_persons_scan(_archives(spark, folder), store or fresh_folder(spark, "persons_scan"))
    return rows


def archive_member_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per archive member: data lines, good rows, bad lines."""
    return deliveries.archive_member_audit(_archives(spark, folder))


def archive_delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """New and already delivered unit rows of each archive, in order of arrival."""
    return deliveries.archive_delivery_history(_archives(spark, folder))


def archive_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each units column across all archives."""
    return deliveries.archive_schema_inference(_archives(spark, folder))


def archive_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Units table merged with every archive's unit rows, each distinct row once.

    The merged table is kept in a fresh folder under the session's work
    folder; running the merge again on it adds nothing.
    """
    target = fresh_folder(spark, "merged_units")
    deliveries.merge_archives(spark, target, _archives(spark, folder),
                              base=_tables(spark, folder, "units").raw("units"))
    return deliveries.merged_units(spark, target)


# --- Streams -----------------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = fresh_folder(spark, name)
    return os.path.join(run, "result"), os.path.join(run, "checkpoint")


def stream_units_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Units read as a stream, each distinct row kept once."""
    result, checkpoint = _stream_folders(spark, "units_dedup_stream")
    return streams.units_dedup_stream(spark, _tables(spark, folder, "units").path("units"), result, checkpoint)


def stream_make_casualties(spark: SparkSession, folder: str) -> DataFrame:
    """Running casualty totals per make over a stream of units."""
    result, checkpoint = _stream_folders(spark, "make_casualties_stream")
    return streams.make_casualties_stream(spark, _tables(spark, folder, "units").path("units"), result, checkpoint)


def stream_female_licence_states(spark: SparkSession, folder: str) -> DataFrame:
    """Running female person counts per licence state over a stream of persons."""
    result, checkpoint = _stream_folders(spark, "female_licence_states_stream")
    return streams.female_licence_states_stream(
        spark, _tables(spark, folder, "persons").path("persons"), result, checkpoint)


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Archives ingested as they arrive into the set of distinct delivered unit rows."""
    target, checkpoint = _stream_folders(spark, "archive_ingest_stream")
    return streams.archive_ingest_stream(
        spark, os.path.join(folder, ARCHIVES_FILE + ".parquet"), target, checkpoint)


def archive_overdue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for every archive that didn't come within 30 days of its predecessor, raised as archives arrive."""
    result, checkpoint = _stream_folders(spark, "overdue_archives_stream")
    return streams.overdue_archives_stream(spark, os.path.join(folder, ARCHIVES_FILE + ".parquet"), result, checkpoint)


# --- The crash report and result sinks ---------------------------------------------------------

def crash_report_run(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "csv") -> DataFrame:
    """The eight analyses, each stored in its folder under ``out``; one headline per analysis.

    Running again with the same ``out`` replaces the stored tables. By default
    they go to a new folder under the session's work folder.
    """
    out = out or fresh_folder(spark, "crash_report")
    outputs = {name: os.path.join(out, name) for name in report.ANALYSIS_NAMES}
    return report.run_report(spark, _tables(spark, folder), outputs, fmt)


def extract_report_run(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "csv") -> DataFrame:
    """The analyses that the zipped extracts allow, over the rows of all archives, each stored under ``out``.

    Malformed lines are quarantined as in ``archive_units_scan``.
    """
    out = out or fresh_folder(spark, "extract_report")
    outputs = {name: os.path.join(out, name) for name in report.ANALYSIS_NAMES}
    units, persons = (scan(spark, folder).drop("archive_name") for scan in (archive_units_scan, archive_persons_scan))
    return report.run_extract_report(units, persons, outputs, fmt)


def result_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 3's table written in every supported format and read back."""
    counts = analyses.female_licence_states(_tables(spark, folder, "persons").clean("persons"))
    return sinks.roundtrip(spark, materialize(counts, "licence_states"), fresh_folder(spark, "sink_roundtrip"))


def vin_crash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes linked through shared VINs, grouped into connected components."""
    return explore.vin_crash_components(_tables(spark, folder, "units").raw("units"))


# --- Models --------------------------------------------------------------------------------------

def _study(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Persons and units of the injury study, whose recorded outcomes the models learn from."""
    persons, units = (spark.read.parquet(os.path.join(folder, name + ".parquet")) for name in STUDY_FILES)
    return persons, units


def fatality_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Killed probability of every person of the injury study, also where the outcome is still open."""
    return models.fatality_risk_model(*_study(spark, folder))


def injury_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted injury severity class of every person of the injury study."""
    return models.injury_severity_model(*_study(spark, folder))


def adjusted_death_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of being killed by restraint, ejection, airbag, helmet and alcohol, among like vehicles."""
    return person_plans.adjusted_death_risks(*_study(spark, folder))
