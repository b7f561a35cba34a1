"""Batch jobs over a folder of stored raw tables.

Each job takes a SparkSession and the folder holding ``race_results``,
``late_results`` and ``country_codes`` (Parquet), and returns a DataFrame.
Jobs that build a table or view publish it under its name in the catalog (see
``warehouse``), in place of the version before, and return it. Questions and
audits read the published tables, which are built anew only after the input
files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.operators import (
    audits,
    cleaning,
    diagnostics,
    distributions,
    identities,
    parsing,
    profiling,
    reports,
    standings,
)
from racelake.operators.star import Star
from racelake.plans.staging import stage, staged_for_block
from racelake.plans.totals import add_to_totals, start_totals, totals_at_every_level
from racelake.plans.warehouse import Warehouse, publish_tables
from racelake.settings import CLEAN_COLUMNS, RAW_RESULT_COLUMNS
from racelake.sources import csv_text
from racelake.sources.tables import RESULT_TABLES, read_countries, read_results, read_table

# The large race series of the results source; the default event for the
# single-event lookups.
DEFAULT_EVENT_NAME = "Grand Ridge Ultra (VHZ)"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_results(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read("silver.clean_results")


def _star(spark: SparkSession, folder: str) -> Star:
    return Warehouse(spark, folder).star()


# ------------------------------------------------------------ parse and clean


def parse_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with typed length, performance, type, speed, age, start date and keys."""
    return parsing.parse_results(_raw(spark, folder).select(*RAW_RESULT_COLUMNS))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The row-content keys (athlete, event, result, date) of every landed row."""
    return parsing.surrogate_keys(_raw(spark, folder))


def clean_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the cleaned wide results table."""
    return Warehouse(spark, folder).write("silver.clean_results")


def rejected_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every dropped row with the first cleaning rule it fails."""
    return stage(cleaning.rejected_results(_raw(spark, folder)), "rejected_results")


# ---------------------------------------------------------------- star tables


def publish_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored table under its name, and list them with comment and size."""
    return publish_tables(Warehouse(spark, folder))


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the country dimension (hashed key per lookup row)."""
    return Warehouse(spark, folder).write("gold.dim_country")


def build_dim_event(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the event dimension (latest attributes per event)."""
    return Warehouse(spark, folder).write("gold.dim_event")


def build_dim_athlete(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the athlete dimension (latest attributes per athlete)."""
    return Warehouse(spark, folder).write("gold.dim_athlete")


def build_fct_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the results fact (five keys, four measures)."""
    return Warehouse(spark, folder).write("gold.fct_results")


# ---------------------------------------------------------------------- views


def view_distance_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return finishers and hours of distance races by country and length."""
    return Warehouse(spark, folder).write("gold.view_distance_top_countries")


def view_distance_age_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return runners, hours and speed of distance races by age and length."""
    return Warehouse(spark, folder).write("gold.view_distance_age_performance")


def view_duration_country_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return runners and distances of time-limited races by country and limit."""
    return Warehouse(spark, folder).write("gold.view_duration_country_avg")


def view_duration_top_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the 200 longest distances of time-limited races."""
    return Warehouse(spark, folder).write("gold.view_duration_top_distance")


# ------------------------------------------------------------------ questions


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Results, athletes, events and countries represented, as one row."""
    return reports.headline_kpis(_star(spark, folder))


def finishers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Results per calendar year."""
    return reports.finishers_per_year(_star(spark, folder))


def finish_time_for_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Finishers, mean and fastest hours of 100 km races."""
    return reports.finish_time_for_distance(_star(spark, folder), 100, "km")


def finish_time_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and fastest hours of 50 and 100 length races by unit."""
    return reports.finish_time_by_distance(_star(spark, folder), (50, 100))


def gender_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Men and women over 50 km: finishers, mean hours and speed."""
    return reports.gender_comparison(_star(spark, folder), 50, "km", ("M", "W"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten country name and continent pairs with the most results."""
    return reports.top_countries(_star(spark, folder), 10)


def top_24h_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten longest distances of 24-hour races."""
    return reports.top_24h_athletes(_star(spark, folder), 24, 10)


def event_lookup(spark: SparkSession, folder: str, name: str = DEFAULT_EVENT_NAME) -> DataFrame:
    """The event dimension row of one exact event name."""
    events = Warehouse(spark, folder).read("gold.dim_event")
    return events.where(events.event_name == name)


def event_result_count(
    spark: SparkSession, folder: str, name: str = DEFAULT_EVENT_NAME
) -> DataFrame:
    """Fact rows of one exact event name."""
    return reports.event_result_count(_star(spark, folder), name)


def orphan_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose country key matches no lookup row."""
    return reports.orphan_countries(_star(spark, folder))


def approx_finish_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile hours per race length."""
    return reports.approx_finish_time_quantiles(_star(spark, folder))


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Results, times, distances and athletes by country, year and event type at
    every level: those of the first landings, with the later ones added."""
    first, late = (cleaning.clean_results(read_results(spark, folder, (name,))) for name in RESULT_TABLES)
    start_totals(first)
    add_to_totals(late)
    return totals_at_every_level(spark)


# ------------------------------------------------------------ cleaned audits


def audit_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after cleaning and the share dropped."""
    return audits.audit_row_loss(_raw(spark, folder), _clean(spark, folder))


def audit_units(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per length unit."""
    return audits.audit_units(_clean(spark, folder))


def audit_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event year of the cleaned table."""
    return audits.audit_year_range(_clean(spark, folder))


def audit_performance_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, rows carrying seconds or kilometres."""
    return audits.audit_performance_columns(_clean(spark, folder))


def audit_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each cleaning rule, in cleaned and in parsed rows."""
    parsed = parsing.parse_results(_raw(spark, folder))
    return audits.audit_rule_violations({"clean": _clean(spark, folder), "parsed": parsed})


def audit_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of cleaned speeds."""
    return audits.audit_speed_summary(_clean(spark, folder))


def audit_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names and keys against rows of the cleaned table."""
    return audits.audit_key_cardinality(_clean(spark, folder))


def audit_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Athlete, event and date groups still holding several cleaned rows."""
    return audits.audit_duplicate_groups(_clean(spark, folder))


def audit_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned columns holding NULLs, with their counts."""
    return audits.audit_null_columns(_clean(spark, folder))


def histogram_finish_time(spark: SparkSession, folder: str) -> DataFrame:
    """50 km finish hours in 40 equal-width bins."""
    return distributions.histogram_finish_time(_clean(spark, folder), 50, "km", 40)


def histogram_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned speeds in 60 equal-width bins."""
    return distributions.histogram_speed(_clean(spark, folder), bins=60)


def sample_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 5% sample of cleaned results with a speed."""
    return distributions.sample_speeds(_clean(spark, folder), 0.05, 42)


def approx_distinct_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Results and estimated distinct athletes per country and year."""
    return distributions.approx_distinct_athletes(_clean(spark, folder))


def duplicate_result_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of one athlete, event and date holding several results."""
    return diagnostics.duplicate_result_groups(_clean(spark, folder))


def athlete_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Source athlete ids split into several rebuilt ids."""
    parsed = parsing.parse_results(_raw(spark, folder))
    clean = cleaning.clean_parsed(parsed, keep=("source_athlete_id",))
    return diagnostics.athlete_id_collisions(clean)


def event_length_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose length changed between editions."""
    return diagnostics.event_length_changes(_clean(spark, folder))


def country_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes listed more than once."""
    return diagnostics.country_code_conflicts(read_countries(spark, folder))


# --------------------------------------------------------------- star audits


def audit_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the five star tables."""
    return audits.audit_table_counts(_star(spark, folder))


def audit_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct keys of the keyed dimensions."""
    return audits.audit_grain(_star(spark, folder))


def audit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose event, athlete or country key finds no dimension row."""
    return audits.audit_orphans(_star(spark, folder))


def audit_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Grain and orphan checks of the star schema in one report."""
    return audits.audit_integrity_report(_star(spark, folder))


def audit_orphan_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose date key finds no calendar day."""
    return audits.audit_orphan_dates(_star(spark, folder))


# ----------------------------------------------------------- raw profiling


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw and cleaned tables."""
    return profiling.profile_shape(
        {
            "raw": (_raw(spark, folder), len(RAW_RESULT_COLUMNS)),
            "clean": (_clean(spark, folder), len(CLEAN_COLUMNS)),
        }
    )


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the raw numeric columns."""
    cols = ("year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "source_athlete_id")
    return profiling.profile_describe(_raw(spark, folder), cols)


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every raw column."""
    return profiling.profile_null_counts(_raw(spark, folder))


def profile_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw event names."""
    return profiling.profile_distinct_events(_raw(spark, folder))


def profile_years(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per event year."""
    return profiling.profile_years(_raw(spark, folder))


def profile_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per age from 15 to 100."""
    return profiling.profile_ages(_raw(spark, folder), 15, 100)


def profile_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent raw country codes."""
    return profiling.profile_top_countries(_raw(spark, folder), 20)


def profile_event_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw length texts."""
    return profiling.profile_event_lengths(_raw(spark, folder))


def profile_units(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of raw length units."""
    return profiling.profile_units(_raw(spark, folder))


def profile_performance_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw performances of km and h races."""
    return profiling.profile_performance_formats(_raw(spark, folder), ("km", "h"))


def profile_invalid_performances(spark: SparkSession, folder: str) -> DataFrame:
    """Raw km-race performances that are not clock times."""
    return profiling.profile_invalid_performances(_raw(spark, folder))


def profile_stage_races(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event names the stage-race rule drops."""
    return profiling.profile_stage_races(_raw(spark, folder))


def profile_placeholder_country(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the unknown-country placeholder."""
    return profiling.profile_placeholder_country(_raw(spark, folder))


def profile_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw date texts with their rows."""
    return profiling.profile_event_dates(_raw(spark, folder))


def event_length_loose_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Case- and space-tolerant parse of each distinct length text."""
    return profiling.event_length_loose_parse(_raw(spark, folder))


def landed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: landing time, rows, races and year span."""
    return profiling.landed_file_summary(_raw(spark, folder))


# ------------------------------------------------------- landed file layout


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed CSV file: size in bytes and data records."""
    return csv_text.manifest(read_table(spark, folder, "landing_lines"))


def landing_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed CSV file: header and layout faults before ingest."""
    return csv_text.header_check(read_table(spark, folder, "landing_lines"))


def rejected_results_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per landed file and reason."""
    rejected = cleaning.rejected_results(_raw(spark, folder))
    return diagnostics.rejected_results_summary(rejected)


def event_edition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per race and edition year: results, best and mean performances."""
    return diagnostics.event_edition_summary(_clean(spark, folder))


def athlete_results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete, year and race length: results and best performances."""
    return reports.athlete_results_history(_clean(spark, folder))


def event_course_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return, per race and length, the record performance and who set it."""
    return stage(reports.event_course_records(_clean(spark, folder)), "event_course_records")


# ------------------------------------------------------------ current results


NAMED, UNNAMED = "source_athlete_id is not null", "source_athlete_id is null"


def _valid(spark: SparkSession, folder: str, tables: tuple[str, ...] = RESULT_TABLES, landed: str = "true") -> DataFrame:
    """Parsed rows that pass the cleaning rules, repeats included. ``landed`` is
    a condition on the landed rows; only those that meet it are parsed."""
    return cleaning.apply_row_rules(parsing.parse_results(read_results(spark, folder, tables).where(landed)))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return standings.current_results(_valid(spark, folder, landed=NAMED))


def current_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one result per athlete and race edition, the one landed
    last. The first landings are stored, then the later ones merged into them.
    Rows without a source athlete id are stored apart."""
    stage(_valid(spark, folder, landed=UNNAMED), "results_without_athlete")
    first, late = (_valid(spark, folder, (name,), NAMED) for name in RESULT_TABLES)
    with staged_for_block(standings.current_results(first), "current_results") as stored:
        merged = stage(standings.current_results(late, stored), "current_results")
    return merged.select(*standings.CURRENT_COLUMNS)


def race_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every athlete's place in each race edition and the gap to the winner."""
    return standings.race_rankings(_current(spark, folder))


def course_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Which races run slow or fast for the same athletes."""
    return standings.course_difficulty(_current(spark, folder))


def athlete_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many athletes of each debut year race again in later years."""
    return standings.athlete_retention(_valid(spark, folder))


def event_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Race names that differ only in case or white space, with the main one."""
    return standings.event_name_variants(_clean(spark, folder))


# ------------------------------------------------------------------- athletes


def complete_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Results that lack an athlete's traits, filled in from the athlete's other results."""
    return identities.complete_athletes(_raw(spark, folder))


def schedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes with results in two different races on the same day."""
    return identities.schedule_conflicts(_valid(spark, folder), event_name_variants(spark, folder))
