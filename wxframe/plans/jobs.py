"""Ready-to-run jobs over a data folder holding the project's Parquet tables.

Each function takes a session and the folder holding ``daily_obs``,
``obs_lines``, ``measurements`` and ``tally_lines`` and returns a lazy
DataFrame of the whole result; the caller picks the action.  Jobs that
write files use a fresh folder under the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.operators import (
    aggregates,
    climate,
    deliveries,
    filters,
    profiles,
    rankings,
    raw_records,
    reports,
    tally,
    trends,
    zones,
)
from wxframe.plans import ingest, percentiles, published_means, sql, station_tables, yearly_reports
from wxframe.session import scratch_path
from wxframe.sources import parsing, tables, yearly_files
from wxframe.sources.yearly_files import current_deliveries


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.daily_obs(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.obs_lines(spark, data_dir)


# ------------------------------------------------------------ row filters

def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.valid_readings(_obs(spark, data_dir))


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.temperature_readings(_obs(spark, data_dir))


def non_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.non_missing_readings(_obs(spark, data_dir))


def sourced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.sourced_readings(_obs(spark, data_dir))


def quality_accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.quality_accepted_readings(_obs(spark, data_dir))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.rejected_readings(_obs(spark, data_dir))


def out_of_year_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.out_of_year_readings(_obs(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.preview_rows(_obs(spark, data_dir))


# ------------------------------------------------------------ quality profiles

def rejection_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rejection_counts_by_year(_obs(spark, data_dir))


def valid_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.valid_counts_by_year(_obs(spark, data_dir))


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.quality_flag_counts(_obs(spark, data_dir))


def source_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.source_flag_counts(_obs(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_readings(_obs(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.conflicting_readings(_obs(spark, data_dir))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.suspect_readings(_obs(spark, data_dir))


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.code_variants(_obs(spark, data_dir))


def inverted_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.inverted_station_days(_obs(spark, data_dir))


# ------------------------------------------------------------ aggregates

def yearly_mean_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.yearly_mean_temps(_obs(spark, data_dir))


def yearly_coldest_tmin(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.yearly_coldest_tmin(_obs(spark, data_dir))


def yearly_hottest_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.yearly_hottest_tmax(_obs(spark, data_dir))


def station_min_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_min_by_year(_obs(spark, data_dir))


def station_tmax_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_tmax_median_by_year(_obs(spark, data_dir))


def station_tmin_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_tmin_median_by_year(_obs(spark, data_dir))


def yearly_distinct_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.yearly_distinct_tmax(_obs(spark, data_dir))


def distinct_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_temperature_readings(_obs(spark, data_dir))


def station_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_year_summary(_obs(spark, data_dir))


def station_all_time_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_all_time_extremes(_obs(spark, data_dir))


def stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.stations_per_year(_obs(spark, data_dir))


def station_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_day_coverage(_obs(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.daily_temperature_range(_obs(spark, data_dir))


def monthly_mean_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.monthly_mean_temps(_obs(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.yearly_summary(_obs(spark, data_dir))


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_coverage_gaps(_obs(spark, data_dir))


def late_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.late_reading_impact(_obs(spark, data_dir))


def measurement_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.measurement_means(tables.measurements(spark, data_dir))


# ------------------------------------------------------------ what is usual, what is not

def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hot_spells(_obs(spark, data_dir))


def climate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.climate_outliers(_obs(spark, data_dir))


def yearly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.yearly_temperature_anomalies(_obs(spark, data_dir))


def station_almanac(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_almanac(_obs(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.station_trends(_obs(spark, data_dir))


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.station_breaks(_obs(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.climate_zones(_obs(spark, data_dir))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of each year and of all, from a new table of monthly summaries."""
    table = scratch_path(spark, "temperature-summaries")
    percentiles.add_to_summaries(_obs(spark, data_dir), table, "stored")
    return percentiles.percentiles(percentiles.read_summaries(spark, table))


# ------------------------------------------------------------ rankings and records

def coldest_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.coldest_stations_by_year(_obs(spark, data_dir))


def hottest_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hottest_stations_by_year(_obs(spark, data_dir))


def hottest_stations_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hottest_stations_by_peak(_obs(spark, data_dir))


def hottest_day_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hottest_day_by_year(_obs(spark, data_dir))


def coldest_day_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.coldest_day_by_year(_obs(spark, data_dir))


def hottest_day_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.hottest_day_ever(_obs(spark, data_dir))


def coldest_day_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.coldest_day_ever(_obs(spark, data_dir))


def heat_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.heat_record_progression(_obs(spark, data_dir))


def cold_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.cold_record_progression(_obs(spark, data_dir))


def record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.record_holders(_obs(spark, data_dir))


# ------------------------------------------------------------ published layouts

def yearly_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_mean_report(_obs(spark, data_dir))


def station_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_ranking_report(_obs(spark, data_dir))


# ------------------------------------------------------------ raw lines (map job)

def year_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_files.year_lines(_lines(spark, data_dir))


def normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records.normalized_records(_lines(spark, data_dir))


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records.field_count_profile(_lines(spark, data_dir))


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records.complete_records(_lines(spark, data_dir))


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records.record_fields(_lines(spark, data_dir))


def date_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records.date_keyed_records(_lines(spark, data_dir))


def malformed_obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every delivery that cannot become observation rows, with why."""
    return parsing.observation_errors(
        _lines(spark, data_dir).select("file_name", "delivered_at", "line"))


def redelivery_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.redelivery_line_changes(_lines(spark, data_dir))


def measurement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example job's load step over the current yearly files."""
    return parsing.parse_measurement_rows(current_deliveries(_lines(spark, data_dir), years=None))


# ------------------------------------------------------------ key counts (reduce job)

def key_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tally.key_count_totals(tables.tally_lines(spark, data_dir))


def bad_tally_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tally.bad_tally_lines(tables.tally_lines(spark, data_dir))


# ------------------------------------------------------------ loading and SQL

def ingest_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current yearly files into a year-partitioned table and read it."""
    out = scratch_path(spark, "observations")
    ingest.ingest_observation_files(_lines(spark, data_dir), out)
    return ingest.read_observation_table(spark, ingest.observations_path(out))


def replace_redelivered_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every delivery of the yearly files to a new load and read it."""
    out = scratch_path(spark, "redelivered")
    ingest.apply_deliveries(spark, _lines(spark, data_dir), out)
    return ingest.read_observation_table(spark, ingest.observations_path(out),
                                         with_delivery=True)


def all_yearly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine yearly reports from one load; list what was written."""
    out = scratch_path(spark, "yearly-reports")
    return yearly_reports.run_yearly_reports(spark, _lines(spark, data_dir), out)


def single_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest-day report alone: its yearly files and the all-time record."""
    return yearly_reports.run_report(spark, _lines(spark, data_dir), scratch_path(spark, "report"))


def published_means_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly means of every delivery of the yearly files, from a new table."""
    table = scratch_path(spark, "published-means")
    published_means.update_published_means(_lines(spark, data_dir), table)
    return published_means.published_means(spark, table)


def station_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned value per station, day and element, written as a table."""
    out = scratch_path(spark, "station-days")
    station_tables.build_station_days(_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/station_days").drop("year")


def station_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading arranged by station, and a list of what that holds."""
    out = scratch_path(spark, "station-histories")
    station_tables.build_station_histories(_lines(spark, data_dir), out)
    return station_tables.list_histories(spark, out)


def sql_over_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly average report run as SQL over the named observation table."""
    return sql.query_observations(spark, _obs(spark, data_dir), sql.YEARLY_AVERAGE_SQL)
