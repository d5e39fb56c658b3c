"""Every query with a SQL form gives the same multiset of rows as that SQL
run in DuckDB, on the sf0.01 tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck_connect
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
)
from wxframe.plans import (
    jobs,
    percentiles,
    published_means,
    sql as sql_plan,
    station_tables,
    yearly_reports,
)
from wxframe.sources import parsing, yearly_files
from wxframe.streaming import alerts

CASES = {
    "hot_spells": (jobs.hot_spells, climate.HOT_SPELLS_SQL),
    "climate_outliers": (jobs.climate_outliers, climate.CLIMATE_OUTLIERS_SQL),
    "yearly_temperature_anomalies": (jobs.yearly_temperature_anomalies,
                                     climate.YEARLY_TEMPERATURE_ANOMALIES_SQL),
    "station_almanac": (jobs.station_almanac, climate.STATION_ALMANAC_SQL),
    "station_trends": (jobs.station_trends, trends.STATION_TRENDS_SQL),
    "temperature_percentiles": (jobs.temperature_percentiles,
                                percentiles.TEMPERATURE_PERCENTILES_SQL),
    "single_report_run": (jobs.single_report_run, yearly_reports.HOTTEST_DAY_REPORT_SQL),
    "published_means_history": (jobs.published_means_history, published_means.PUBLISHED_MEANS_SQL),
    "station_day_table": (jobs.station_day_table, station_tables.STATION_DAYS_SQL),
    "station_histories": (jobs.station_histories, station_tables.STATION_HISTORIES_SQL),
    "record_alerts": (alerts.streaming_record_alerts, alerts.RECORD_ALERTS_SQL),
    "valid_readings": (jobs.valid_readings, filters.VALID_READINGS_SQL),
    "temperature_readings": (jobs.temperature_readings, filters.TEMPERATURE_READINGS_SQL),
    "non_missing_readings": (jobs.non_missing_readings, filters.NON_MISSING_READINGS_SQL),
    "sourced_readings": (jobs.sourced_readings, filters.SOURCED_READINGS_SQL),
    "quality_accepted_readings": (jobs.quality_accepted_readings,
                                  filters.QUALITY_ACCEPTED_READINGS_SQL),
    "rejected_readings": (jobs.rejected_readings, filters.REJECTED_READINGS_SQL),
    "out_of_year_readings": (jobs.out_of_year_readings, filters.OUT_OF_YEAR_READINGS_SQL),
    "rejection_counts_by_year": (jobs.rejection_counts_by_year,
                                 profiles.REJECTION_COUNTS_BY_YEAR_SQL),
    "valid_counts_by_year": (jobs.valid_counts_by_year, profiles.VALID_COUNTS_BY_YEAR_SQL),
    "quality_flag_counts": (jobs.quality_flag_counts, profiles.QUALITY_FLAG_COUNTS_SQL),
    "source_flag_counts": (jobs.source_flag_counts, profiles.SOURCE_FLAG_COUNTS_SQL),
    "duplicate_readings": (jobs.duplicate_readings, profiles.DUPLICATE_READINGS_SQL),
    "conflicting_readings": (jobs.conflicting_readings, profiles.CONFLICTING_READINGS_SQL),
    "year_lines": (jobs.year_lines, yearly_files.YEAR_LINES_SQL),
    "malformed_obs_lines": (jobs.malformed_obs_lines, parsing.MALFORMED_OBS_LINES_SQL),
    "measurement_rows": (jobs.measurement_rows, parsing.MEASUREMENT_ROWS_SQL),
    "ingest_observation_files": (jobs.ingest_observation_files,
                                 parsing.PARSED_CURRENT_OBSERVATIONS_SQL),
    "replace_redelivered_years": (jobs.replace_redelivered_years,
                                  parsing.PARSED_CURRENT_OBSERVATIONS_WITH_DELIVERY_SQL),
    "field_count_profile": (jobs.field_count_profile, raw_records.FIELD_COUNT_PROFILE_SQL),
    "normalized_records": (jobs.normalized_records, raw_records.NORMALIZED_RECORDS_SQL),
    "complete_records": (jobs.complete_records, raw_records.COMPLETE_RECORDS_SQL),
    "record_fields": (jobs.record_fields, raw_records.RECORD_FIELDS_SQL),
    "date_keyed_records": (jobs.date_keyed_records, raw_records.DATE_KEYED_RECORDS_SQL),
    "key_count_totals": (jobs.key_count_totals, tally.KEY_COUNT_TOTALS_SQL),
    "bad_tally_lines": (jobs.bad_tally_lines, tally.BAD_TALLY_LINES_SQL),
    "sql_over_observations": (jobs.sql_over_observations, sql_plan.YEARLY_AVERAGE_SQL
                              .replace("observations", "daily_obs")),
    "station_year_summary": (jobs.station_year_summary, aggregates.STATION_YEAR_SUMMARY_SQL),
    "station_all_time_extremes": (jobs.station_all_time_extremes,
                                  aggregates.STATION_ALL_TIME_EXTREMES_SQL),
    "stations_per_year": (jobs.stations_per_year, aggregates.STATIONS_PER_YEAR_SQL),
    "daily_temperature_range": (jobs.daily_temperature_range,
                                aggregates.DAILY_TEMPERATURE_RANGE_SQL),
    "monthly_mean_temps": (jobs.monthly_mean_temps, aggregates.MONTHLY_MEAN_TEMPS_SQL),
    "station_day_coverage": (jobs.station_day_coverage, aggregates.STATION_DAY_COVERAGE_SQL),
    "yearly_summary": (jobs.yearly_summary, aggregates.YEARLY_SUMMARY_SQL),
    "station_min_by_year": (jobs.station_min_by_year, aggregates.STATION_MIN_BY_YEAR_SQL),
    "station_tmin_median_by_year": (jobs.station_tmin_median_by_year,
                                    aggregates.STATION_TMIN_MEDIAN_BY_YEAR_SQL),
    "station_tmax_median_by_year": (jobs.station_tmax_median_by_year,
                                    aggregates.STATION_TMAX_MEDIAN_BY_YEAR_SQL),
    "distinct_temperature_readings": (jobs.distinct_temperature_readings,
                                      aggregates.DISTINCT_TEMPERATURE_READINGS_SQL),
    "yearly_mean_temps": (jobs.yearly_mean_temps, aggregates.YEARLY_MEAN_TEMPS_SQL),
    "yearly_coldest_tmin": (jobs.yearly_coldest_tmin, aggregates.YEARLY_COLDEST_TMIN_SQL),
    "yearly_hottest_tmax": (jobs.yearly_hottest_tmax, aggregates.YEARLY_HOTTEST_TMAX_SQL),
    "yearly_distinct_tmax": (jobs.yearly_distinct_tmax, aggregates.YEARLY_DISTINCT_TMAX_SQL),
    "measurement_means": (jobs.measurement_means, aggregates.MEASUREMENT_MEANS_SQL),
    "hottest_day_by_year": (jobs.hottest_day_by_year, rankings.HOTTEST_DAY_BY_YEAR_SQL),
    "coldest_day_by_year": (jobs.coldest_day_by_year, rankings.COLDEST_DAY_BY_YEAR_SQL),
    "hottest_day_ever": (jobs.hottest_day_ever, rankings.HOTTEST_DAY_EVER_SQL),
    "coldest_day_ever": (jobs.coldest_day_ever, rankings.COLDEST_DAY_EVER_SQL),
    "heat_record_progression": (jobs.heat_record_progression,
                                rankings.HEAT_RECORD_PROGRESSION_SQL),
    "cold_record_progression": (jobs.cold_record_progression,
                                rankings.COLD_RECORD_PROGRESSION_SQL),
    "hottest_stations_by_peak": (jobs.hottest_stations_by_peak,
                                 rankings.HOTTEST_STATIONS_BY_PEAK_SQL),
    "hottest_stations_by_year": (jobs.hottest_stations_by_year,
                                 rankings.HOTTEST_STATIONS_BY_YEAR_SQL),
    "coldest_stations_by_year": (jobs.coldest_stations_by_year,
                                 rankings.COLDEST_STATIONS_BY_YEAR_SQL),
    "record_holders": (jobs.record_holders, rankings.RECORD_HOLDERS_SQL),
    "yearly_mean_report": (jobs.yearly_mean_report, reports.YEARLY_MEAN_REPORT_SQL),
    "station_ranking_report": (jobs.station_ranking_report,
                               reports.STATION_RANKING_REPORT_SQL),
    "station_coverage_gaps": (jobs.station_coverage_gaps, aggregates.STATION_COVERAGE_GAPS_SQL),
    "redelivery_line_changes": (jobs.redelivery_line_changes,
                                deliveries.REDELIVERY_LINE_CHANGES_SQL),
    "late_reading_impact": (jobs.late_reading_impact, aggregates.LATE_READING_IMPACT_SQL),
    "suspect_readings": (jobs.suspect_readings, profiles.SUSPECT_READINGS_SQL),
    "code_variants": (jobs.code_variants, profiles.CODE_VARIANTS_SQL),
    "inverted_station_days": (jobs.inverted_station_days, profiles.INVERTED_STATION_DAYS_SQL),
}


@pytest.fixture(scope="module")
def duck_sf001(sf001_dir):
    return duck_connect(sf001_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connect(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001_dir, duck_sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001_dir), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck_odd, sql)
