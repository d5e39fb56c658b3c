"""Readers and aggregates on a few made-up rows with the expected result written out."""

from __future__ import annotations

import datetime as dt

from wxframe.operators import aggregates, filters, raw_records
from wxframe.schema import OBS_LINES_SCHEMA, OBS_SCHEMA
from wxframe.sources.yearly_files import year_lines

FIRST, SECOND = (dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))

LINES = [
    ("2000.csv", FIRST, "old"), ("2000.csv", SECOND, "new"), ("2000.csv", SECOND, "new"),
    ("2001.csv", FIRST, ""), ("1999.csv", SECOND, "before"), ("2001.csv.bak", SECOND, "copy"),
]

OBSERVATIONS = [
    # station, date, element, value, quality flag, source flag, year of the file
    ("S1", "20000101", "TMAX", 10, "", "0", 2000),
    ("S1", "20000101", "TMAX", 10, "Z", "1", 2000),     # differs in its flags only
    ("S1", "20000101", "TMAX", 12, None, "0", 2000),
    ("S1", "20000101", "TMIN", 10, "", "0", 2000),
    ("S1", "20000101", "TMAX", 10, "", "0", 2001),      # the same day in a later file
    ("S2", "20000102", "TMAX", 30, "X", "0", 2000),     # failed a check
    ("S2", "20000102", "TMAX", -9999, "", "0", 2000),   # missing
    ("S2", "20000102", "tmax", 30, "", "0", 2000),
    ("S2", "20000102", "TMIN", 3, "", "0", 2000),
]


def observations(spark):
    return spark.createDataFrame(
        [(s, d, e, v, "", q, f, "", y) for s, d, e, v, q, f, y in OBSERVATIONS], OBS_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_of_the_current_deliveries(spark):
    lines = spark.createDataFrame(LINES, OBS_LINES_SCHEMA)
    assert rows(year_lines(lines)) == [(2000, "new"), (2000, "new"), (2001, "")]
    assert rows(year_lines(lines, years=None)) == [(1999, "before"), (2000, "new"), (2000, "new"), (2001, "")]


def test_records_are_stripped_and_put_in_upper_case_before_they_are_split(spark):
    lines = spark.createDataFrame([(" \ts1,20000101, tmax ,é\r\n",), ("",), (",",)], "line string")
    assert sorted(r[-1] for r in raw_records.normalized_records(lines).collect()) == [
        [""], ["", ""], ["S1", "20000101", " TMAX ", "É"]]


def test_temperature_rows_keep_every_value_and_flag(spark):
    got = filters.temperature_readings(observations(spark))
    assert sorted((r.station_id, r.element, r.value) for r in got.collect()) == [
        ("S1", "TMAX", 10), ("S1", "TMAX", 10), ("S1", "TMAX", 10), ("S1", "TMAX", 12), ("S1", "TMIN", 10),
        ("S2", "TMAX", -9999), ("S2", "TMAX", 30), ("S2", "TMIN", 3)]


def test_distinct_readings_ignore_flags_but_not_the_file(spark):
    want = [(2000, "TMAX", "S1", "20000101", 10), (2000, "TMAX", "S1", "20000101", 12),
            (2000, "TMIN", "S1", "20000101", 10), (2000, "TMIN", "S2", "20000102", 3),
            (2001, "TMAX", "S1", "20000101", 10)]
    assert rows(aggregates.distinct_readings(observations(spark))) == want
    assert rows(aggregates.distinct_readings(observations(spark), ["TMIN"])) == want[2:4]


def test_summary_of_each_station_and_year(spark):
    got = aggregates.station_year_summary(observations(spark))
    assert sorted((r.year, r.station_id, r.element, r.n_valid, r.min_value, r.max_value, round(r.avg_value, 3))
                  for r in got.collect()) == [
        (2000, "S1", "TMAX", 3, 10, 12, 10.667), (2000, "S1", "TMIN", 1, 10, 10, 10.0),
        (2000, "S2", "TMIN", 1, 3, 3, 3.0), (2001, "S1", "TMAX", 1, 10, 10, 10.0)]


def test_stations_with_valid_readings_in_each_year(spark):
    assert rows(aggregates.stations_per_year(observations(spark))) == [
        (2000, "TMAX", 1), (2000, "TMIN", 2), (2001, "TMAX", 1)]
