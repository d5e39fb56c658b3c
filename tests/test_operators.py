"""Operators on small hand-built observation tables with odd rows: NULL and
'' flags, repeats, lower-case and padded codes, ties and late rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wxframe.operators import aggregates, filters, profiles, rankings, reports
from wxframe.schema import OBS_SCHEMA


def obs(spark, rows):
    """Rows of (station, dt, element, value, q_flag, s_flag, year); other
    columns get fixed filler."""
    full = [(s, dt, el, v, "", q, sf, "", y) for s, dt, el, v, q, sf, y in rows]
    return spark.createDataFrame(full, OBS_SCHEMA)


# Made-up readings shaped like the yearly files.
YEAR_2000 = [
    ("S01", "20000101", "TMAX", 100, "", "0", 2000),
    ("S01", "20000102", "TMAX", 400, "", "0", 2000),
    ("S01", "20000102", "TMAX", 400, "", "0", 2000),   # exact repeat
    ("S01", "20000103", "TMAX", 200, "Z", "0", 2000),
    ("S02", "20000101", "TMAX", 250, "W", "W", 2000),
    ("S02", "20000102", "TMAX", 300, None, "W", 2000),  # NULL quality flag passes
    ("S03", "20000101", "TMAX", 9999, "", "0", 2000),   # sentinel
    ("S03", "20000102", "TMAX", 600, "X", "0", 2000),   # failed quality
    ("S03", "20000103", "TMAX", 610, "", "", 2000),     # no source
    ("S03", "20000103", "TMAX", 615, "", None, 2000),   # no source (NULL)
    ("S03", "20000104", "tmax", 620, "", "0", 2000),    # lower-case element
    ("S03", "20000105", "TMAX ", 630, "", "0", 2000),   # padded element
    ("S03", "20000105", "PRCP", 700, "", "0", 2000),
    ("S01", "20000105", "TMIN", -200, "", "0", 2000),
    ("S02", "20000104", "TMIN", -200, "", "0", 2000),   # tie for coldest
    ("S03", "20000101", "TMIN", -50, "", "0", 2000),
    ("S03", "20000102", "TMIN", -9999, "", "0", 2000),
]
LATER = [
    ("S01", "20010701", "TMAX", 450, "", "0", 2001),
    ("S02", "19991231", "TMAX", 50, "", "0", 2001),     # late reading
    ("S03", "20010101", "TMIN", -200, "", "0", 2001),
    ("S02", "20020701", "TMAX", 450, "", "0", 2002),    # ties the 2001 record
    ("S01", "20020101", "TMIN", 30, "", "0", 2002),
]


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_valid_rows_and_rule_reasons(spark):
    df = obs(spark, YEAR_2000)
    assert filters.valid_readings(df).count() == 12
    assert filters.valid_temperatures(df).count() == 9
    reasons = {(r.station_id, r.dt, r.value): list(r.reasons)
               for r in filters.rejected_readings(df).collect()}
    assert reasons == {
        ("S03", "20000101", 9999): ["missing_value"],
        ("S03", "20000102", 600): ["failed_quality"],
        ("S03", "20000103", 610): ["no_source"],
        ("S03", "20000103", 615): ["no_source"],
        ("S03", "20000102", -9999): ["missing_value"],
    }
    assert filters.quality_accepted_readings(df).where(F.col("q_flag").isNull()).count() == 1


def test_filter_elements_is_exact(spark):
    df = obs(spark, YEAR_2000)
    assert filters.filter_elements(df, ["PRCP"]).count() == 1
    assert filters.filter_elements(df, ["TMAX"]).count() == 10
    assert filters.filter_elements(df, ["tmax", "TMAX "]).count() == 2


def test_yearly_reports(spark):
    df = obs(spark, YEAR_2000 + LATER)
    means = {(r.year, r.element): r.avg_value
             for r in aggregates.yearly_mean_temps(df).collect()}
    assert means == {(2000, "TMAX"): 275.0, (2000, "TMIN"): -150.0,
                     (2001, "TMAX"): 250.0, (2001, "TMIN"): -200.0,
                     (2002, "TMAX"): 450.0, (2002, "TMIN"): 30.0}
    assert collect(aggregates.yearly_coldest_tmin(df), "year", "value") == [
        (2000, -200), (2001, -200), (2002, 30)]
    assert collect(aggregates.yearly_hottest_tmax(df), "year", "value") == [
        (2000, 400), (2001, 450), (2002, 450)]
    assert collect(aggregates.yearly_distinct_tmax(df.where("year = 2000")), "value") == [
        (100,), (200,), (250,), (300,), (400,)]
    report = {r.year: (r.tmax, r.tmin) for r in reports.yearly_mean_report(df).collect()}
    assert report[2000] == (275.0, -150.0)


def test_station_rankings(spark):
    df = obs(spark, YEAR_2000)
    cold = collect(rankings.coldest_stations_by_year(df), "rank", "station_id", "station_temp")
    assert cold == [(1, "S01", -200), (2, "S02", -200), (3, "S03", -50)]
    hot = collect(rankings.hottest_stations_by_year(df), "rank", "station_id", "station_temp")
    assert hot == [(1, "S02", 250), (2, "S01", 100)]   # ranked by lowest TMAX
    peak = collect(rankings.hottest_stations_by_peak(df), "rank", "station_id", "station_temp")
    assert peak == [(1, "S01", 400), (2, "S02", 300)]
    layout = {r.ranking: (r.one, r.two, r.three, r.four, r.five)
              for r in reports.station_ranking_report(df).collect()}
    assert layout == {"coldest": ("S01", "S02", "S03", None, None),
                      "hottest": ("S02", "S01", None, None, None)}


def test_top_k_keeps_five_with_ties_by_station(spark):
    rows = [(f"S{i:02d}", "20000101", "TMIN", -10 if i % 2 else -20, "", "0", 2000)
            for i in range(12)]
    ranked = rankings.coldest_stations_by_year(obs(spark, rows)).orderBy("rank").collect()
    assert [(r.rank, r.station_id) for r in ranked] == [
        (1, "S00"), (2, "S02"), (3, "S04"), (4, "S06"), (5, "S08")]


def test_days_and_records(spark):
    df = obs(spark, YEAR_2000 + LATER)
    assert collect(rankings.coldest_day_by_year(df), "year", "station_id", "dt", "value") == [
        (2000, "S02", "20000104", -200), (2001, "S03", "20010101", -200),
        (2002, "S01", "20020101", 30)]
    assert [tuple(r) for r in rankings.hottest_day_ever(df).collect()] == [
        (2001, "S01", "20010701", 450)]
    assert [tuple(r) for r in rankings.coldest_day_ever(df).collect()] == [
        (2000, "S02", "20000104", -200)]
    assert collect(rankings.heat_record_progression(df), "year", "value") == [
        (2000, 400), (2001, 450)]
    assert collect(rankings.cold_record_progression(df), "year", "value") == [(2000, -200)]
    # a year whose coldest TMIN is above 0 never sets a cold record
    assert rankings.cold_record_progression(df.where("year = 2002")).count() == 0
    # without a seed the first year always counts
    assert collect(rankings.cold_record_progression(df.where("year = 2002"), seed=None),
                   "year", "value") == [(2002, 30)]
    holders = collect(rankings.record_holders(df), "element", "year", "station_id", "value")
    assert holders == [("TMAX", 2001, "S01", 450), ("TMAX", 2002, "S02", 450),
                       ("TMIN", 2000, "S01", -200), ("TMIN", 2000, "S02", -200),
                       ("TMIN", 2001, "S03", -200)]


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows, groups = [], {}
    for g in range(40):
        n = rng.choice([1, 2, 3, 4, 5, 10, 37, 200])
        vals = [rng.randint(-30, 30) for _ in range(n)]
        groups[(2000 + g % 3, f"S{g:02d}")] = vals
        rows += [(f"S{g:02d}", "20000101", "TMAX", v, "", "0", 2000 + g % 3) for v in vals]
    got = {(r.year, r.station_id): r.median_value
           for r in aggregates.station_tmax_median_by_year(obs(spark, rows)).collect()}
    expected = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in groups.items()}
    assert got == expected
    small = [("S1", "d", "TMAX", v, "", "0", 2000) for v in (10, 20, 30, 40)]
    assert aggregates.station_tmax_median_by_year(obs(spark, small)).first().median_value == 20
    approx = aggregates.station_median_by_year(obs(spark, rows), "TMAX", method="approx")
    assert {(r.year, r.station_id): r.median_value for r in approx.collect()} == expected


def test_profiles(spark):
    df = obs(spark, YEAR_2000)
    dup = collect(profiles.duplicate_readings(df), "station_id", "dt", "value", "copies")
    assert dup == [("S01", "20000102", 400, 2)]
    null_vs_blank = obs(spark, [("S9", "d", "TMAX", 1, None, "0", 2000),
                                ("S9", "d", "TMAX", 1, "", "0", 2000)])
    assert profiles.duplicate_readings(null_vs_blank).count() == 0
    conflicts = obs(spark, [("S9", "d", "TMAX", 1, "", "0", 2000),
                            ("S9", "d", "TMAX", 1, "", "0", 2000),
                            ("S9", "d", "TMAX", 3, "", "0", 2000),
                            ("S8", "d", "TMAX", 2, "", "0", 2000),
                            ("S8", "d", "TMAX", 2, "", "0", 2000)])
    assert [tuple(r) for r in profiles.conflicting_readings(conflicts).collect()] == [
        ("S9", "d", "TMAX", 2, 1, 3)]
    q = {(r.q_flag, r.accepted): r.n_rows for r in profiles.quality_flag_counts(df).collect()}
    assert q == {("", True): 14, ("Z", True): 1, ("W", True): 1, ("X", False): 1}
    s = {(r.s_flag, r.sourced): r.n_rows for r in profiles.source_flag_counts(df).collect()}
    assert s == {("0", True): 13, ("W", True): 2, ("", False): 2}
    rej = {(r.element, r.reason): r.n_rows
           for r in profiles.rejection_counts_by_year(df).collect()}
    assert rej == {("TMAX", "missing_value"): 1, ("TMAX", "failed_quality"): 1,
                   ("TMAX", "no_source"): 2, ("TMIN", "missing_value"): 1}
    counts = {r.element: (r.n_rows, r.n_valid)
              for r in profiles.valid_counts_by_year(df).collect()}
    assert counts["TMAX"] == (10, 6) and counts["tmax"] == (1, 1)


def test_day_level_aggregates(spark):
    rows = [("S1", "20000101", "TMAX", 100, "", "0", 2000),
            ("S1", "20000101", "TMAX", 120, "", "0", 2000),
            ("S1", "20000101", "TMIN", -10, "", "0", 2000),
            ("S1", "20000102", "TMAX", 50, "", "0", 2000),       # no TMIN that day
            ("S2", "20000101", "TMIN", 5, "", "0", 2000),
            ("S2", "20000101", "TMAX", 25, "", "0", 2000),
            ("S2", "2000-01-03", "TMAX", 30, "", "0", 2000),     # malformed date
            ("S2", "19991231", "TMIN", -40, "", "0", 2000)]      # late reading
    df = obs(spark, rows)
    rng = aggregates.daily_temperature_range(df).collect()
    assert [(r.year, r.n_days, r.avg_range) for r in rng] == [(2000, 2, 75.0)]
    months = {(r.obs_year, r.month, r.element): r.avg_value
              for r in aggregates.monthly_mean_temps(df).collect()}
    assert months == {(2000, 1, "TMAX"): 73.75, (2000, 1, "TMIN"): -2.5,
                      (1999, 12, "TMIN"): -40.0}
    late = collect(filters.out_of_year_readings(df), "dt", "dt_year")
    assert late == [("19991231", 1999), ("2000-01-03", None)]
    cover = {(r.station_id, r.element): r.n_days
             for r in aggregates.station_day_coverage(df).collect()}
    assert cover == {("S1", "TMAX"): 2, ("S1", "TMIN"): 1, ("S2", "TMAX"): 2, ("S2", "TMIN"): 2}
    summary = aggregates.yearly_summary(df).first()
    assert (summary.n_rows, summary.n_tmax, summary.n_tmin, summary.n_stations) == (8, 5, 3, 2)
    extremes = {r.station_id: (r.max_tmax, r.min_tmin)
                for r in aggregates.station_all_time_extremes(df).collect()}
    assert extremes == {"S1": (120, -10), "S2": (30, -40)}


def test_results_do_not_depend_on_partitioning(spark):
    df = obs(spark, YEAR_2000 + LATER)
    for op in (rankings.coldest_stations_by_year, rankings.hottest_day_by_year,
               rankings.record_holders, aggregates.station_tmax_median_by_year):
        one = sorted(tuple(r) for r in op(df.coalesce(1)).collect())
        many = sorted(tuple(r) for r in op(df.repartition(7)).collect())
        assert one == many


def test_measurement_means(spark):
    # made-up four-column readings with text values, some not numbers
    rows = [("S", 20000101, "TMAX", v) for v in ("10", " 20 ", "+30", "9999", "9999.0",
                                                 "NaN", "", None, "−5", "1.5")]
    rows += [("S", 20000101, "TMIN", v) for v in ("-9999", "1")]
    rows += [("S", 20000101, "tmin", "5"), ("S", 20000101, "TMIN ", "5")]
    df = spark.createDataFrame(rows, "station string, date long, measurement string, value string")
    got = {r.measurement: r.avg_value for r in aggregates.measurement_means(df).collect()}
    assert got == {"TMAX": (10 + 20 + 30 + 1.5) / 4, "TMIN": (-9999 + 1) / 2}


def test_station_coverage_gaps(spark):
    rows = [("S1", d, "TMAX", 10, "", "0", 2000)
            for d in ("20000101", "20000102", "20000105", "20000105", "20000110")]
    rows += [("S1", "2000-01-20", "TMAX", 10, "", "0", 2000),      # malformed date
             ("S1", "20000111", "TMAX", 9999, "", "0", 2000),      # sentinel
             ("S2", "20000301", "TMIN", -5, "", "0", 2000)]
    got = {(r.station_id, r.element): (r.first_dt, r.last_dt, r.n_days, r.n_gaps, r.longest_gap)
           for r in aggregates.station_coverage_gaps(obs(spark, rows)).collect()}
    assert got == {("S1", "TMAX"): ("20000101", "20000110", 4, 2, 4),
                   ("S2", "TMIN"): ("20000301", "20000301", 1, 0, 0)}


def test_late_reading_impact(spark):
    rows = [("S1", "20000105", "TMAX", 10, "", "0", 2000),
            ("S1", "19991231", "TMAX", 40, "", "0", 2000),     # late: belongs to 1999
            ("S1", "2000-01-07", "TMAX", 20, "", "0", 2000),   # malformed: stays in 2000
            ("S1", "20010101", "TMAX", 30, "", "0", 2001)]
    got = {r.year: tuple(r)[2:] for r in
           aggregates.late_reading_impact(obs(spark, rows)).collect()}
    assert got == {2000: (3, 70 / 3, 2, 15.0, 1, 0),
                   1999: (0, None, 1, 40.0, 0, 1),
                   2001: (1, 30.0, 1, 30.0, 0, 0)}


def test_suspect_readings_and_code_variants(spark):
    rows = [("S1", "20000101", "TMAX", 1120, "", "0", 2000),    # implausible but valid
            ("S1", "20000101", "TMIN", -950, "", "0", 2000),
            ("S1", "20000102", "TMAX", 1387, "O", "0", 2000),   # flagged: not suspect
            ("S1", "20000103", "TMAX", 300, "", "0", 2000),
            ("s1", "20000104", "TMAX", 310, "", "0", 2000),
            ("S1 ", "20000105", " TMIN", 10, "", "0", 2000),
            ("S9 ", "20000105", "tmax", 10, "", "0", 2000)]
    df = obs(spark, rows)
    got = collect(profiles.suspect_readings(df), "element", "value", "reason")
    assert got == [("TMAX", 1120, "above_limit"), ("TMIN", -950, "below_limit")]
    variants = collect(profiles.code_variants(df), "column", "code", "canonical", "n_rows",
                       "canonical_rows")
    assert variants == [("element", " TMIN", "TMIN", 1, 1), ("element", "tmax", "TMAX", 1, 4),
                        ("station_id", "S1 ", "S1", 1, 4), ("station_id", "S9 ", "S9", 1, 0),
                        ("station_id", "s1", "S1", 1, 4)]


def test_preview_rows_is_contained_in_the_table(spark):
    from collections import Counter
    rows = YEAR_2000 * 2 + LATER
    df = obs(spark, rows).repartition(3)
    preview = filters.preview_rows(df).collect()
    assert len(preview) == 20
    table = Counter(tuple(r) for r in df.collect())
    shown = Counter(tuple(r) for r in preview)
    assert all(table[row] >= n for row, n in shown.items())
    assert filters.preview_rows(obs(spark, LATER)).count() == len(LATER)


def test_inverted_station_days(spark):
    rows = [("S1", "20000101", "TMAX", 100, "", "0", 2000),
            ("S1", "20000101", "TMIN", 120, "", "0", 2000),     # above the TMAX
            ("S1", "20000102", "TMAX", 100, "", "0", 2000),
            ("S1", "20000102", "TMIN", 50, "", "0", 2000),
            ("S1", "20000102", "TMIN", 150, "X", "0", 2000),    # failed check: ignored
            ("S2", "20000101", "TMIN", 300, "", "0", 2000)]     # no TMAX that day
    got = [tuple(r) for r in profiles.inverted_station_days(obs(spark, rows)).collect()]
    assert got == [(2000, "S1", "20000101", 100, 120)]


def test_coverage_gaps_skip_impossible_dates(spark):
    rows = [("S1", "20000101", "TMAX", 10, "", "0", 2000),
            ("S1", "20000230", "TMAX", 10, "", "0", 2000),   # no such day
            ("S1", "20000103", "TMAX", 10, "", "0", 2000),
            ("S2", "20001399", "TMAX", 10, "", "0", 2000)]   # no such day
    got = [tuple(r) for r in aggregates.station_coverage_gaps(obs(spark, rows)).collect()]
    assert got == [(2000, "S1", "TMAX", "20000101", "20000103", 2, 1, 1)]


@pytest.mark.parametrize("find", [profiles.conflicting_readings, profiles.duplicate_readings])
def test_rows_are_dealt_out_before_nearly_unique_keys_are_grouped(spark, capsys, monkeypatch, find):
    monkeypatch.setattr(profiles, "ROWS_IN_PART", 7)
    df = obs(spark, [(f"S{k % 15}", "d", "TMAX", k // 20, "", "0", 2000) for k in range(40)] * 2)
    found = find(df)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert found.count() == (15 if find is profiles.conflicting_readings else 40 - 10)
