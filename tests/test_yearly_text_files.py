"""End to end from yearly text files on disk: scan '<year>.csv' files,
parse, clean and report."""

from __future__ import annotations

import os

import pytest

from wxframe.operators import aggregates, raw_records, rankings
from wxframe.sources import parse_measurement_rows, parse_observations, scan_year_files
from wxframe.sources.parsing import observation_errors

# Made-up yearly files in the station-file layout: a repeat, a seven-field
# line, both sentinels, accepted and rejected flags, a lower-case element,
# a tie for coldest, a late date, a nine-field line and a TMIN above zero.
FILES = {
    2000: [
        "S01,20000101,TMAX,100,,,0,0700",
        "S01,20000102,TMAX,400,,,0,",
        "S01,20000102,TMAX,400,,,0,",
        "S01,20000103,TMAX,200,,Z,0,",
        "S02,20000101,TMAX,250,H,W,W,",
        "S02,20000102,TMAX,300,,,W",
        "S03,20000101,TMAX,9999,,,0,",
        "S03,20000102,TMAX,600,,X,0,",
        "S03,20000103,TMAX,610,,,,",
        "S03,20000104,tmax,620,,,0,",
        "S03,20000105,PRCP,700,,,0,",
        "S01,20000105,TMIN,-200,,,0,",
        "S02,20000104,TMIN,-200,,,0,",
        "S03,20000101,TMIN,-50,,,0,",
        "S03,20000102,TMIN,-9999,,,0,",
    ],
    2001: [
        "S01,20010701,TMAX,450,,,0,",
        "S02,19991231,TMAX,50,,,0,",
        "S03,20010101,TMIN,-200,,,0,",
    ],
    2002: [
        "S02,20020701,TMAX,450,,,0,,extra",
        "S01,20020101,TMIN,30,,,0,",
    ],
    2003: [
        "S01,20030101,TMAX,1.5,,,0,",
        "S01,20030102,TMAX,,,,0,",
        "S01,20030103,TMAX,10",
    ],
}


@pytest.fixture()
def year_files(tmp_dir):
    root = os.path.join(tmp_dir, "weather")
    os.makedirs(root)
    for year, lines in FILES.items():
        with open(os.path.join(root, f"{year}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_reports_from_text_files(spark, year_files):
    lines = scan_year_files(spark, year_files, [2000, 2001, 2002, 2003])
    assert lines.count() == 23
    obs = parse_observations(lines)
    assert obs.count() == 20
    assert observation_errors(lines).count() == 3
    means = {(r.year, r.element): r.avg_value
             for r in aggregates.yearly_mean_temps(obs).collect()}
    assert means == {(2000, "TMAX"): 275.0, (2000, "TMIN"): -150.0,
                     (2001, "TMAX"): 250.0, (2001, "TMIN"): -200.0,
                     (2002, "TMAX"): 450.0, (2002, "TMIN"): 30.0}
    medians = {(r.year, r.station_id): r.median_value
               for r in aggregates.station_tmax_median_by_year(obs).collect()}
    assert medians[(2000, "S01")] == 200 and medians[(2000, "S02")] == 250
    assert [tuple(r) for r in rankings.hottest_day_ever(obs).collect()] == [
        (2001, "S01", "20010701", 450)]
    assert [tuple(r) for r in rankings.coldest_day_ever(obs).collect()] == [
        (2000, "S02", "20000104", -200)]
    holders = rankings.record_holders(obs).groupBy("element").count().collect()
    assert {r.element: r["count"] for r in holders} == {"TMAX": 2, "TMIN": 3}
    with pytest.raises(Exception, match="does not parse"):
        parse_observations(lines, strict=True).count()


def test_example_job_means_keep_flags_and_negative_sentinel(spark, year_files):
    lines = scan_year_files(spark, year_files, [2000])
    means = {r.measurement: r.avg_value
             for r in aggregates.measurement_means(parse_measurement_rows(lines)).collect()}
    assert means == {"TMAX": 357.5, "TMIN": -2612.25}


def test_map_job_over_text_files(spark, year_files):
    lines = scan_year_files(spark, year_files, [2000, 2001, 2002, 2003])
    profile = {r.n_fields: r.n_lines for r in raw_records.field_count_profile(lines).collect()}
    assert profile == {8: 20, 4: 1, 7: 1, 9: 1}
    assert raw_records.record_fields(lines).count() == 160
    records = [r.record for r in raw_records.date_keyed_records(lines).collect()]
    assert len(records) == 20 and "20000104,S03,TMAX,620," in records
