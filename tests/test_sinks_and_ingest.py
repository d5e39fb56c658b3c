"""File sinks and loading jobs, checked by reading the files back."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from wxframe.operators import aggregates, tally
from wxframe.plans import ingest
from wxframe.plans.yearly_reports import REPORT_ORDER, run_yearly_reports, yearly_report_frames
from wxframe.schema import OBS_LINES_SCHEMA
from wxframe.sinks import (
    write_key_totals,
    write_single_csv,
    write_text_lines,
    write_yearly_csv,
)
from wxframe.sources.yearly_files import scan_year_files


def _part_files(path):
    return sorted(p for p in glob.glob(os.path.join(path, "**", "part-*"), recursive=True))


def test_yearly_csv_one_ordered_file_per_year(spark, tmp_dir):
    rows = [(y, v) for y in (2000, 2001, 2002) for v in (5, -3, 12, 0)]
    df = spark.createDataFrame(rows, "year int, value long").repartition(5)
    out = os.path.join(tmp_dir, "distinct")
    write_yearly_csv(df, out, ["value"])
    for y in (2000, 2001, 2002):
        files = _part_files(os.path.join(out, f"year={y}"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.read().splitlines() == ["-3", "0", "5", "12"]
    with pytest.raises(Exception):
        write_yearly_csv(df, out, ["value"])


def test_single_csv_and_text_lines(spark, tmp_dir):
    df = spark.createDataFrame([("TMAX", 1.5), ("TMIN", -2.0)], "m string, v double")
    out = os.path.join(tmp_dir, "means")
    write_single_csv(df.repartition(3), out, ["m"])
    files = _part_files(out)
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == ["TMAX,1.5", "TMIN,-2.0"]
    lines = os.path.join(tmp_dir, "lines")
    write_text_lines(spark.createDataFrame([("20000104,S03,TMAX,620,",)], "record string"),
                     "record", lines)
    assert spark.read.text(lines).first().value == "20000104,S03,TMAX,620,"


def test_key_totals_written_in_key_order(spark, tmp_dir):
    # made-up key-count lines
    lines = [f"K{i % 37:03d}\t{i % 5 - 1}" for i in range(500)] + ["bad", "x\t1.5"]
    df = spark.createDataFrame([(s,) for s in lines], "line string").repartition(4)
    out = os.path.join(tmp_dir, "totals")
    write_key_totals(tally.key_count_totals(df), out)
    text = []
    for f in _part_files(out):
        with open(f) as fh:
            text += fh.read().splitlines()
    keys = [t.split("\t")[0] for t in text]
    assert keys == sorted(keys) and len(keys) == 37
    expected = {}
    for i in range(500):
        expected[f"K{i % 37:03d}"] = expected.get(f"K{i % 37:03d}", 0) + i % 5 - 1
    assert {t.split("\t")[0]: int(t.split("\t")[1]) for t in text} == expected


def _lines_df(spark, deliveries):
    rows = [(fname, at, line) for fname, at, lines in deliveries for line in lines]
    return spark.createDataFrame(rows, OBS_LINES_SCHEMA)


T1 = dt.datetime(2017, 4, 10, 22, 49)
T2 = dt.datetime(2018, 4, 11, 22, 56)
# Made-up deliveries: 2017.csv comes twice, the second revising a value.
FIRST = [
    ("2016.csv", T1, ["S1,20160101,TMAX,10,,,0,", "S1,20160102,TMAX,11,,,0,", "junk"]),
    ("2017.csv", T1, ["S1,20170101,TMAX,20,,,0,", "S1,20170102,TMAX,21,,,0,"]),
]
SECOND = [("2017.csv", T2, ["S1,20170101,TMAX,25,,,0,", "S1,20170102,TMAX,21,,,0,",
                            "S1,20170103,TMAX,22,,,0,", "ID,DT,ELEM,VAL,MF,QF,SF,OBS"])]


def _table(spark, out):
    return sorted((r.year, r.dt, r.value, r.delivered_at) for r in
                  ingest.read_observation_table(spark, ingest.observations_path(out), True)
                  .collect())


def _quarantine(spark, out):
    return {(r.file_name, r.reason) for r in ingest.read_quarantine(spark, out).collect()}


def test_apply_deliveries_replaces_only_touched_years(spark, tmp_dir):
    out = os.path.join(tmp_dir, "load")
    years = [2016, 2017]
    assert ingest.apply_deliveries(spark, _lines_df(spark, FIRST), out, years) == [2016, 2017]
    assert ingest.apply_deliveries(spark, _lines_df(spark, SECOND), out, years) == [2017]
    after = _table(spark, out)
    assert after == [(2016, "20160101", 10, T1), (2016, "20160102", 11, T1),
                     (2017, "20170101", 25, T2), (2017, "20170102", 21, T2),
                     (2017, "20170103", 22, T2)]
    # the same delivery again, or an older one, changes nothing
    assert ingest.apply_deliveries(spark, _lines_df(spark, SECOND), out, years) == []
    assert ingest.apply_deliveries(spark, _lines_df(spark, FIRST), out, years) == []
    assert _table(spark, out) == after
    assert _quarantine(spark, out) == {("2016.csv", "too_few_fields"), ("2017.csv", "bad_value")}
    # a clean third delivery of 2017 clears that year's quarantine too
    third = [("2017.csv", dt.datetime(2018, 5, 1), ["S1,20170101,TMAX,26,,,0,"])]
    assert ingest.apply_deliveries(spark, _lines_df(spark, third), out, years) == [2017]
    assert _quarantine(spark, out) == {("2016.csv", "too_few_fields")}
    assert [r[2] for r in _table(spark, out) if r[0] == 2017] == [26]


def test_apply_deliveries_all_at_once_equals_in_order(spark, tmp_dir):
    once, stepwise = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    ingest.apply_deliveries(spark, _lines_df(spark, FIRST + SECOND), once, [2016, 2017])
    ingest.apply_deliveries(spark, _lines_df(spark, FIRST), stepwise, [2016, 2017])
    ingest.apply_deliveries(spark, _lines_df(spark, SECOND), stepwise, [2016, 2017])
    assert _table(spark, once) == _table(spark, stepwise)
    assert _quarantine(spark, once) == _quarantine(spark, stepwise)


def test_delivery_without_parsing_lines_empties_its_year(spark, tmp_dir):
    out = os.path.join(tmp_dir, "load")
    ingest.apply_deliveries(spark, _lines_df(spark, FIRST), out, [2016, 2017])
    empty = [("2017.csv", T2, ["not a record"])]
    assert ingest.apply_deliveries(spark, _lines_df(spark, empty), out, [2016, 2017]) == [2017]
    assert {r[0] for r in _table(spark, out)} == {2016}
    assert ("2017.csv", "too_few_fields") in _quarantine(spark, out)
    # the emptied year still remembers which delivery it holds
    assert ingest.apply_deliveries(spark, _lines_df(spark, empty), out, [2016, 2017]) == []


def test_ingest_fails_on_missing_year_and_in_strict_mode(spark, tmp_dir):
    lines = _lines_df(spark, FIRST)
    with pytest.raises(FileNotFoundError, match="2015.csv"):
        ingest.ingest_observation_files(lines, os.path.join(tmp_dir, "a"), years=[2015, 2016])
    with pytest.raises(Exception, match="does not parse"):
        ingest.ingest_observation_files(lines, os.path.join(tmp_dir, "b"), years=[2016],
                                        strict=True)
    out = os.path.join(tmp_dir, "c")
    ingest.ingest_observation_files(lines, out, years=[2016, 2017])
    got = ingest.read_observation_table(spark, ingest.observations_path(out), True)
    assert got.count() == 4 and got.where("delivered_at IS NULL").count() == 0
    assert os.path.isdir(os.path.join(ingest.observations_path(out), "year=2016"))
    bad = ingest.read_quarantine(spark, out).collect()
    assert [(r.file_name, r.line, r.reason, r.year) for r in bad] == [
        ("2016.csv", "junk", "too_few_fields", 2016)]


def test_scan_year_files_reads_text_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "files")
    os.makedirs(root)
    for year, lines in ((2000, ["S1,20000101,TMAX,5,,,0,"]),
                        (2001, ["S1,20010101,TMAX,6,,,0,", "S2,20001231,TMIN,-1,,,0,"])):
        with open(os.path.join(root, f"{year}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    df = scan_year_files(spark, root, [2000, 2001])
    assert sorted((r.year, r.line) for r in df.collect()) == [
        (2000, "S1,20000101,TMAX,5,,,0,"), (2001, "S1,20010101,TMAX,6,,,0,"),
        (2001, "S2,20001231,TMIN,-1,,,0,")]
    with pytest.raises(Exception):
        scan_year_files(spark, root, [2000, 2002]).collect()


def test_all_yearly_reports_writes_every_report(spark, tmp_dir, sf0001_dir):
    lines = spark.read.parquet(os.path.join(sf0001_dir, "obs_lines.parquet"))
    written = run_yearly_reports(spark, lines, os.path.join(tmp_dir, "reports"))
    by_report = {}
    for r in written.collect():
        by_report.setdefault(r.report, {})[r.year] = r.n_rows
    assert set(by_report) == set(REPORT_ORDER)
    obs = ingest.read_observation_table(
        spark, ingest.observations_path(os.path.join(tmp_dir, "reports", "load")))
    means = aggregates.yearly_mean_temps(obs).groupBy("year").count()
    assert by_report["yearly_mean_temps"] == {r.year: r["count"] for r in means.collect()}
    assert all(n == 1 for n in by_report["yearly_hottest_tmax"].values())
    assert max(by_report["coldest_stations_by_year"].values()) <= 5
    distinct = spark.read.csv(os.path.join(tmp_dir, "reports", "yearly_distinct_tmax"))
    assert distinct.where(F.col("year") == 2005).count() == by_report["yearly_distinct_tmax"][2005]


def test_redelivery_line_changes(spark):
    from wxframe.operators.deliveries import redelivery_line_changes
    third = [("2017.csv", dt.datetime(2018, 5, 1), ["S1,20170101,TMAX,25,,,0,"] * 2)]
    got = sorted((r.delivered_at, r.line, r.change, r.n_lines) for r in
                 redelivery_line_changes(_lines_df(spark, FIRST + SECOND + third)).collect())
    assert got == sorted([
        (T2, "S1,20170101,TMAX,20,,,0,", "removed", 1),
        (T2, "S1,20170101,TMAX,25,,,0,", "added", 1),
        (T2, "S1,20170103,TMAX,22,,,0,", "added", 1),
        (T2, "ID,DT,ELEM,VAL,MF,QF,SF,OBS", "added", 1),
        (dt.datetime(2018, 5, 1), "S1,20170101,TMAX,25,,,0,", "added", 1),
        (dt.datetime(2018, 5, 1), "S1,20170102,TMAX,21,,,0,", "removed", 1),
        (dt.datetime(2018, 5, 1), "S1,20170103,TMAX,22,,,0,", "removed", 1),
        (dt.datetime(2018, 5, 1), "ID,DT,ELEM,VAL,MF,QF,SF,OBS", "removed", 1)])


def test_scan_year_folder_of_part_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "files")
    os.makedirs(os.path.join(root, "2000.csv"))
    for i, line in enumerate(["S1,20000101,TMAX,5,,,0,", "S2,20000102,TMAX,6,,,0,"]):
        with open(os.path.join(root, "2000.csv", f"part-{i}.txt"), "w") as fh:
            fh.write(line + "\n")
    got = sorted(tuple(r) for r in scan_year_files(spark, root, [2000]).collect())
    assert got == [("2000.csv", 2000, "S1,20000101,TMAX,5,,,0,"),
                   ("2000.csv", 2000, "S2,20000102,TMAX,6,,,0,")]


def test_shared_report_frames_equal_the_standalone_queries(spark, sf001_dir):
    from tests.helpers import spark_rows
    from wxframe.plans import jobs
    obs = spark.read.parquet(os.path.join(sf001_dir, "daily_obs.parquet"))
    frames, _ = yearly_report_frames(obs)
    for name, df in frames.items():
        standalone = getattr(jobs, name)(spark, sf001_dir)
        assert df.columns == standalone.columns, name
        assert spark_rows(df) == spark_rows(standalone), name


def test_text_deliveries_are_stamped_by_file_time(spark, tmp_dir):
    from wxframe.sources.yearly_files import delivered_year_files
    root = os.path.join(tmp_dir, "files")
    os.makedirs(root)
    paths = {}
    for year, value in ((2000, 5), (2001, 6)):
        paths[year] = os.path.join(root, f"{year}.csv")
        with open(paths[year], "w") as fh:
            fh.write(f"S1,{year}0101,TMAX,{value},,,0,\n")
        os.utime(paths[year], (1_000_000_000 + year, 1_000_000_000 + year))
    out = os.path.join(tmp_dir, "load")
    deliveries = delivered_year_files(spark, root, [2000, 2001])
    stamps = {r.file_name: r.delivered_at for r in deliveries.collect()}
    assert stamps["2000.csv"] < stamps["2001.csv"]
    assert ingest.apply_deliveries(spark, deliveries, out, [2000, 2001]) == [2000, 2001]
    # the same files again are the same deliveries
    assert ingest.apply_deliveries(spark, delivered_year_files(spark, root, [2000, 2001]),
                                   out, [2000, 2001]) == []
    # a rewritten file is a newer delivery of its year only
    with open(paths[2001], "w") as fh:
        fh.write("S1,20010101,TMAX,60,,,0,\n")
    os.utime(paths[2001], (1_000_009_999, 1_000_009_999))
    assert ingest.apply_deliveries(spark, delivered_year_files(spark, root, [2000, 2001]),
                                   out, [2000, 2001]) == [2001]
    assert [r[2] for r in _table(spark, out)] == [5, 60]
