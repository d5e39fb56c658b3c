"""The example job run from the command line, with its input path as an
argument, in a separate process as spark-submit would run it."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_measurement_means_job(tmp_dir):
    src = os.path.join(tmp_dir, "2000.csv")
    with open(src, "w") as fh:
        # made-up readings in the yearly-file layout
        fh.write("S1,20000101,TMAX,12,,,0,\nS1,20000102,TMIN,-3,,,0,\nbad line\n"
                 "S1,20000103,TMAX,9999,,,0,\nS1,20000104,TMIN,-9999,,,0,\n")
    out = os.path.join(tmp_dir, "means")
    env = {**os.environ, "PYTHONPATH": ROOT}
    run = subprocess.run([sys.executable, "-m", "wxframe", "measurement-means", src, out],
                         cwd=ROOT, env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.read().splitlines() == ["TMAX,12.0", "TMIN,-5001.0"]
    strict = subprocess.run([sys.executable, "-m", "wxframe", "measurement-means", src,
                             out + "-strict", "--strict"],
                            cwd=ROOT, env=env, capture_output=True, text=True, timeout=300)
    assert strict.returncode != 0 and "does not load" in strict.stderr


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def _lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(f) as fh:
            out += fh.read().splitlines()
    return out


def test_jobs_in_process(spark, tmp_dir):
    from wxframe.__main__ import main
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    # made-up yearly files and key-count lines
    _write(os.path.join(src, "2000.csv"), "S1,20000101,TMAX,5,,,0,\ns1,20000102,tmax,7,,,0,\nbad\n")
    _write(os.path.join(src, "2001.csv"), "S1,20010101,TMAX,9,,,0,\n")
    load = os.path.join(tmp_dir, "load")
    assert main(["ingest", src, load, "--text", "--years", "2000-2001"]) == 0
    obs = spark.read.parquet(os.path.join(load, "kind=observation"))
    assert obs.count() == 3
    assert spark.read.parquet(os.path.join(load, "kind=quarantine")).count() == 1

    assert main(["sql", os.path.join(load, "kind=observation"),
                 "SELECT year, max(value) AS v FROM observations GROUP BY year",
                 "--out", os.path.join(tmp_dir, "sql")]) == 0
    assert sorted(_lines_of(os.path.join(tmp_dir, "sql"))) == ["2000,7", "2001,9"]

    assert main(["date-keyed-records", src, os.path.join(tmp_dir, "map"), "--text"]) == 0
    assert sorted(_lines_of(os.path.join(tmp_dir, "map"))) == [
        "20000101,S1,TMAX,5,", "20000102,S1,TMAX,7,", "20010101,S1,TMAX,9,"]

    tally = os.path.join(tmp_dir, "tally.txt")
    _write(tally, "b\t2\na\t1\nb\t-5\nnotab\n")
    assert main(["key-totals", tally, os.path.join(tmp_dir, "totals"), "--text"]) == 0
    assert _lines_of(os.path.join(tmp_dir, "totals")) == ["a\t1", "b\t-3"]


def test_stream_job_in_process(spark, tmp_dir):
    from wxframe.__main__ import main
    from wxframe.streaming.jobs import read_key_totals
    src = os.path.join(tmp_dir, "arrivals")
    os.makedirs(src)
    # made-up key-count lines arriving as a Parquet file
    spark.createDataFrame([("k\t1",), ("k\t2",), ("j\t5",)], "line string") \
        .coalesce(1).write.parquet(os.path.join(src, "batch1"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    assert main(["stream-key-totals", os.path.join(src, "batch1"), out, ckpt, "--once"]) == 0
    assert sorted(tuple(r) for r in read_key_totals(spark, out).collect()) == [
        ("j", 5), ("k", 3)]


def test_report_and_table_jobs_in_process(spark, tmp_dir, capsys):
    import datetime as dt

    import pytest
    from wxframe.__main__ import main
    from wxframe.schema import OBS_LINES_SCHEMA
    src, out = os.path.join(tmp_dir, "in"), lambda name: os.path.join(tmp_dir, name)
    os.makedirs(src)
    # made-up yearly files
    _write(os.path.join(src, "2000.csv"), "S1,20000101,TMIN,-5,,,0,\nS1,20000701,TMAX,300,,,0,\n")
    _write(os.path.join(src, "2001.csv"), "S2,20010101,TMIN,-90,,,0,\n")
    assert main(["yearly-report", "coldest_day_by_year", src, out("report"), "--text", "--years", "2000-2001"]) == 0
    assert sorted(_lines_of(out("report/coldest_day_by_year"))) == ["S1,20000101,-5", "S2,20010101,-90"]
    assert _lines_of(out("report/coldest_day_by_year_all_time")) == ["2001,S2,20010101,-90"]

    _write(os.path.join(src, "bad.csv"), "S1,20000101,TMAX,T\nno date,x,TMAX,1\n")
    assert main(["measurement-rows", os.path.join(src, "bad.csv"), out("rows"), "--text"]) == 0
    assert [tuple(r) for r in spark.read.parquet(out("rows")).collect()] == [("S1", 20000101, "TMAX", "T")]
    with pytest.raises(Exception, match="does not load"):
        main(["measurement-rows", os.path.join(src, "bad.csv"), out("strict"), "--text", "--strict"])

    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("2000.csv", at, "S1,20000701,TMAX,300,,,0,")], OBS_LINES_SCHEMA) \
        .coalesce(1).write.parquet(out("lines"))
    assert main(["measurement-rows", out("lines"), out("rows2")]) == 0
    for _ in range(2):
        assert main(["published-means", out("lines"), out("means")]) == 0
        assert main(["stream-record-alerts", out("lines"), out("alerts"), out("checkpoint"), "--once"]) == 0
    assert main(["station-days", out("lines"), out("days")]) == 0
    assert main(["station-histories", out("lines"), out("histories")]) == 0
    printed = capsys.readouterr().out
    assert printed.count("added deliveries: 2000.csv") == printed.count("added deliveries: none") == 1
    assert printed.count("new record: TMAX 300 at S1 on 20000701, before 0") == 1
    for table in ("rows2", "days/station_days", "histories/histories"):
        assert spark.read.parquet(out(table)).count() == 1
