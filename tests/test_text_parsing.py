"""Text parsing expressions and the line parsers, on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wxframe.functions.text import decimal_number, strict_long, strip_whitespace
from wxframe.sources.parsing import (
    key_count_errors,
    measurement_errors,
    observation_errors,
    parse_key_counts,
    parse_measurement_rows,
    parse_observations,
)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_strict_long(spark):
    cases = {
        " +12 ": 12, "007": 7, "-0": 0, "1.5": None, "": None, "x": None,
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None,
        "-9223372036854775808": -9223372036854775808,
        " 5　": 5, "\t-3\r": -3, "1_000": None, "٣": None,
        "+": None, "1 2": None, "--1": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("s", strict_long("s").alias("v")).collect()
    assert {r.s: r.v for r in rows} == cases


def test_decimal_number(spark):
    cases = {
        "1.5": 1.5, " 2 ": 2.0, "+3": 3.0, "-4.25": -4.25, "007": 7.0,
        "−4": None, "NaN": None, "T": None, "": None, "1e3": None,
        "1.": None, ".5": None, None: None, "Infinity": None,
    }
    rows = _one_col(spark, list(cases)).select("s", decimal_number("s").alias("v")).collect()
    assert {r.s: r.v for r in rows} == cases


def test_strip_whitespace_keeps_byte_order_mark(spark):
    cases = {
        "﻿abc ": "﻿abc", "\t a b \r": "a b", "　x ": "x",
        "  ": "", "": "", "a​b": "a​b",
    }
    rows = _one_col(spark, list(cases)).select("s", strip_whitespace("s").alias("v")).collect()
    assert {r.s: r.v for r in rows} == cases


OBS_LINES = [
    # made-up station lines in the yearly-file layout
    ("S01,20000101,TMAX,100,,,0,0700", "ok"),
    ("S01,20000102,TMAX,400,,,0,", "ok"),
    ("S02,20000102,TMAX,300,,,W", "ok seven fields"),
    ("S02,20020701,TMAX,450,,,0,,extra", "ok nine fields"),
    ("S01,20030101,TMAX,1.5,,,0,", "bad value"),
    ("S01,20030102,TMAX,,,,0,", "bad value"),
    ("S01,20030103,TMAX,10", "too few"),
    ("ID,DT,ELEM,VAL,MF,QF,SF,OBS", "header"),
    ("", "blank"),
    (" s03 ,20000104,tmax, +620 ,,,0,", "ok untrimmed"),
]


def test_parse_observations(spark):
    df = spark.createDataFrame([(line, 2000) for line, _ in OBS_LINES], "line string, year int")
    rows = parse_observations(df).collect()
    assert len(rows) == 5
    seven = [r for r in rows if r.dt == "20000102" and r.station_id == "S02"][0]
    assert seven.obs_time == "" and seven.s_flag == "W" and seven.value == 300
    odd = [r for r in rows if r.element == "tmax"][0]
    assert odd.station_id == " s03 " and odd.value == 620
    reasons = sorted(r.reason for r in observation_errors(df).collect())
    assert reasons == ["bad_value", "bad_value", "bad_value", "too_few_fields", "too_few_fields"]


def test_parse_observations_strict_fails(spark):
    df = spark.createDataFrame([(line, 2000) for line, _ in OBS_LINES], "line string, year int")
    with pytest.raises(Exception, match="does not parse"):
        parse_observations(df, strict=True).collect()
    good = spark.createDataFrame([(OBS_LINES[0][0], 2000)], "line string, year int")
    assert parse_observations(good, strict=True).count() == 1


def test_parse_measurement_rows(spark):
    lines = ["S1,20000101,TMAX,12", "S1,x,TMAX,12", "S1,20000101", "S1, 20000102 ,TMIN,,Q",
             "S1,20000103,TMIN,1.5,,,0,"]
    df = _one_col(spark, lines).withColumnRenamed("s", "line")
    rows = parse_measurement_rows(df).orderBy("date").collect()
    assert [(r.station, r.date, r.measurement, r.value) for r in rows] == [
        ("S1", 20000101, "TMAX", "12"), ("S1", 20000102, "TMIN", ""),
        ("S1", 20000103, "TMIN", "1.5")]
    with pytest.raises(Exception, match="does not load"):
        parse_measurement_rows(df, strict=True).collect()
    bad = sorted((r.line, r.reason) for r in measurement_errors(df).collect())
    assert bad == [("S1,20000101", "too_few_fields"), ("S1,x,TMAX,12", "bad_date")]


# Made-up key-count lines, several deliberately malformed.
TALLY = [
    "a\t1", "b\t5", "\ta\t2", "a\tx", "b\t-7", "c\t3\t4", "A\t+4", "notab", "z\t1.5",
    "", "k \t 2 \r", "big\t99999999999999999999", " m\t1 ", "n\t",
]


def test_key_counts_and_quarantine(spark):
    df = _one_col(spark, TALLY).withColumnRenamed("s", "line")
    kept = sorted((r.key, r["count"]) for r in parse_key_counts(df).collect())
    assert kept == [("A", 4), ("a", 1), ("a", 2), ("b", -7), ("b", 5), ("k ", 2), ("m", 1)]
    bad = sorted((r.line, r.reason) for r in key_count_errors(df).collect())
    assert bad == sorted([
        ("a\tx", "bad_count"), ("c\t3\t4", "bad_count"), ("notab", "no_tab"),
        ("z\t1.5", "bad_count"), ("", "no_tab"),
        ("big\t99999999999999999999", "bad_count"), ("n\t", "no_tab")])
    assert df.count() == len(kept) + len(bad)


def test_split_keeps_trailing_empty_fields(spark):
    df = _one_col(spark, ["a,,", ""])
    sizes = sorted(r[0] for r in df.select(F.size(F.split("s", ",", -1))).collect())
    assert sizes == [1, 3]
