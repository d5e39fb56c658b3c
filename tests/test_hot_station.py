"""One station holding a third of all rows, with several readings per day,
repeats and blank flags: results equal a brute-force pandas computation
whatever the partitioning."""

from __future__ import annotations

import math
import random
from collections import Counter

import pandas as pd
import pytest

from wxframe.operators import aggregates, profiles, rankings
from wxframe.schema import OBS_COLUMNS, OBS_SCHEMA

HOT = "QXA00000000"


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: ten ordinary stations and one busy merged station."""
    rng = random.Random(2024)
    out = []
    for year in (2000, 2001):
        for day in range(1, 61):
            dt = f"{year}{1 + (day - 1) // 30:02d}{1 + (day - 1) % 30:02d}"
            for s in range(10):
                for el in ("TMAX", "TMIN"):
                    if rng.random() < 0.8:
                        out.append((f"QM{s:09d}", dt, el, rng.randint(-300, 400), "",
                                    rng.choice(["", None, "Z", "X"]),
                                    rng.choice(["0", "W", "", None]), "", year))
            for el in ("TMAX", "TMIN"):
                for _ in range(rng.randint(8, 12)):
                    out.append((HOT, dt, el, rng.randint(-300, 400), "",
                                rng.choice(["", None, "W"]), "0", "0700", year))
    out += out[:50]   # repeated deliveries
    return out


@pytest.fixture(scope="module")
def frames(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA).repartition(16)
    pdf = pd.DataFrame(rows, columns=OBS_COLUMNS)
    valid = pdf[~pdf.value.isin([9999, -9999])
                & pdf.s_flag.fillna("").ne("")
                & pdf.q_flag.fillna("").isin(["", "Z", "W"])]
    return df, pdf, valid


def test_hot_station_holds_a_third(frames):
    _, pdf, _ = frames
    assert (pdf.station_id == HOT).mean() > 0.3


def test_medians(frames):
    df, _, valid = frames
    tmax = valid[valid.element == "TMAX"]
    expected = {k: sorted(g.value)[math.ceil(len(g) / 2) - 1]
                for k, g in tmax.groupby(["year", "station_id"])}
    got = {(r.year, r.station_id): r.median_value
           for r in aggregates.station_tmax_median_by_year(df).collect()}
    assert got == expected


def test_rankings_and_days(frames):
    df, _, valid = frames
    tmin = valid[valid.element == "TMIN"]
    scores = tmin.groupby(["year", "station_id"]).value.min().reset_index()
    for year, g in scores.groupby("year"):
        top = g.sort_values(["value", "station_id"]).head(5)
        got = rankings.coldest_stations_by_year(df).where(f"year = {year}").orderBy("rank")
        assert [(r.station_id, r.station_temp) for r in got.collect()] == list(
            zip(top.station_id, top.value))
    tmax = valid[valid.element == "TMAX"]
    for year, g in tmax.groupby("year"):
        best = g.sort_values(["value", "dt", "station_id"],
                             ascending=[False, True, True]).iloc[0]
        got = rankings.hottest_day_by_year(df).where(f"year = {year}").first()
        assert (got.station_id, got.dt, got.value) == (
            best["station_id"], best["dt"], best["value"])


def test_profiles_under_skew(frames, rows):
    df, pdf, valid = frames
    copies = Counter(rows)
    got = {tuple(r[c] for c in OBS_COLUMNS): r.copies
           for r in profiles.duplicate_readings(df).collect()}
    assert got == {row: n for row, n in copies.items() if n >= 2}
    distinct = valid.groupby(["station_id", "dt", "element"]).value.nunique()
    assert profiles.conflicting_readings(df).count() == int((distinct >= 2).sum())
    days = valid[valid.element.isin(["TMAX", "TMIN"])]
    day = days.groupby(["year", "station_id", "dt"]).apply(
        lambda g: (g[g.element == "TMAX"].value.max(), g[g.element == "TMIN"].value.min()),
        include_groups=False)
    ranges = [(k[0], hi - lo) for k, (hi, lo) in day.items()
              if not (pd.isna(hi) or pd.isna(lo))]
    got = {r.year: (r.n_days, r.avg_range)
           for r in aggregates.daily_temperature_range(df).collect()}
    for year in (2000, 2001):
        vals = [v for y, v in ranges if y == year]
        assert got[year][0] == len(vals)
        assert got[year][1] == pytest.approx(sum(vals) / len(vals))
