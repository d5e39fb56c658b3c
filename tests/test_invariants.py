"""Relations that must hold between reports on the sf0.01 tables."""

from __future__ import annotations

from wxframe.operators import aggregates, rankings, reports
from wxframe.sources.tables import daily_obs


def _by_year(df, col):
    return {r.year: r[col] for r in df.collect()}


def test_extremes_agree_across_reports(spark, sf001_dir):
    obs = daily_obs(spark, sf001_dir)
    coldest = _by_year(aggregates.yearly_coldest_tmin(obs), "value")
    hottest = _by_year(aggregates.yearly_hottest_tmax(obs), "value")
    assert coldest == _by_year(rankings.coldest_day_by_year(obs), "value")
    assert hottest == _by_year(rankings.hottest_day_by_year(obs), "value")
    assert coldest == _by_year(
        rankings.coldest_stations_by_year(obs).where("rank = 1"), "station_temp")
    assert hottest == _by_year(
        rankings.hottest_stations_by_peak(obs).where("rank = 1"), "station_temp")
    summary = {r.year: (r.min_tmin, r.max_tmax) for r in aggregates.yearly_summary(obs).collect()}
    assert {y: v[0] for y, v in summary.items() if v[0] is not None} == coldest
    assert {y: v[1] for y, v in summary.items() if v[1] is not None} == hottest


def test_means_agree_across_layouts(spark, sf001_dir):
    obs = daily_obs(spark, sf001_dir)
    long = {(r.year, r.element): r.avg_value
            for r in aggregates.yearly_mean_temps(obs).collect()}
    wide = reports.yearly_mean_report(obs).collect()
    assert {(r.year, "TMAX"): r.tmax for r in wide if r.tmax is not None} | {
        (r.year, "TMIN"): r.tmin for r in wide if r.tmin is not None} == long


def test_records_agree(spark, sf001_dir):
    obs = daily_obs(spark, sf001_dir)
    hot = rankings.hottest_day_ever(obs).first()
    cold = rankings.coldest_day_ever(obs).first()
    heat = rankings.heat_record_progression(obs).orderBy("year").collect()
    chill = rankings.cold_record_progression(obs).orderBy("year").collect()
    assert tuple(heat[-1]) == tuple(hot)
    assert tuple(chill[-1]) == tuple(cold)
    assert [r.value for r in heat] == sorted(r.value for r in heat)
    holders = {(r.element, r.year, r.station_id, r.dt, r.value)
               for r in rankings.record_holders(obs).collect()}
    assert ("TMAX", *hot) in holders and ("TMIN", *cold) in holders


def test_station_ranking_layout_matches_rankings(spark, sf001_dir):
    obs = daily_obs(spark, sf001_dir)
    layout = {(r.year, r.ranking): [r.one, r.two, r.three, r.four, r.five]
              for r in reports.station_ranking_report(obs).collect()}
    for label, ranked in (("coldest", rankings.coldest_stations_by_year(obs)),
                          ("hottest", rankings.hottest_stations_by_year(obs))):
        for r in ranked.collect():
            assert layout[(r.year, label)][r.rank - 1] == r.station_id
