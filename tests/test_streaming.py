"""Streaming jobs: results after stops and restarts equal the batch result,
with every input row counted exactly once."""

from __future__ import annotations

import os

from tests.helpers import spark_rows
from wxframe.operators import aggregates, rankings, tally
from wxframe.sources.parsing import parse_observations
from wxframe.sources.yearly_files import year_of_file
from wxframe.streaming import jobs as sj
from wxframe.streaming.common import run_to_end


def _split_into_files(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` separate arrivals into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"_stage{start + i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"_stage{start + i}"))
                if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_stage{start + i}", part),
                  os.path.join(folder, f"arrival-{start + i:03d}.parquet"))


def test_key_totals_survive_restart(spark, tmp_dir, sf0001_dir):
    lines = spark.read.parquet(os.path.join(sf0001_dir, "tally_lines.parquet"))
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    src, out, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "out", "ckpt"))
    _split_into_files(first, src, 3)
    run_to_end(sj.start_key_totals(spark, src, out, ckpt, max_files_per_trigger=1))
    # stop, more lines arrive, restart from the same checkpoint
    _split_into_files(second, src, 2, start=3)
    run_to_end(sj.start_key_totals(spark, src, out, ckpt, max_files_per_trigger=1))
    run_to_end(sj.start_key_totals(spark, src, out, ckpt))   # nothing new: no change
    assert spark_rows(sj.read_key_totals(spark, out)) == spark_rows(
        tally.key_count_totals(lines))


def test_yearly_means_and_records_survive_restart(spark, tmp_dir, sf0001_dir):
    obs = spark.read.parquet(os.path.join(sf0001_dir, "daily_obs.parquet"))
    first, second = obs.randomSplit([0.6, 0.4], seed=5)
    src = os.path.join(tmp_dir, "src")
    _split_into_files(first, src, 2)
    means = (os.path.join(tmp_dir, "m"), os.path.join(tmp_dir, "mc"))
    recs = (os.path.join(tmp_dir, "r"), os.path.join(tmp_dir, "rc"))
    run_to_end(sj.start_yearly_means(spark, src, *means, max_files_per_trigger=1))
    run_to_end(sj.start_record_tracker(spark, src, *recs, max_files_per_trigger=1))
    _split_into_files(second, src, 2, start=2)
    run_to_end(sj.start_yearly_means(spark, src, *means, max_files_per_trigger=1))
    run_to_end(sj.start_record_tracker(spark, src, *recs, max_files_per_trigger=1))
    assert spark_rows(sj.read_yearly_means(spark, means[0])) == spark_rows(
        aggregates.yearly_mean_temps(obs))
    hot = rankings.hottest_day_ever(obs).where("value > 0").first()
    cold = rankings.coldest_day_ever(obs).where("value < 0").first()
    got = {r.element: (r.year, r.station_id, r.dt, r.value)
           for r in sj.read_records(spark, recs[0]).collect()}
    assert got == {"TMAX": tuple(hot), "TMIN": tuple(cold)}
    changes = sj.record_changes(spark, recs[0]).collect()
    assert {r.element for r in changes} == {"TMAX", "TMIN"}
    last = {}
    for r in sorted(changes, key=lambda r: r.batch_id):
        last[r.element] = (r.year, r.station_id, r.dt, r.value)
    assert last == got


def test_obs_ingest_exactly_once(spark, tmp_dir, sf0001_dir):
    lines = spark.read.parquet(os.path.join(sf0001_dir, "obs_lines.parquet"))
    first, second = lines.randomSplit([0.5, 0.5], seed=9)
    src = os.path.join(tmp_dir, "src")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "c")
    _split_into_files(first, src, 2)
    run_to_end(sj.start_obs_ingest(spark, src, out, ckpt, max_files_per_trigger=1))
    _split_into_files(second, src, 2, start=2)
    for _ in range(2):   # the second restart finds nothing new
        run_to_end(sj.start_obs_ingest(spark, src, out, ckpt, max_files_per_trigger=1))
    expected = parse_observations(lines.withColumn("year", year_of_file()),
                                  keep=("delivered_at",))
    assert spark_rows(sj.read_ingested(spark, out)) == spark_rows(expected)
    bad = sj.read_ingest_quarantine(spark, out)
    assert bad.count() + expected.count() == lines.count()
    assert bad.where("reason IS NULL OR line IS NULL").count() == 0


def test_nothing_arrived_yet_gives_empty_typed_results(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    run_to_end(sj.start_key_totals(spark, src, out, ckpt))
    totals = sj.read_key_totals(spark, out)
    assert totals.count() == 0 and totals.columns == ["key", "total"]
    assert sj.read_records(spark, os.path.join(tmp_dir, "none")).columns == [
        "element", "year", "station_id", "dt", "value"]
