"""Files of any year, interrupted re-deliveries, folder tables, large totals."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from wxframe.operators import deliveries, profiles, tally
from wxframe.plans import ingest, jobs
from wxframe.streaming import jobs as streaming_jobs

EARLY, LATE = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
LINES = "file_name string, delivered_at timestamp, line string"


def _line(year: int, value: int = 1) -> str:
    """A made-up reading."""
    return f"QXA00000001,{year}0101,TMAX,{value},,,S,"


def test_files_of_every_year_count(spark, tmp_dir):
    rows = [(f"{y}.csv", EARLY, _line(y)) for y in range(1999, 2020)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_dir}/obs_lines.parquet")
    assert jobs.measurement_rows(spark, tmp_dir).count() == 21
    assert jobs.replace_redelivered_years(spark, tmp_dir).count() == 21


def test_an_interrupted_redelivery_is_finished(spark, tmp_dir, monkeypatch):
    old = spark.createDataFrame([("2001.csv", EARLY, _line(2001))], LINES)
    new = spark.createDataFrame([("2001.csv", LATE, "not a reading")], LINES)
    out = f"{tmp_dir}/load"
    ingest.apply_deliveries(spark, old, out)
    write = ingest.write_partitioned_table

    def write_and_stop(*args, **options):
        write(*args, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest, "write_partitioned_table", write_and_stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.apply_deliveries(spark, new, out)
    monkeypatch.undo()
    assert ingest.apply_deliveries(spark, new, out) == [2001]
    assert spark.read.parquet(out).where("kind = 'observation'").count() == 0
    assert ingest.apply_deliveries(spark, new, out) == []


def test_totals_may_pass_64_bits_on_the_way(spark):
    lines = ["k\t9223372036854775807", "k\t5", "k\t-100"]
    for order in itertools.permutations(lines):
        df = spark.createDataFrame([(x,) for x in order], "line string")
        for parts in (1, 3):
            assert tally.key_count_totals(df.repartition(parts)).collect() == [
                ("k", 9223372036854775712)]
    beyond = spark.createDataFrame([(lines[0],), (lines[1],)], "line string")
    assert tally.key_count_totals(beyond).collect() == [("k", None)]


@pytest.mark.parametrize("name, table", [
    ("streaming_key_totals", "tally_lines"), ("streaming_yearly_means", "daily_obs"),
    ("streaming_record_tracker", "daily_obs"), ("streaming_obs_ingest", "obs_lines")])
def test_streams_read_tables_of_many_files(spark, sf0001_dir, tmp_dir, name, table):
    spark.read.parquet(f"{sf0001_dir}/{table}.parquet").repartition(3).write.parquet(
        f"{tmp_dir}/{table}.parquet")
    job = getattr(streaming_jobs, name)
    one, many = (sorted(map(str, job(spark, d).collect())) for d in (sf0001_dir, tmp_dir))
    assert one and len(one) == len(many)
    if name != "streaming_yearly_means":  # means may differ in the last digit
        assert one == many


def test_changed_lines_are_not_shuffled_by_file(spark, sf0001_dir):
    lines = spark.read.parquet(f"{sf0001_dir}/obs_lines.parquet")
    plan = deliveries.redelivery_line_changes(lines)._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning(file_name" in x]
    assert [x for x in shuffles if "line" in x]
    assert plan.count("FileScan") == 2


def test_code_variants_scan_once(spark, sf0001_dir):
    obs = spark.read.parquet(f"{sf0001_dir}/daily_obs.parquet")
    plan = profiles.code_variants(obs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
