"""Command-line jobs: ``python -m wxframe <job> ...`` (or via spark-submit).

Input paths are arguments.  Yearly-file inputs are either a folder of
'<year>.csv' text files (``--text``) or a Parquet table of delivered lines
(file_name, delivered_at, line).
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wxframe.operators import aggregates, raw_records, tally
from wxframe.plans import ingest, published_means, sql, station_tables, yearly_reports
from wxframe.schema import DEFAULT_YEARS
from wxframe.session import build_session
from wxframe.sinks import write_key_totals, write_single_csv, write_text_lines
from wxframe.sinks.files import CSV_OPTIONS
from wxframe.sources.parsing import parse_measurement_rows
from wxframe.sources.yearly_files import (
    current_deliveries,
    delivered_year_files,
    year_file_delivery_micros,
)


def _years(text: str) -> list[int]:
    """'2000-2018' or '2001,2005' (or a mix) as a list of years."""
    years = []
    for part in text.split(","):
        first, _, last = part.strip().partition("-")
        years.extend(range(int(first), int(last or first) + 1))
    return years


def _delivered_lines(spark: SparkSession, path: str, text: bool,
                     years: list[int]) -> tuple[DataFrame, dict[int, int] | None]:
    """Delivered yearly-file lines: a Parquet table, or text files read as
    one delivery each, stamped with the files' modification time.

    For text files the deliveries are known from that; jobs needn't look for them
    in the lines.
    """
    if not text:
        return spark.read.parquet(path), None
    stamps = year_file_delivery_micros(spark, path, years)
    return delivered_year_files(spark, path, years, stamps), stamps


def _lines(spark: SparkSession, path: str, text: bool) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line") if text \
        else spark.read.parquet(path).select("line")


def _print_records(rows: list[Row]) -> None:
    for r in rows:
        print(f"new record: {r.element} {r.value} at {r.station_id} on {r.dt}", flush=True)


def _print_alerts(rows: list[Row]) -> None:
    for r in rows:
        print(f"new record: {r.element} {r.value} at {r.station_id} on {r.dt}, "
              f"before {r.previous_value} ({r.file_name} of {r.delivered_at})", flush=True)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from wxframe.streaming import alerts, jobs as streaming

    common = dict(max_files_per_trigger=args.max_files_per_trigger,
                  available_now=args.once)
    if args.job == "stream-ingest":
        queries = [streaming.start_obs_ingest(spark, args.source, args.out, args.checkpoint,
                                              **common)]
    else:
        start = {"stream-key-totals": streaming.start_key_totals,
                 "stream-yearly-means": streaming.start_yearly_means,
                 "stream-records": partial(streaming.start_record_tracker, announce=_print_records),
                 "stream-record-alerts": partial(alerts.start_record_alerts, announce=_print_alerts),
                 }[args.job]
        queries = [start(spark, args.source, args.out, args.checkpoint, **common)]
    for query in queries:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxframe", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="load yearly files into a year-partitioned table "
                                        "(OUT/kind=observation) and quarantine")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")
    p.add_argument("--years", type=_years, default=list(DEFAULT_YEARS),
                   help="years to load, e.g. 2000-2018 or 2001,2005 (default 2000-2018)")
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("apply-deliveries", help="replace the years re-delivered in INPUT "
                                                  "in the load at OUT")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")
    p.add_argument("--years", type=_years, default=list(DEFAULT_YEARS),
                   help="years to load, e.g. 2000-2018 or 2001,2005 (default 2000-2018)")

    p = sub.add_parser("yearly-reports", help="all nine yearly reports from one load")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")
    p.add_argument("--years", type=_years, default=list(DEFAULT_YEARS),
                   help="years to load, e.g. 2000-2018 or 2001,2005 (default 2000-2018)")

    p = sub.add_parser("yearly-report", help="one of the nine yearly reports")
    p.add_argument("report", choices=list(yearly_reports.REPORT_ORDER))
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")
    p.add_argument("--years", type=_years, default=list(DEFAULT_YEARS),
                   help="years to report on, e.g. 2000-2018 or 2001,2005 (default 2000-2018)")

    for name, what in (
            ("published-means", "add new deliveries' yearly means to the table at OUT"),
            ("station-days", "one cleaned value per station, day and element"),
            ("station-histories", "every reading of the yearly files, arranged by station")):
        p = sub.add_parser(name, help=what)
        p.add_argument("input", help="Parquet table of (file_name, delivered_at, line)")
        p.add_argument("out")

    p = sub.add_parser("measurement-rows", help="load station, date, measurement and value of each "
                                                "line into a Parquet table")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true", help="INPUT is text, not a table of delivered lines")
    p.add_argument("--strict", action="store_true", help="fail on the first line that doesn't load")

    p = sub.add_parser("measurement-means", help="the example job: load, mean, one CSV")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("date-keyed-records", help="the map job: rewrite complete records")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")

    p = sub.add_parser("key-totals", help="the reduce job: sum counts per key")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--text", action="store_true")

    for name, what in (("stream-ingest", "append arriving yearly-file lines to a table"),
                       ("stream-key-totals", "running totals of arriving key-count lines"),
                       ("stream-yearly-means", "yearly means of arriving observations"),
                       ("stream-records", "all-time records of arriving observations"),
                       ("stream-record-alerts", "all-time records set by arriving yearly files")):
        p = sub.add_parser(name, help=what)
        p.add_argument("source", help="folder that Parquet files arrive in")
        p.add_argument("out")
        p.add_argument("checkpoint")
        p.add_argument("--once", action="store_true",
                       help="process what has arrived, then stop")
        p.add_argument("--max-files-per-trigger", type=int, default=1000,
                       help="files per micro-batch when a backlog is waiting")

    p = sub.add_parser("sql", help="run SQL over an observation table named 'observations'")
    p.add_argument("table")
    p.add_argument("query")
    p.add_argument("--out", help="folder for CSV files, written in parallel")
    p.add_argument("--single-file", action="store_true",
                   help="one CSV file, written by a single task: for small results")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"wxframe-{args.job}")

    if args.job == "ingest":
        lines, versions = _delivered_lines(spark, args.input, args.text, args.years)
        ingest.ingest_observation_files(lines, args.out, years=args.years, strict=args.strict,
                                        versions=versions)
    elif args.job == "apply-deliveries":
        lines, versions = _delivered_lines(spark, args.input, args.text, args.years)
        done = ingest.apply_deliveries(spark, lines, args.out, years=args.years, versions=versions)
        print("replaced years:", ", ".join(map(str, done)) or "none")
    elif args.job == "yearly-reports":
        lines, versions = _delivered_lines(spark, args.input, args.text, args.years)
        written = yearly_reports.run_yearly_reports(spark, lines, args.out, years=args.years,
                                                    versions=versions)
        written.orderBy("report", "year").show(written.count(), truncate=False)
    elif args.job == "yearly-report":
        lines, versions = _delivered_lines(spark, args.input, args.text, args.years)
        rows = yearly_reports.run_report(spark, lines, args.out, args.report, args.years, versions)
        rows.where(F.col("scope") == "final").show(truncate=False)
    elif args.job == "published-means":
        added = published_means.update_published_means(spark.read.parquet(args.input), args.out)
        print("added deliveries:", ", ".join(name for name, _ in added) or "none")
    elif args.job == "station-days":
        station_tables.build_station_days(spark.read.parquet(args.input), args.out)
    elif args.job == "station-histories":
        station_tables.build_station_histories(spark.read.parquet(args.input), args.out)
    elif args.job == "measurement-rows":
        lines = _lines(spark, args.input, True) if args.text \
            else current_deliveries(spark.read.parquet(args.input), years=None)
        ingest.load_measurement_rows(lines, args.out, strict=args.strict)
    elif args.job == "measurement-means":
        rows = parse_measurement_rows(_lines(spark, args.input, True), strict=args.strict)
        write_single_csv(aggregates.measurement_means(rows), args.out, ["measurement"])
    elif args.job == "date-keyed-records":
        records = raw_records.date_keyed_records(_lines(spark, args.input, args.text))
        write_text_lines(records, "record", args.out)
    elif args.job == "key-totals":
        write_key_totals(tally.key_count_totals(_lines(spark, args.input, args.text)), args.out)
    elif args.job.startswith("stream-"):
        _run_stream(spark, args)
    elif args.job == "sql":
        result = sql.query_observations(spark, spark.read.parquet(args.table), args.query)
        if args.out:
            if args.single_file:
                write_single_csv(result, args.out)
            else:
                result.write.options(**CSV_OPTIONS).csv(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
