"""Structured Streaming versions of the ingest, reduce and report jobs.

Each job reads arriving Parquet files, keeps its progress (and any running
state) in a checkpoint folder, and writes in a way that is exactly-once
across stops and restarts: the file sink's commit log for appended rows,
and idempotent per-batch folders for running aggregates.
"""
