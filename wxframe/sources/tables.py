"""Stored Parquet tables of the project, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The project's own tables are read with their declared schema, so no
    footer-based inference or schema merge runs over thousands of files and
    a drifting file fails loudly instead of changing a type.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_obs")


def obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_lines")


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def tally_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tally_lines")
