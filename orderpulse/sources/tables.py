"""Readers for the pipeline's tables.

A table is read from ``<data_dir>/<name>.parquet`` with its fixed schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_store")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_bodies")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dead_letter_archive")


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def batch_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_acks")


def snapshot_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_frames")
