"""Readers for the landed zone: tables of raw CSV rows and raw API responses.

A data folder holds one Parquet table per landed input (``price_rows.parquet``,
``trend_rows.parquet``, ...). Each is read with its declared schema, so a file with a
drifted layout fails at read time instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake import schemas


def landed_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    schema = schemas.LANDED_TABLES[table]
    return spark.read.schema(schema).parquet(landed_path(data_dir, table))


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "price_rows")


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "trend_rows")


def coin_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "coin_meta")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "watchlists")


def coin_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "coin_docs")


def chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "chart_responses")


def interest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "interest_responses")


def model_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "model_hours")
