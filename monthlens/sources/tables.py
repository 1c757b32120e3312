"""Readers for the raw tables of an energy-outlook data folder.

Each reader selects only the columns the analytics use, so Parquet scans
read just those columns; filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = [
    "extract_id",
    "release",
    "period",
    "series_id",
    "series_description",
    "value",
    "unit",
    "loaded_at",
]

RESPONSE_COLUMNS = ["response_id", "fetched_at", "release", "http_status", "requested_series", "body"]

CATALOG_COLUMNS = [
    "series_id",
    "area_id",
    "role",
    "alias",
    "total_series_id",
    "description",
    "unit",
    "frequency",
    "first_period",
    "updated_at",
]

AREA_COLUMNS = [
    "area_id",
    "area_name",
    "country_code",
    "commodity",
    "total_series_id",
    "driver_series_id",
    "opened_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long records of the volume series, as landed."""
    return read_table(spark, data_dir, "observations", FEED_COLUMNS)


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long records of the driver price series, same layout as observations."""
    return read_table(spark, data_dir, "price_records", FEED_COLUMNS)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved service responses, one row per fetch, with the JSON body as text."""
    return read_table(spark, data_dir, "responses", RESPONSE_COLUMNS)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog", CATALOG_COLUMNS)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas", AREA_COLUMNS)
