"""Parquet working tables: read with the declared schema, nothing inferred."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.schema import LIVE_RATINGS, MOVIES, RATERS, RATING_COLUMNS, RATINGS, conform


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one Parquet table with a declared schema.

    Giving the schema skips footer inference; the conforming cast is a no-op
    when the stored types already match, so the scan keeps column pruning and
    filter pushdown.
    """
    return conform(spark.read.schema(schema).parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "movies"), MOVIES)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "ratings"), RATINGS)


def read_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "raters"), RATERS)


def read_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "live_ratings"), LIVE_RATINGS)


def read_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the ratings table and of the live feed together."""
    live = read_live_ratings(spark, data_dir).select(*RATING_COLUMNS)
    return read_ratings(spark, data_dir).unionByName(live)
