"""Readers for the staging feeds and catalog tables stored as Parquet.

Every reader applies the declared schema, so Spark reads only the declared
columns (extra columns in the files are never scanned) and a missing optional
column reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jigger import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLE_SCHEMAS[name])


def read_cocktail_db(spark: SparkSession, tables_dir: str, with_arrival: bool = False) -> DataFrame:
    """The first staging feed: the seven named columns, optionally with loaded_at."""
    schema = schemas.COCKTAIL_DB_ARRIVAL_SCHEMA if with_arrival else schemas.COCKTAIL_DB_SCHEMA
    return read_parquet(spark, table_path(tables_dir, "the_cocktail_db"), schema)


def read_boston(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second staging feed: five columns, positions as text."""
    return read_parquet(spark, table_path(tables_dir, "boston_cocktails"), schemas.BOSTON_SCHEMA)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with every column the files hold, for profiling."""
    return spark.read.parquet(table_path(tables_dir, name))
