"""Shared helpers for the tests: building small catalogs and comparing results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from jigger import schemas
from jigger.sources.catalog import Catalog


def empty_catalog(spark: SparkSession) -> Catalog:
    def empty(name):
        return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
    return Catalog(glass_type=empty("glass_type"), ingredient=empty("ingredient"),
                   cocktail=empty("cocktail"), cocktail_ingredient=empty("cocktail_ingredient"))


def rows(df: DataFrame, cols=None) -> list[tuple]:
    if cols is not None:
        df = df.select(*cols)
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def _sort_key(t):
    return tuple((v is None, str(v)) for v in t)


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "as_tuple") and not isinstance(value, tuple):  # Decimal
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    a = sorted((tuple(normalize(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in right), key=_sort_key)
    return a == b
