"""Surrogate keys for new rows, and insert-only dimensions.

New ids are a 63-bit hash of the natural key, so they are the same on every
run, whatever the partitioning, and a rerun finds its earlier rows by name.
A hash that lands on an id already in use, or on another new row's id, is
replaced by hashes with further seeds until every id is used once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jigger.session import save_table

_POSITIVE = 0x7FFFFFFFFFFFFFFF
#: Hashes tried for a row before its key is taken to be repeated.
_SEEDS = 32


def _hash_id(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_POSITIVE))


def mint_ids(new_rows: DataFrame, key_cols: list[str], existing_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Give each new row an id derived from its key, unused by existing ids and
    by the other new rows. ``existing_ids`` has one column, ``id``; ``new_rows``
    has one row per key.

    The rows are written with their first ids. Only the ids, eight bytes a row,
    are then compared (few new ones reach the existing ones without a shuffle of
    these), and only rows whose id is used twice are hashed again, so
    almost always one comparison is all.
    """
    taken, settled, waiting = existing_ids.select(F.col("id").alias(id_col)), None, new_rows
    for seed in range(_SEEDS):
        tried = save_table(waiting.withColumn(id_col, _hash_id(seed, key_cols)), "new-ids")
        ids = tried.select(id_col)
        clashes = save_table(taken.join(ids, id_col).unionByName(ids.groupBy(id_col).count().where("count > 1").select(id_col))
                             .distinct(), "new-ids")
        if clashes.isEmpty():
            return tried if settled is None else settled.unionByName(tried)
        free = tried.join(clashes, id_col, "left_anti").select(*tried.columns)
        settled = free if settled is None else settled.unionByName(free)
        taken = taken.unionByName(free.select(id_col))
        waiting = tried.join(clashes, id_col, "left_semi").select(*new_rows.columns)
    raise ValueError(f"rows share an id after {_SEEDS} hashes; are there several with one key?")


def add_missing(dim: DataFrame, candidates: DataFrame, name_col: str = "name",
                defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert-only dimension: every stored row unchanged (``is_new`` false) plus one
    new row per distinct candidate name not stored by exact name (``is_new`` true)."""
    fresh = (candidates.select(F.col(name_col).alias("name"))
             .filter(F.col("name").isNotNull()).distinct()
             .join(dim.select("name"), "name", "left_anti"))
    fresh = mint_ids(fresh, ["name"], dim.select("id"))
    for col_name, value in (defaults or {}).items():
        fresh = fresh.withColumn(col_name, value)
    missing = [c for c in dim.columns if c not in fresh.columns]
    for c in missing:
        fresh = fresh.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return (dim.withColumn("is_new", F.lit(False))
            .unionByName(fresh.select(*dim.columns).withColumn("is_new", F.lit(True))))
