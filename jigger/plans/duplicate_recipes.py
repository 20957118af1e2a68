"""Merge recipes that are stored more than once, and everything that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger import schemas
from jigger.plans.imports import import_into_store, imported_sql
from jigger.session import new_work_dir, save_table
from jigger.sources.catalog import CatalogStore
from jigger.sources.tables import read_table

#: Tables whose ``cocktail_id`` follows a merged recipe.
REFERRING = ("cocktail_ingredient", "ratings", "measurements", "cocktail_images")


def surviving_ids(cocktails: DataFrame) -> DataFrame:
    """(cocktail_id, stays): for every recipe that is stored under a smaller id too, with the
    same name and source, that smallest id. Recipes without a source are never merged."""
    named = cocktails.filter("name is not null and source is not null")
    smallest = named.groupBy("name", "source").agg(F.min("id").alias("stays"), F.max("id").alias("last")).filter("stays < last")
    return (named.join(smallest, ["name", "source"]).filter("id > stays")
            .select(F.col("id").alias("cocktail_id"), "stays").distinct())


def move_rows(table: DataFrame, moves: DataFrame) -> DataFrame:
    """``table`` with ``cocktail_id`` following the map of ``surviving_ids``, and whether each row ``moved``."""
    joined = table.join(moves, "cocktail_id", "left")
    columns = [F.coalesce("stays", "cocktail_id").alias(c) if c == "cocktail_id" else F.col(c) for c in table.columns]
    return joined.select(*columns, F.col("stays").isNotNull().alias("moved"))


def unique_links(links: DataFrame) -> DataFrame:
    """One link per recipe and ingredient. A link the recipe had goes before one that was
    ``moved`` to it; among equals the smallest in its columns stays. The minimum is taken on
    the map side first, so a recipe with very many links is no burden to one task."""
    rest = [c for c in links.columns if c not in ("cocktail_id", "ingredient_id", "moved")]
    return (links.groupBy("cocktail_id", "ingredient_id").agg(F.min(F.struct("moved", *rest)).alias("link"))
            .select("cocktail_id", "ingredient_id", *[f"link.{c}" for c in rest]))


def merge_duplicates(tables: dict[str, DataFrame], store: CatalogStore) -> DataFrame:
    """Merge the repeated recipes of ``tables`` and publish all of them as one version of ``store``.

    Returns, for the recipes and each referring table: table_name, rows_before, rows_moved
    and rows_after. Running it again on the result changes nothing."""
    spark = store.spark
    moves = save_table(surviving_ids(tables["cocktail"]), "merge")
    gone = moves.select(F.col("cocktail_id").alias("id"))
    moved = {name: save_table(move_rows(tables[name], moves), "merge") for name in REFERRING}
    after = {name: df.drop("moved") for name, df in moved.items()}
    after["cocktail_ingredient"] = unique_links(moved["cocktail_ingredient"])
    after["cocktail"] = tables["cocktail"].join(gone, "id", "left_anti")
    _, counts = store.publish({**tables, **after}, label="merged duplicates", check_counts=False)

    sizes = [df.select(F.lit(name).alias("table_name"), "moved") for name, df in moved.items()]
    sizes.append(tables["cocktail"].select(F.lit("cocktail").alias("table_name"), F.lit(False).alias("moved")))
    before = sizes[0]
    for part in sizes[1:]:
        before = before.unionByName(part)
    before = {r["table_name"]: r for r in before.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("moved")).collect()}
    rows = [(name, before[name]["n"] if name in before else 0, before[name]["moved"] if name in before else 0, counts[name])
            for name in ("cocktail", *REFERRING)]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_moved bigint, rows_after bigint")


def merge_duplicate_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both feeds, then merge the recipes that the catalog holds more than once."""
    _, store, version, _ = import_into_store(spark, tables_dir, schemas.SOURCES)
    tables = store.read(version).import_tables()
    tables |= {name: read_table(spark, tables_dir, name) for name in REFERRING if name not in tables}
    return merge_duplicates(tables, CatalogStore(spark, new_work_dir(spark, "merged")))


MERGE_DUPLICATE_RECIPES_SQL = f"""{imported_sql()},
moves AS (SELECT * FROM (SELECT id AS old, min(id) OVER (PARTITION BY name, source) AS stays FROM cocktail
                         WHERE source IS NOT NULL) WHERE old <> stays),
links AS (SELECT CAST(cocktail_id AS VARCHAR) AS cid, CAST(ingredient_id AS VARCHAR) AS iid FROM cocktail_ingredient
          UNION ALL SELECT cid, iid FROM pairs p
          WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.cid = p.cid AND s.iid = p.iid)),
recipes AS (SELECT (SELECT count(*) FROM cocktail) + count(*) AS n FROM h
            WHERE NOT EXISTS (SELECT 1 FROM cocktail c WHERE c.name = h.name AND c.source = h.source))
SELECT 'cocktail' AS table_name, n AS rows_before, CAST(0 AS BIGINT) AS rows_moved,
       n - (SELECT count(*) FROM moves) AS rows_after FROM recipes
UNION ALL SELECT 'cocktail_ingredient', count(*), count(stays), count(DISTINCT (coalesce(CAST(stays AS VARCHAR), cid), iid))
          FROM links LEFT JOIN moves ON CAST(old AS VARCHAR) = cid
UNION ALL SELECT 'ratings', count(*), count(stays), count(*) FROM ratings LEFT JOIN moves ON old = cocktail_id
UNION ALL SELECT 'measurements', count(*), count(stays), count(*) FROM measurements LEFT JOIN moves ON old = cocktail_id
UNION ALL SELECT 'cocktail_images', count(*), count(stays), count(*) FROM cocktail_images LEFT JOIN moves ON old = cocktail_id
"""
