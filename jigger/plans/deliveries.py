"""Recipe deliveries: imported one after another into a named catalog store, or folded into the recipe table at once.

All lines with one time of delivery belong together. A delivery with a single faulty recipe
is rejected as a whole, so the catalog never holds half of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger.functions.sql import glass_sql, overflow_sql, strip_sql
from jigger.operators import staging
from jigger.plans.imports import merge_headers, plan_small_import, run_import
from jigger.session import new_work_dir, save_table
from jigger.sources.catalog import CatalogStore, read_catalog
from jigger.sources.tables import read_table

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.conform_deliveries(read_table(spark, tables_dir, "recipe_deliveries"))


def delivery_problems(headers: DataFrame) -> DataFrame:
    """(delivered_at, problems): the different problems of each delivery, in order; none if it can be imported.
    ``headers`` are recipe headers by delivery."""
    found = staging.abort_checks(headers, "delivered_at").select("delivered_at", "problem")
    sound = headers.select("delivered_at", F.lit(None).cast("string").alias("problem"))
    return found.unionByName(sound).groupBy("delivered_at").agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def import_into(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Import all deliveries of ``tables_dir``, oldest first, into the store in ``store_dir``.

    A new store starts as the catalog of ``tables_dir``; an existing one is built on, so
    importing the same deliveries again ends with the same tables. Each accepted delivery
    becomes a version of its own; a rejected one leaves the store as it is. Returns, per
    delivery, its problems and the size of each table after it."""
    store = CatalogStore(spark, store_dir)
    version = store.open(read_catalog(spark, tables_dir))
    counts = store.row_counts(version)
    lines = read_deliveries(spark, tables_dir)
    when = F.unix_micros("delivered_at").alias("micros")
    rows = []
    for row in (delivery_problems(staging.recipe_headers(lines, "delivered_at"))
                .select(when, "problems").orderBy("micros").collect()):  # one row per delivery
        delivered_at = _EPOCH + dt.timedelta(microseconds=row["micros"])
        if not row["problems"]:
            own = lines.filter(F.col("delivered_at") == F.lit(delivered_at)).drop("delivered_at")
            plan = plan_small_import(own, store.read(version), run_at=delivered_at)
            version, counts = run_import(spark, plan, store, label=delivered_at.isoformat(), base=version,
                                         checked=True, keep=False)
        rows.append((delivered_at, row["problems"], counts["glass_type"], counts["ingredient"], counts["cocktail"],
                     counts["cocktail_ingredient"]))
    return spark.createDataFrame(rows, "delivered_at timestamp, problems array<string>, glasses bigint, "
                                       "ingredients bigint, recipes bigint, links bigint")


def import_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all deliveries into a store of their own under the shared folder."""
    return import_into(spark, tables_dir, new_work_dir(spark, "deliveries"))


def latest_headers(headers: DataFrame) -> DataFrame:
    """What many deliveries leave of each recipe, in one pass: the category of the last one,
    even if NULL, and the last glass, description and instructions that are not."""
    def last(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("delivered_at"))).alias(column)

    return headers.groupBy("source", "name").agg(
        F.max_by("category", "delivered_at").alias("category"), *map(last, ("glass", *staging.RECIPE_TEXTS)))


def merge_delivered_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recipe table after all accepted deliveries, glass ids shown as glass names."""
    headers = save_table(staging.recipe_headers(read_deliveries(spark, tables_dir), "delivered_at"), "deliveries")
    rejected = staging.abort_checks(headers, "delivered_at").select("delivered_at").distinct()
    batch = latest_headers(headers.join(rejected, "delivered_at", "left_anti"))
    glass_dim, cocktails = merge_headers(batch, read_catalog(spark, tables_dir))
    glass = glass_dim.select(F.col("id").alias("glass_type_id"), F.col("name").alias("glass"))
    return cocktails.join(glass, "glass_type_id", "left").select(
        "name", "source", "category", "glass", "description", "instructions", "timing", "taste_profile",
        "iba_classification", "aliases")


_ACCEPTED_SQL = f"""
WITH h AS (SELECT delivered_at, source, name, max(category) AS category, max(glass) AS raw_glass,
                  max(description) AS description, max(instructions) AS instructions,
                  count(*) FILTER (WHERE ingredient IS NOT NULL AND {overflow_sql('position')}) AS too_large
           FROM recipe_deliveries GROUP BY delivered_at, source, name),
faults AS (SELECT delivered_at, 'null_name' AS problem FROM h WHERE name IS NULL
           UNION SELECT delivered_at, 'blank_glass' FROM h WHERE raw_glass <> '' AND {strip_sql('raw_glass')} = ''
           UNION SELECT delivered_at, 'position_overflow' FROM h WHERE too_large > 0),
good AS (SELECT *, {glass_sql('raw_glass')} AS glass FROM h
         WHERE delivered_at NOT IN (SELECT delivered_at FROM faults))
"""

MERGE_DELIVERED_RECIPES_SQL = f"""{_ACCEPTED_SQL},
latest AS (SELECT source, name, max(delivered_at) AS delivered_at,
                  arg_max(glass, delivered_at) FILTER (WHERE glass IS NOT NULL) AS glass,
                  arg_max(description, delivered_at) FILTER (WHERE description IS NOT NULL) AS description,
                  arg_max(instructions, delivered_at) FILTER (WHERE instructions IS NOT NULL) AS instructions
           FROM good GROUP BY source, name),
batch AS (SELECT l.*, g.category FROM latest l JOIN good g USING (source, name, delivered_at))
SELECT coalesce(c.name, b.name) AS name, coalesce(c.source, b.source) AS source,
       CASE WHEN b.name IS NOT NULL THEN b.category ELSE c.category END AS category,
       coalesce(b.glass, t.name) AS glass, coalesce(b.description, c.description) AS description,
       coalesce(b.instructions, c.instructions) AS instructions, c.timing, c.taste_profile, c.iba_classification, c.aliases
FROM cocktail c FULL JOIN batch b ON b.name = c.name AND b.source = c.source LEFT JOIN glass_type t ON t.id = c.glass_type_id
"""

# Each glass, ingredient, recipe and link counts from the first accepted delivery that adds it.
IMPORT_DELIVERIES_SQL = f"""{_ACCEPTED_SQL},
lines AS (SELECT DISTINCT delivered_at, source, name, {strip_sql('ingredient')} AS ingredient FROM recipe_deliveries
          WHERE {strip_sql('ingredient')} <> '' AND delivered_at NOT IN (SELECT delivered_at FROM faults)),
links AS (SELECT coalesce(CAST(c.id AS VARCHAR), 'new:' || l.source || ':' || l.name) AS cid,
                 coalesce(CAST(i.id AS VARCHAR), 'new:' || l.ingredient) AS iid, min(l.delivered_at) AS first
          FROM lines l LEFT JOIN cocktail c ON c.name = l.name AND c.source = l.source
          LEFT JOIN ingredient i ON i.name = l.ingredient GROUP BY 1, 2),
added AS (SELECT 'glass' AS kind, min(delivered_at) AS first FROM good
          WHERE glass IS NOT NULL AND glass NOT IN (SELECT name FROM glass_type) GROUP BY glass
          UNION ALL SELECT 'ingredient', min(delivered_at) FROM lines
          WHERE ingredient NOT IN (SELECT name FROM ingredient) GROUP BY ingredient
          UNION ALL SELECT 'recipe', min(delivered_at) FROM good g
          WHERE NOT EXISTS (SELECT 1 FROM cocktail c WHERE c.name = g.name AND c.source = g.source) GROUP BY source, name
          UNION ALL SELECT 'link', first FROM links l
          WHERE NOT EXISTS (SELECT 1 FROM cocktail_ingredient s
                            WHERE CAST(s.cocktail_id AS VARCHAR) = l.cid AND CAST(s.ingredient_id AS VARCHAR) = l.iid)),
deliveries AS (SELECT DISTINCT delivered_at FROM recipe_deliveries)
SELECT d.delivered_at, coalesce((SELECT list(problem ORDER BY problem) FROM faults f WHERE f.delivered_at = d.delivered_at),
                                CAST([] AS VARCHAR[])) AS problems,
       (SELECT count(*) FROM glass_type) + count(*) FILTER (WHERE kind = 'glass') AS glasses,
       (SELECT count(*) FROM ingredient) + count(*) FILTER (WHERE kind = 'ingredient') AS ingredients,
       (SELECT count(*) FROM cocktail) + count(*) FILTER (WHERE kind = 'recipe') AS recipes,
       (SELECT count(*) FROM cocktail_ingredient) + count(*) FILTER (WHERE kind = 'link') AS links
FROM deliveries d LEFT JOIN added a ON a.first <= d.delivered_at GROUP BY d.delivered_at
"""
