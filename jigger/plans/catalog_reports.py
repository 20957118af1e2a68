"""Queries over a stored catalog: counts, recipe cards, export view and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jigger.functions import text
from jigger.functions.sql import fold_sql, strip_sql
from jigger.session import save_table
from jigger.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def count_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the recipe and link tables, orphans and repeated keys included."""
    rows = (_t(spark, tables_dir, "cocktail").select(F.lit(True).alias("is_recipe"))
            .unionByName(_t(spark, tables_dir, "cocktail_ingredient").select(F.lit(False).alias("is_recipe"))))
    return rows.agg(F.count_if("is_recipe").alias("cocktails"),
                    F.count_if(~F.col("is_recipe")).alias("cocktail_ingredients"))


COUNT_CATALOG_ROWS_SQL = """
SELECT (SELECT count(*) FROM cocktail) AS cocktails, (SELECT count(*) FROM cocktail_ingredient) AS cocktail_ingredients
"""


def card(cocktail: DataFrame, links: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Links whose recipe and ingredient both exist, with the names attached."""
    recipes = cocktail.select(F.col("id").alias("cocktail_id"), "name")
    ingredients = ingredient.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    return (links.join(recipes, "cocktail_id").join(ingredients, "ingredient_id")
            .select("cocktail_id", "name", "ingredient", "ingredient_order", "quantity"))


def recipe_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe with its ingredients, positions and quantities."""
    return card(_t(spark, tables_dir, "cocktail"), _t(spark, tables_dir, "cocktail_ingredient"),
                _t(spark, tables_dir, "ingredient"))


RECIPE_CARD_SQL = """
SELECT ci.cocktail_id, c.name, i.name AS ingredient, ci.ingredient_order, ci.quantity
FROM cocktail_ingredient ci JOIN cocktail c ON c.id = ci.cocktail_id JOIN ingredient i ON i.id = ci.ingredient_id
"""


def random_recipe(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The card of one recipe picked at random among those with a card.

    The pick is the recipe with the smallest hash of (seed, id): the same seed
    and data give the same recipe whatever the partitioning, and it costs one
    global min aggregate, combined on the map side."""
    full = recipe_card(spark, tables_dir)
    pick = full.agg(F.min_by("cocktail_id", F.struct(F.xxhash64(F.lit(seed), "cocktail_id"), "cocktail_id"))
                    .alias("cocktail_id"))
    # One row by construction.
    return full.join(F.broadcast(pick), "cocktail_id").select(
        "cocktail_id", "name", "ingredient", "ingredient_order", "quantity")


def order_recipe_card(spark: SparkSession, tables_dir: str, cocktail_id: int = 1) -> DataFrame:
    """One recipe's card in serving order: position (missing last), then ingredient."""
    one = recipe_card(spark, tables_dir).filter(F.col("cocktail_id") == cocktail_id)
    w = Window.orderBy(F.asc_nulls_last("ingredient_order"), F.asc("ingredient"), F.asc_nulls_first("quantity"))
    return one.select("ingredient", "ingredient_order", "quantity",
                      F.row_number().over(w).cast("int").alias("card_rank"))


ORDER_RECIPE_CARD_SQL = f"""
SELECT ingredient, ingredient_order, quantity,
       CAST(row_number() OVER (ORDER BY ingredient_order ASC NULLS LAST, ingredient ASC, quantity ASC NULLS FIRST)
            AS INTEGER) AS card_rank
FROM ({RECIPE_CARD_SQL}) WHERE cocktail_id = 1
"""


def cocktail_full_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested row per recipe: its glass name and its ordered ingredient list."""
    cocktail = _t(spark, tables_dir, "cocktail")
    glass = _t(spark, tables_dir, "glass_type").select(F.col("id").alias("glass_type_id"), F.col("name").alias("glass"))
    ingredients = _t(spark, tables_dir, "ingredient").select(F.col("id").alias("ingredient_id"),
                                                              F.col("name").alias("ingredient"))
    items = (_t(spark, tables_dir, "cocktail_ingredient").join(ingredients, "ingredient_id")
             .groupBy("cocktail_id").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("ingredient_order").isNull().alias("k"), "ingredient_order", "ingredient", "quantity")))
                 .alias("items")))
    def element(x: Column) -> Column:
        return F.struct(x["ingredient"].alias("ingredient"), x["ingredient_order"].alias("ingredient_order"),
                        x["quantity"].alias("quantity"))

    return (cocktail.join(glass, "glass_type_id", "left")
            .join(items, cocktail["id"] == items["cocktail_id"], "left")
            .select(F.col("id").alias("cocktail_id"), "name", "category", "glass",
                    F.coalesce(F.transform("items", element),
                               F.array().cast("array<struct<ingredient:string,ingredient_order:int,quantity:string>>"))
                    .alias("ingredients")))


def _wanted_keys(spark: SparkSession, wanted: list[str]) -> DataFrame:
    return (spark.createDataFrame([(w,) for w in wanted], "wanted string")
            .select(text.fold_key("wanted").alias("key")).filter(F.col("key").isNotNull()).distinct())


def _matching_links(spark: SparkSession, tables_dir: str, wanted: list[str]) -> DataFrame:
    """(cocktail_id, wanted key) for links to existing ingredients matching a wanted name."""
    keys = _wanted_keys(spark, wanted)
    ingredients = (_t(spark, tables_dir, "ingredient")
                   .select(F.col("id").alias("ingredient_id"), text.fold_key("name").alias("key"))
                   .join(keys, "key"))
    return (_t(spark, tables_dir, "cocktail_ingredient").select("cocktail_id", "ingredient_id")
            .join(ingredients, "ingredient_id").select("cocktail_id", "key"))


def search_by_ingredient_any(spark: SparkSession, tables_dir: str,
                             wanted: tuple[str, ...] = ("lime juice", " GINGER BEER", "Gin")) -> DataFrame:
    """Recipes using any of the wanted ingredients (case and padding ignored)."""
    matched = (_matching_links(spark, tables_dir, list(wanted)).groupBy("cocktail_id")
               .agg(F.count_distinct("key").cast("int").alias("matched")))
    recipes = _t(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id"), "name")
    return recipes.join(matched, "cocktail_id").select("cocktail_id", "name", "matched")


def _wanted_sql(wanted: tuple[str, ...]) -> str:
    values = ", ".join("('" + w.replace("'", "''") + "')" for w in wanted)
    return f"(SELECT DISTINCT {fold_sql('w')} AS key FROM (VALUES {values}) t(w) WHERE {strip_sql('w')} <> '')"


SEARCH_BY_INGREDIENT_ANY_SQL = f"""
SELECT c.id AS cocktail_id, c.name, CAST(count(DISTINCT k.key) AS INTEGER) AS matched
FROM cocktail c JOIN cocktail_ingredient ci ON ci.cocktail_id = c.id
JOIN ingredient i ON i.id = ci.ingredient_id
JOIN {_wanted_sql(("lime juice", " GINGER BEER", "Gin"))} k ON {fold_sql('i.name')} = k.key
GROUP BY c.id, c.name
"""


def search_by_ingredient_all(spark: SparkSession, tables_dir: str,
                             wanted: tuple[str, ...] = ("Vodka", "lime juice")) -> DataFrame:
    """Recipes using every wanted ingredient, with their number of links."""
    n_wanted = _wanted_keys(spark, list(wanted)).count()
    full = (_matching_links(spark, tables_dir, list(wanted)).groupBy("cocktail_id")
            .agg(F.count_distinct("key").alias("m"))
            .filter(F.col("m") == n_wanted).select("cocktail_id"))
    ingredients = _t(spark, tables_dir, "ingredient").select(F.col("id").alias("ingredient_id"))
    links = (_t(spark, tables_dir, "cocktail_ingredient").join(ingredients, "ingredient_id")
             .groupBy("cocktail_id").agg(F.count(F.lit(1)).alias("links")))
    recipes = _t(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id"), "name")
    return recipes.join(full, "cocktail_id").join(links, "cocktail_id").select("cocktail_id", "name", "links")


SEARCH_BY_INGREDIENT_ALL_SQL = f"""
WITH k AS {_wanted_sql(("Vodka", "lime juice"))},
m AS (SELECT ci.cocktail_id, count(DISTINCT k.key) AS m FROM cocktail_ingredient ci
      JOIN ingredient i ON i.id = ci.ingredient_id JOIN k ON {fold_sql('i.name')} = k.key GROUP BY ci.cocktail_id),
l AS (SELECT ci.cocktail_id, count(*) AS links FROM cocktail_ingredient ci JOIN ingredient i ON i.id = ci.ingredient_id
      GROUP BY ci.cocktail_id)
SELECT c.id AS cocktail_id, c.name, l.links FROM cocktail c JOIN m ON m.cocktail_id = c.id
JOIN l ON l.cocktail_id = c.id WHERE m.m = (SELECT count(*) FROM k)
"""


#: Kinds of second ingredient that recipes and pantries are told apart by.
_SECOND_KINDS = 256


def recipes_from_pantry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pantry user, the number of recipes whose every linked ingredient they have.

    No user is paired with every recipe. Recipes with the same ingredients are
    counted first. Each such list is anchored on the two ingredients that the fewest
    users hold, and meets only users who have the first and one of the second's
    kind. The whole list is checked within that join, so pairs of a user and a
    recipe are never written or shuffled, only counts per user."""
    pantry = _t(spark, tables_dir, "pantry")
    owned = (pantry.select("user_id", text.fold_key("ingredient").alias("key"))
             .filter(F.col("key").isNotNull()).distinct())
    recipe_ids = _t(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id")).distinct()
    ingredients = _t(spark, tables_dir, "ingredient").select(
        F.col("id").alias("ingredient_id"), text.fold(text.strip("name")).alias("key"))
    # Spellings of one name count as one ingredient; one that nobody holds has no holders.
    holders = owned.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    items = (ingredients.groupBy("key").agg(F.min("ingredient_id").alias("id")).join(holders, "key", "left")
             .select("key", F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "id").alias("item")))
    items = save_table(items, "pantry")
    recipes = (_t(spark, tables_dir, "cocktail_ingredient").select("cocktail_id", "ingredient_id")
               .join(ingredients.join(items, "key").select("ingredient_id", "item"), "ingredient_id")
               .join(recipe_ids, "cocktail_id", "left_semi")
               .groupBy("cocktail_id").agg(F.sort_array(F.collect_set("item")).alias("need"))
               .filter(F.col("need")[0]["holders"] > 0)
               .groupBy(F.col("need")["id"].alias("need")).agg(F.count(F.lit(1)).alias("recipes")))
    have = (owned.join(items, "key").groupBy("user_id")
            .agg(F.sort_array(F.collect_set("item"))["id"].alias("have")))

    def kind(item):
        return F.pmod(F.xxhash64(item), F.lit(_SECOND_KINDS)).cast("int")

    # A recipe of one ingredient has kind -1, which every holder of that ingredient is offered.
    recipes = recipes.select("need", "recipes", F.col("need")[0].alias("anchor"),
                             F.when(F.size("need") > 1, kind(F.get("need", F.lit(1)))).otherwise(-1).alias("second"))
    offers = (have.select("user_id", "have", F.posexplode("have").alias("at", "anchor"))
              .select("user_id", "have", "anchor", F.explode(F.array_distinct(F.concat(
                  F.array(F.lit(-1)), F.transform(F.slice("have", F.col("at") + 2, F.size("have")), kind)))).alias("second")))
    makeable = (offers.hint("merge").join(recipes, ["anchor", "second"])
                .filter(F.size(F.array_except("need", "have")) == 0)
                .groupBy("user_id").agg(F.sum("recipes").alias("makeable")))
    users = (pantry.groupBy("user_id").agg(
        F.count_distinct(text.fold_key("ingredient")).alias("pantry_items")))
    return (users.join(makeable, "user_id", "left")
            .select("user_id", F.col("pantry_items").cast("bigint"),
                    F.coalesce("makeable", F.lit(0)).cast("bigint").alias("makeable")))


RECIPES_FROM_PANTRY_SQL = f"""
WITH owned AS (SELECT DISTINCT user_id, {fold_sql('ingredient')} AS key FROM pantry
               WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> ''),
req AS (SELECT DISTINCT ci.cocktail_id, {fold_sql('i.name')} AS key FROM cocktail_ingredient ci
        JOIN ingredient i ON i.id = ci.ingredient_id WHERE ci.cocktail_id IN (SELECT id FROM cocktail)),
users AS (SELECT DISTINCT user_id FROM pantry),
pairs AS (SELECT u.user_id, r.cocktail_id FROM users u, (SELECT DISTINCT cocktail_id FROM req) r
          WHERE NOT EXISTS (SELECT 1 FROM req q WHERE q.cocktail_id = r.cocktail_id
                            AND NOT EXISTS (SELECT 1 FROM owned o WHERE o.user_id = u.user_id AND o.key = q.key)))
SELECT u.user_id, (SELECT count(*) FROM owned o WHERE o.user_id = u.user_id) AS pantry_items,
       (SELECT count(*) FROM pairs p JOIN cocktail c ON c.id = p.cocktail_id WHERE p.user_id = u.user_id) AS makeable
FROM users u
"""


def recipes_without_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes with no link to an existing ingredient, with their dangling links."""
    ingredients = _t(spark, tables_dir, "ingredient").select(F.col("id").alias("ingredient_id"),
                                                              F.lit(True).alias("exists"))
    stats = (_t(spark, tables_dir, "cocktail_ingredient").join(ingredients, "ingredient_id", "left")
             .groupBy("cocktail_id").agg(F.count_if(F.col("exists").isNotNull()).alias("good"),
                                         F.count_if(F.col("exists").isNull()).alias("dangling")))
    cocktail = _t(spark, tables_dir, "cocktail")
    return (cocktail.join(stats, cocktail["id"] == stats["cocktail_id"], "left")
            .filter(F.coalesce("good", F.lit(0)) == 0)
            .select(F.col("id").alias("cocktail_id"), "name", "source",
                    F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling_links")))


RECIPES_WITHOUT_LINKS_SQL = """
SELECT c.id AS cocktail_id, c.name, c.source,
       (SELECT count(*) FROM cocktail_ingredient ci WHERE ci.cocktail_id = c.id
          AND ci.ingredient_id NOT IN (SELECT id FROM ingredient)) AS dangling_links
FROM cocktail c
WHERE NOT EXISTS (SELECT 1 FROM cocktail_ingredient ci JOIN ingredient i ON i.id = ci.ingredient_id
                  WHERE ci.cocktail_id = c.id)
"""


def image_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe source, recipes and those with a usable image; plus unattached images."""
    cocktail = _t(spark, tables_dir, "cocktail").select("id", "source")
    images = _t(spark, tables_dir, "cocktail_images").select("cocktail_id", "image_path")
    ids = cocktail.select(F.col("id").alias("cid")).distinct()
    usable = (images.filter(F.col("image_path").isNotNull() & F.col("cocktail_id").isNotNull())
              .select("cocktail_id").distinct())
    per_source = (cocktail.join(usable, cocktail["id"] == usable["cocktail_id"], "left")
                  .groupBy("source").agg(F.count(F.lit(1)).alias("recipes"),
                                          F.count("cocktail_id").alias("with_image")))
    unattached = (images.join(ids, images["cocktail_id"] == ids["cid"], "left")
                  .filter(F.col("cid").isNull())
                  .agg(F.count(F.lit(1)).alias("with_image"))
                  .select(F.lit("unattached").alias("source"), F.lit(0).cast("bigint").alias("recipes"), "with_image"))
    return per_source.unionByName(unattached)


IMAGE_COVERAGE_SQL = """
SELECT source, count(*) AS recipes,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cocktail_images m WHERE m.cocktail_id = c.id
                                       AND m.image_path IS NOT NULL)) AS with_image
FROM cocktail c GROUP BY source
UNION ALL
SELECT 'unattached', 0, count(*) FROM cocktail_images m
WHERE m.cocktail_id IS NULL OR m.cocktail_id NOT IN (SELECT id FROM cocktail)
"""
