"""Quantities as numbers: unit normalization and recipe strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger.functions.quantity import split_quantity
from jigger.sources.tables import read_boston, read_cocktail_db, read_table


def normalize_quantity_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct free-text quantity of the link table and both feeds, split
    into an amount and a standard unit, with its volume in millilitres when the
    unit is a volume, and how often each source uses it.

    Texts are counted per source first (combined on the map side), so parsing
    runs once per distinct text, not once per line."""
    texts = (read_table(spark, tables_dir, "cocktail_ingredient").select(
                 F.lit("cocktail_ingredient").alias("source"), F.col("quantity").alias("raw"))
             .unionByName(read_cocktail_db(spark, tables_dir).select(
                 F.lit("the_cocktail_db").alias("source"), F.col("measure").alias("raw")))
             .unionByName(read_boston(spark, tables_dir).select(
                 F.lit("boston_cocktails").alias("source"), F.col("measure").alias("raw"))))
    counted = (texts.filter(F.col("raw").isNotNull()).groupBy("raw").agg(
        F.count_if(F.col("source") == "cocktail_ingredient").alias("link_uses"),
        F.count_if(F.col("source") != "cocktail_ingredient").alias("feed_uses")))
    return split_quantity(counted, "raw").select("raw", "amount", "unit", "ml", "link_uses", "feed_uses")


def estimate_recipe_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the estimated alcohol by volume of its measured ingredients.

    Links with a volume (amount and a volume unit) count. Ingredients whose alcohol
    content is missing or outside 0 to 100 are not known to be free of alcohol, so
    their volume is left out: abv is alcohol_ml over known_ml, NULL when nothing is
    known, and known_ml beside total_ml tells how much of the drink it speaks for."""
    ingredients = read_table(spark, tables_dir, "ingredient").select(
        F.col("id").alias("ingredient_id"),
        F.when(F.col("alcohol_content").between(0, 100), F.col("alcohol_content").cast("double"))
        .alias("alcohol_content"))
    links = split_quantity(read_table(spark, tables_dir, "cocktail_ingredient")
                           .select("cocktail_id", "ingredient_id", "quantity"), "quantity")
    per_recipe = (links.join(ingredients, "ingredient_id")
                  .groupBy("cocktail_id").agg(
                      F.count(F.lit(1)).alias("links"),
                      F.count("ml").alias("measured_links"),
                      F.sum("ml").alias("total_ml"),
                      F.sum(F.when(F.col("alcohol_content").isNotNull(), F.col("ml"))).alias("known_ml"),
                      F.sum(F.col("ml") * F.col("alcohol_content") / 100).alias("alcohol_ml")))
    recipes = read_table(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id"), "name")
    return (recipes.join(per_recipe, "cocktail_id", "left")
            .select("cocktail_id", "name",
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    F.coalesce("measured_links", F.lit(0)).cast("bigint").alias("measured_links"),
                    F.round("total_ml", 3).alias("total_ml"), F.round("known_ml", 3).alias("known_ml"),
                    F.round("alcohol_ml", 3).alias("alcohol_ml"),
                    F.when(F.col("known_ml") > 0, F.round(F.col("alcohol_ml") / F.col("known_ml") * 100, 3))
                    .alias("abv")))
