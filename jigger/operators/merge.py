"""Upserts of a batch into stored tables, with per-column policies.

A merge is one full outer equi-join of the stored table and the batch on the
merge key. A presence flag on each side tells "no incoming row" from "incoming
NULL", and every output row carries the action the batch takes on it:
``insert``, ``update`` (a matched row whose values change), ``unchanged`` (a
matched row that stays equal) or ``untouched`` (a stored row the batch does not
match). Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jigger.session import save_table

ACTION = "_action"


def _action(stored: Column, incoming: Column, changed: Column) -> Column:
    return (F.when(stored.isNull(), F.lit("insert"))
            .when(incoming.isNull(), F.lit("untouched"))
            .when(changed, F.lit("update"))
            .otherwise(F.lit("unchanged")))


def split_stored(stored: DataFrame, batch: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``stored`` rows that a batch may match on ``cols``, and all others, which it surely leaves as they are.

    Rows are told apart by a hash of eight bytes. The hashes of a small batch go to where
    the stored rows are, so the others are neither shuffled nor sorted."""
    named = F.xxhash64(*cols).alias("_key")
    met = save_table(batch.select(named).distinct(), "merge")
    keyed = stored.withColumn("_key", named)
    return tuple(keyed.join(met, "_key", how).select(*stored.columns) for how in ("left_semi", "left_anti"))


def add_untouched(merged: DataFrame, others: DataFrame) -> DataFrame:
    """A merge's result with the stored rows that were left out of it."""
    return merged.unionByName(others.withColumn(ACTION, F.lit("untouched")))


def merge_cocktails(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert recipe headers on (name, source).

    ``batch`` has name, source, category, glass_type_id and id (the id is used
    only for recipes not stored yet). A matched row gets its category
    overwritten, even with NULL, and its glass only when the batch has one. The
    same holds for description and instructions, in a batch that has these
    columns; an empty text is a value. Every other column is kept. Every stored
    row with the key matches.
    """
    s = stored.withColumn("_s", F.lit(True)).alias("s")
    texts = [c for c in ("description", "instructions") if c in batch.columns]
    b = (batch.select("name", "source", "category", "glass_type_id", "id", *texts)
         .withColumn("_b", F.lit(True)).alias("b"))
    joined = s.join(b, (F.col("s.name") == F.col("b.name")) & (F.col("s.source") == F.col("b.source")), "full_outer")
    matched = F.col("_s").isNotNull() & F.col("_b").isNotNull()
    new_category = F.when(F.col("_b").isNotNull(), F.col("b.category")).otherwise(F.col("s.category"))
    new_glass = F.when(F.col("_b").isNotNull(), F.coalesce(F.col("b.glass_type_id"), F.col("s.glass_type_id"))) \
        .otherwise(F.col("s.glass_type_id"))
    text = {c: F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}")) if c in texts else F.col(f"s.{c}")
            for c in ("description", "instructions")}
    changed = (~F.col("s.category").eqNullSafe(new_category)) | (~F.col("s.glass_type_id").eqNullSafe(new_glass))
    for c in texts:
        changed = changed | ~F.col(f"s.{c}").eqNullSafe(text[c])
    out = joined.select(
        F.coalesce(F.col("s.id"), F.col("b.id")).alias("id"),
        F.coalesce(F.col("s.name"), F.col("b.name")).alias("name"),
        text["description"].alias("description"),
        text["instructions"].alias("instructions"),
        new_glass.alias("glass_type_id"),
        new_category.alias("category"),
        F.col("s.timing").alias("timing"),
        F.col("s.taste_profile").alias("taste_profile"),
        F.col("s.iba_classification").alias("iba_classification"),
        F.col("s.aliases").alias("aliases"),
        F.when(F.col("_s").isNotNull(), F.col("s.source")).otherwise(F.col("b.source")).alias("source"),
        _action(F.col("_s"), F.col("_b"), F.coalesce(matched & changed, F.lit(False))).alias(ACTION),
    )
    return out


def merge_links(stored: DataFrame, batch: DataFrame, run_at: Column) -> DataFrame:
    """Upsert recipe-ingredient links on (cocktail_id, ingredient_id).

    A matched link gets quantity, ingredient_order and source_dataset
    overwritten, even with NULL; unit, optional, notes and created_at are kept.
    A new link gets unit and notes NULL, optional false and created_at
    ``run_at``, one instant for the whole run.
    """
    s = stored.withColumn("_s", F.lit(True)).alias("s")
    b = (batch.select("cocktail_id", "ingredient_id", "quantity", "ingredient_order", "source_dataset")
         .withColumn("_b", F.lit(True)).alias("b"))
    joined = s.join(b, (F.col("s.cocktail_id") == F.col("b.cocktail_id"))
                    & (F.col("s.ingredient_id") == F.col("b.ingredient_id")), "full_outer")
    has_b = F.col("_b").isNotNull()
    has_s = F.col("_s").isNotNull()

    def pick(c: str) -> Column:
        return F.when(has_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))

    changed = ((~F.col("s.quantity").eqNullSafe(F.col("b.quantity")))
               | (~F.col("s.ingredient_order").eqNullSafe(F.col("b.ingredient_order")))
               | (~F.col("s.source_dataset").eqNullSafe(F.col("b.source_dataset"))))
    return joined.select(
        F.coalesce(F.col("s.cocktail_id"), F.col("b.cocktail_id")).alias("cocktail_id"),
        F.coalesce(F.col("s.ingredient_id"), F.col("b.ingredient_id")).alias("ingredient_id"),
        pick("quantity").alias("quantity"),
        F.col("s.unit").alias("unit"),
        pick("ingredient_order").alias("ingredient_order"),
        F.when(has_s, F.col("s.optional")).otherwise(F.lit(False)).alias("optional"),
        F.col("s.notes").alias("notes"),
        pick("source_dataset").alias("source_dataset"),
        F.when(has_s, F.col("s.created_at")).otherwise(run_at).alias("created_at"),
        _action(F.col("_s"), F.col("_b"), F.coalesce(has_s & has_b & changed, F.lit(False))).alias(ACTION),
    )


def dimension_actions(dim_with_flag: DataFrame, batch_names: DataFrame) -> DataFrame:
    """Actions on an insert-only dimension: new rows are inserts, stored rows the
    batch names are unchanged (a name is the whole row the import writes), the
    rest untouched."""
    named = batch_names.select(F.col("name").alias("_n")).filter(F.col("_n").isNotNull()).distinct()
    out = dim_with_flag.join(named, dim_with_flag["name"] == named["_n"], "left")
    return out.withColumn(ACTION, F.when(F.col("is_new"), "insert")
                          .when(F.col("_n").isNotNull(), "unchanged")
                          .otherwise("untouched")).drop("_n")
