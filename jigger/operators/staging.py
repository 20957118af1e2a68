"""Operators over the staging feeds: conform, headers, selection and line cleaning.

A conformed line has the columns of ``LINE_COLUMNS``: the recipe key
(source, name), its raw category and glass, the integer position, the raw
position text, the raw ingredient and measure. Both feeds map onto it, so one
pipeline serves every source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jigger import schemas
from jigger.functions import text
from jigger.session import shared_dir

LINE_COLUMNS = ("source", "name", "category", "glass", "ingredient_order", "raw_position",
                "position_overflow", "ingredient", "measure")


# Texts of a recipe that only some sources deliver.
RECIPE_TEXTS = ("description", "instructions")


def conform_cocktail_db(df: DataFrame) -> DataFrame:
    """Map the first feed onto the line shape."""
    return df.select(
        F.lit(schemas.SOURCE_COCKTAIL_DB).alias("source"),
        F.col("drink").alias("name"),
        "category",
        "glass",
        F.col("ingredient_order").cast("int").alias("ingredient_order"),
        F.col("ingredient_order").cast("string").alias("raw_position"),
        F.lit(False).alias("position_overflow"),
        "ingredient",
        "measure",
    )


def conform_boston(df: DataFrame) -> DataFrame:
    """Map the second feed onto the line shape: no glass, positions parsed from text."""
    return df.select(
        F.lit(schemas.SOURCE_BOSTON).alias("source"),
        "name",
        "category",
        F.lit(None).cast("string").alias("glass"),
        text.parse_position("ingredient_number").alias("ingredient_order"),
        F.col("ingredient_number").alias("raw_position"),
        text.position_overflow("ingredient_number").alias("position_overflow"),
        "ingredient",
        "measure",
    )


def conform_deliveries(df: DataFrame) -> DataFrame:
    """Map recipe deliveries onto the line shape, with the texts and the time of delivery
    added. Every line names its source; positions are parsed from text."""
    return df.select(
        "delivered_at",
        "source",
        "name",
        "category",
        "glass",
        text.parse_position("position").alias("ingredient_order"),
        F.col("position").alias("raw_position"),
        text.position_overflow("position").alias("position_overflow"),
        "ingredient",
        "measure",
        *RECIPE_TEXTS,
    )


def union_lines(parts: list[DataFrame]) -> DataFrame:
    """Stack conformed feeds; equal names from different sources stay apart by source."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def conform_sources(cocktail_db: DataFrame | None, boston: DataFrame | None) -> DataFrame:
    parts = []
    if cocktail_db is not None:
        parts.append(conform_cocktail_db(cocktail_db))
    if boston is not None:
        parts.append(conform_boston(boston))
    if not parts:
        raise ValueError("no source selected")
    return union_lines(parts)


def recipe_headers(lines: DataFrame, *keys: str) -> DataFrame:
    """One header per (source, name) and further ``keys``: the greatest raw category
    and glass by byte order, each chosen independently, NULLs ignored; the same for
    the description and instructions where the lines have them.

    The same aggregation counts the recipe's lines, its importable lines and
    its lines with an oversized position, so the abort checks and the import
    counters need no further pass over the lines."""
    texts = [F.max(c).alias(c) for c in RECIPE_TEXTS if c in lines.columns]
    return lines.groupBy(*keys, "source", "name").agg(
        F.max("category").alias("category"),
        F.max("glass").alias("raw_glass"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid_line()).alias("valid_lines"),
        F.count_if(F.col("position_overflow") & F.col("ingredient").isNotNull()).alias("overflow_lines"),
        *texts,
    ).withColumn("glass", text.normalize_glass("raw_glass"))


def first_names(lines: DataFrame, limit: int, sources: tuple[str, ...]) -> DataFrame:
    """Per source, the ``limit`` smallest distinct names in byte order, NULL last,
    with their rank. ``limit`` 0 means every name; a negative limit is an error.

    Each source is a bounded top-k (``TakeOrderedAndProject``): every partition
    keeps at most ``limit`` names, so no task sees more than that many. Without
    a limit, the names are ranked by a distributed sort.
    """
    if limit < 0:
        raise ValueError("limit must be zero or positive")
    names = lines.select("source", "name").distinct()
    if limit == 0:
        return _rank_all_names(names)
    parts = []
    for source in sources:
        top = (names.filter(F.col("source") == source)
               .orderBy(F.asc_nulls_last("name")).limit(limit))
        parts.append(top)
    picked = reduce(lambda a, b: a.unionByName(b), parts)
    w = Window.partitionBy("source").orderBy(F.asc_nulls_last("name"))
    return picked.withColumn("name_rank", F.row_number().over(w))


def select_recipes(lines: DataFrame, limit: int, sources: tuple[str, ...]) -> DataFrame:
    """Lines of the recipes a trial import selects (all lines when limit is 0)."""
    if limit < 0:
        raise ValueError("limit must be zero or positive")
    if limit == 0:
        return lines
    picked = first_names(lines, limit, sources).select(F.col("source").alias("_source"), F.col("name").alias("_name"))
    # A selected NULL name keeps its lines, so that the import's checks see them.
    return lines.join(picked, (F.col("source") == F.col("_source")) & F.col("name").eqNullSafe(F.col("_name")),
                      "left_semi")


def _rank_all_names(names: DataFrame) -> DataFrame:
    """Rank every distinct (source, name) within its source, names in byte
    order with NULL last, without a window over a whole source.

    A range-partitioned sort numbers the rows inside each partition; one row
    per partition gives the partition offsets, and a name's rank is its global
    position minus the first position of its source. The numbered rows are
    checkpointed so both uses see the same numbering."""
    shared_dir(names.sparkSession)
    tagged = (names.orderBy(F.asc("source"), F.asc_nulls_last("name"))
              .select("source", "name", F.spark_partition_id().alias("_p"),
                      F.monotonically_increasing_id().alias("_m"))
              .checkpoint())
    per_part = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sort: bounded by the partition count.
    pos = (tagged.join(F.broadcast(offsets), "_p")
           .select("source", "name",
                   (F.col("_off") + F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)).alias("_pos")))
    first = pos.groupBy("source").agg(F.min("_pos").alias("_first"))
    return pos.join(first, "source").select("source", "name", (F.col("_pos") - F.col("_first") + 1).alias("name_rank"))


def valid_line(ingredient: Column | str = "ingredient") -> Column:
    """A line is importable when its ingredient has visible text after strip."""
    return text.has_text(ingredient)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Importable lines with the ingredient key (stripped, case kept)."""
    return (lines.filter(valid_line())
            .withColumn("ingredient_key", text.strip("ingredient")))


def last_lines(lines: DataFrame) -> DataFrame:
    """Keep one line per (source, name, stripped ingredient): the greatest
    position, a NULL position counting above every number, ties to the greatest
    measure with NULL lowest.

    Written as a max over a sortable struct, so Spark combines partially on the
    map side: a recipe repeated on millions of lines reaches the shuffle as one
    row per map task, never as one hot group.
    """
    winner = F.max(F.struct(
        F.col("ingredient_order").isNull().alias("missing_position"),
        F.col("ingredient_order").alias("ingredient_order"),
        F.col("measure").alias("measure"),
    )).alias("w")
    return (valid_lines(lines)
            .groupBy("source", "name", "ingredient_key")
            .agg(winner)
            .select("source", "name",
                    F.col("ingredient_key").alias("ingredient"),
                    F.col("w.ingredient_order").alias("ingredient_order"),
                    F.col("w.measure").alias("quantity")))


def abort_checks(headers: DataFrame, *keys: str) -> DataFrame:
    """Problems that make an import fail, one row per (source, name, problem):
    a NULL recipe name, a winning glass that is non-empty but all whitespace,
    and an all-digit position above the INT range on a line with an ingredient.
    ``headers`` are the output of ``recipe_headers`` for the same ``keys``."""
    null_names = (headers.filter(F.col("name").isNull())
                  .select(*keys, "source", "name", F.lit("null_name").alias("problem"), "lines"))
    blank_glass = (headers.filter((F.col("raw_glass") != "") & text.is_blank("raw_glass"))
                   .select(*keys, "source", "name", F.lit("blank_glass").alias("problem"), "lines"))
    overflow = (headers.filter(F.col("overflow_lines") > 0)
                .select(*keys, "source", "name", F.lit("position_overflow").alias("problem"),
                        F.col("overflow_lines").alias("lines")))
    return null_names.unionByName(blank_glass).unionByName(overflow)


class ImportAborted(RuntimeError):
    """Raised when staging data holds a problem that fails the whole import."""


def require_clean(headers: DataFrame) -> None:
    """Fail before writing anything when an abort condition holds."""
    first = abort_checks(headers).head(1)
    if first:
        row = first[0]
        raise ImportAborted(f"import aborted: {row['problem']} in {row['source']} recipe {row['name']!r}")


def quarantine(lines: DataFrame) -> DataFrame:
    """Tag every line with the first reason that keeps it out of an import, or NULL."""
    reason = (F.when(F.col("ingredient").isNull(), "null_ingredient")
              .when(text.is_blank("ingredient"), "blank_ingredient")
              .when(F.col("position_overflow"), "position_overflow"))
    return lines.withColumn("reason", reason)
