"""Jobs over the staging feeds: reading, cleaning, headers, selection and profiling.

Each job takes the folder holding the tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the tables;
the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jigger import schemas
from jigger.functions import text
from jigger.functions.sql import (HEADERS_SQL, LINES_SQL, VALID_LINES_SQL, fold_sql, glass_sql, overflow_sql,
                                  position_sql, strip_sql)
from jigger.operators import staging
from jigger.plans.imports import read_feeds, source_choice
from jigger.session import new_work_dir
from jigger.session import save_table
from jigger.sources.tables import read_boston, read_cocktail_db, read_raw, read_table

DB_COLUMNS = [f.name for f in schemas.COCKTAIL_DB_SCHEMA.fields]


def _both(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feeds(spark, tables_dir, schemas.SOURCES)


def scan_cocktail_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first feed with its seven named columns; any other column is never read."""
    return read_cocktail_db(spark, tables_dir)


SCAN_COCKTAIL_DB_SQL = "SELECT drink, category, glass, iba, ingredient_order, ingredient, measure FROM the_cocktail_db"


def scan_boston(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second feed with its five columns."""
    return read_boston(spark, tables_dir)


SCAN_BOSTON_SQL = "SELECT name, category, ingredient_number, ingredient, measure FROM boston_cocktails"


def filter_null_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-feed lines with an ingredient; the filter reaches the Parquet scan."""
    return read_cocktail_db(spark, tables_dir).filter(F.col("ingredient").isNotNull())


FILTER_NULL_INGREDIENTS_SQL = SCAN_COCKTAIL_DB_SQL + " WHERE ingredient IS NOT NULL"


def filter_blank_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-feed lines whose ingredient has visible text after strip (not stripped here)."""
    return read_cocktail_db(spark, tables_dir).filter(staging.valid_line())


FILTER_BLANK_INGREDIENTS_SQL = SCAN_COCKTAIL_DB_SQL + f" WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> ''"


def normalize_glass_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw glass spelling with the glass name it is stored as."""
    return (read_cocktail_db(spark, tables_dir).select(F.col("glass").alias("raw"))
            .filter(F.col("raw").isNotNull()).distinct()
            .withColumn("glass", text.normalize_glass("raw")))


NORMALIZE_GLASS_NAMES_SQL = f"SELECT DISTINCT glass AS raw, {glass_sql('glass')} AS glass FROM the_cocktail_db WHERE glass IS NOT NULL"


def normalize_ingredient_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw ingredient spelling of both feeds with its key."""
    raw = (read_cocktail_db(spark, tables_dir).select(F.col("ingredient").alias("raw"))
           .unionByName(read_boston(spark, tables_dir).select(F.col("ingredient").alias("raw"))))
    return (raw.filter(F.col("raw").isNotNull()).distinct()
            .withColumn("ingredient", text.strip_or_null("raw")))


NORMALIZE_INGREDIENT_NAMES_SQL = f"""
SELECT raw, CASE WHEN {strip_sql('raw')} <> '' THEN {strip_sql('raw')} END AS ingredient
FROM (SELECT ingredient AS raw FROM the_cocktail_db UNION SELECT ingredient FROM boston_cocktails)
WHERE raw IS NOT NULL
"""


def parse_ingredient_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text position of the second feed with its integer value."""
    return (read_boston(spark, tables_dir).select(F.col("ingredient_number").alias("raw"))
            .filter(F.col("raw").isNotNull()).distinct()
            .select("raw", text.parse_position("raw").alias("ingredient_order"),
                    text.position_overflow("raw").alias("overflow")))


PARSE_INGREDIENT_ORDER_SQL = f"""
SELECT raw, {position_sql('raw')} AS ingredient_order, {overflow_sql('raw')} AS overflow
FROM (SELECT DISTINCT ingredient_number AS raw FROM boston_cocktails WHERE ingredient_number IS NOT NULL)
"""


def conform_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds in one line shape, tagged with their source."""
    return _both(spark, tables_dir).select("source", "name", "category", "glass", "ingredient_order",
                                           "ingredient", "measure")


CONFORM_SOURCES_SQL = f"SELECT source, name, category, glass, ingredient_order, ingredient, measure FROM ({LINES_SQL})"


def union_sources(spark: SparkSession, tables_dir: str, sources: str = "both") -> DataFrame:
    """The chosen feeds as one line set; no row is merged with another."""
    return read_feeds(spark, tables_dir, source_choice(sources)).select(
        "source", "name", "ingredient_order", "ingredient", "measure")


UNION_SOURCES_SQL = f"SELECT source, name, ingredient_order, ingredient, measure FROM ({LINES_SQL})"


def lookup_recipe_lines(spark: SparkSession, tables_dir: str, name: str = "House Punch") -> DataFrame:
    """One recipe's lines with an ingredient, from both feeds, by exact name."""
    return (_both(spark, tables_dir)
            .filter((F.col("name") == name) & F.col("ingredient").isNotNull())
            .select("source", "ingredient_order", "ingredient", "measure"))


LOOKUP_RECIPE_LINES_SQL = f"""
SELECT source, ingredient_order, ingredient, measure FROM ({LINES_SQL})
WHERE name = 'House Punch' AND ingredient IS NOT NULL
"""


def join_recipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with an ingredient, next to its recipe's header.

    The headers, one row per recipe, are written first. Both sides of the join then
    have an exchange of their own, so adaptive execution can split a recipe with a
    huge number of lines across tasks."""
    lines = _both(spark, tables_dir)
    headers = save_table(staging.recipe_headers(lines).select("source", "name", "category", "glass"), "headers")
    return (lines.filter(F.col("ingredient").isNotNull()).drop("category", "glass")
            .join(headers, ["source", "name"])
            .select("source", "name", "category", "glass", "ingredient_order", "ingredient", "measure"))


JOIN_RECIPE_LINES_SQL = f"""
SELECT l.source, l.name, h.category, h.glass, l.ingredient_order, l.ingredient, l.measure
FROM ({LINES_SQL}) l JOIN ({HEADERS_SQL}) h ON l.source = h.source AND l.name = h.name
WHERE l.ingredient IS NOT NULL
"""


def headers_cocktail_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per drink: greatest raw glass and category, chosen independently."""
    return (read_cocktail_db(spark, tables_dir).groupBy("drink")
            .agg(F.max("glass").alias("glass"), F.max("category").alias("category")))


HEADERS_COCKTAIL_DB_SQL = "SELECT drink, max(glass) AS glass, max(category) AS category FROM the_cocktail_db GROUP BY drink"


def headers_boston(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per recipe name of the second feed: greatest raw category."""
    return read_boston(spark, tables_dir).groupBy("name").agg(F.max("category").alias("category"))


HEADERS_BOSTON_SQL = "SELECT name, max(category) AS category FROM boston_cocktails GROUP BY name"


def count_source_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct recipe names per feed."""
    return (_both(spark, tables_dir).filter(F.col("name").isNotNull())
            .select("source", "name").distinct()
            .groupBy("source").agg(F.count(F.lit(1)).alias("recipes")))


COUNT_SOURCE_RECIPES_SQL = f"SELECT source, count(DISTINCT name) AS recipes FROM ({LINES_SQL}) GROUP BY source"


def limit_recipes(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Per feed, the first ``limit`` recipe names in byte order with their rank."""
    return staging.first_names(_both(spark, tables_dir), limit, schemas.SOURCES).select(
        "source", "name", F.col("name_rank").cast("int").alias("name_rank"))


LIMIT_RECIPES_SQL = f"""
SELECT source, name, CAST(name_rank AS INTEGER) AS name_rank FROM (
  SELECT source, name, row_number() OVER (PARTITION BY source ORDER BY name ASC NULLS LAST) AS name_rank
  FROM (SELECT DISTINCT source, name FROM ({LINES_SQL})))
WHERE name_rank <= 1000
"""


def order_recipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-feed lines with an ingredient, ranked within their drink by position,
    missing positions last, equal positions sharing a rank.

    The rank is 1 plus the lines of the drink at smaller positions. Lines are
    first counted per (drink, position), which combines on the map side; only
    those counts are ordered within a drink, so a drink with a huge number of
    lines never lands in one task."""
    lines = read_cocktail_db(spark, tables_dir).filter(F.col("ingredient").isNotNull())
    counts = lines.groupBy("drink", "ingredient_order").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("drink").orderBy(F.asc_nulls_last("ingredient_order"))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(F.col("drink").alias("_d"), F.col("ingredient_order").alias("_o"),
                          (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("line_rank"))
    cond = (lines["drink"] == ranks["_d"]) & lines["ingredient_order"].eqNullSafe(ranks["_o"])
    return lines.join(ranks, cond).select("drink", "ingredient_order", "ingredient", "measure", "line_rank")


ORDER_RECIPE_LINES_SQL = """
SELECT drink, ingredient_order, ingredient, measure,
       CAST(rank() OVER (PARTITION BY drink ORDER BY ingredient_order ASC NULLS LAST) AS INTEGER) AS line_rank
FROM the_cocktail_db WHERE ingredient IS NOT NULL
"""


def dedupe_last_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per (source, recipe, stripped ingredient): the last one."""
    return staging.last_lines(_both(spark, tables_dir))


DEDUPE_LAST_LINE_SQL = f"""
SELECT source, name, ingredient_key AS ingredient, w.ingredient_order AS ingredient_order, w.measure AS quantity
FROM (
  SELECT source, name, ingredient_key,
         max({{'missing': ingredient_order IS NULL, 'ingredient_order': ingredient_order,
                'has_measure': measure IS NOT NULL, 'measure': measure}}) AS w
  FROM ({VALID_LINES_SQL}) GROUP BY source, name, ingredient_key)
"""


def quarantine_staging_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split both feeds into importable and quarantined lines, stored as two tables
    under the shared folder; returns the quarantined lines with their reason."""
    tagged = staging.quarantine(_both(spark, tables_dir)).select(
        "source", "name", "raw_position", "ingredient", "measure", "reason", "category", "glass",
        "ingredient_order")
    out = new_work_dir(spark, "quarantine")
    tagged.write.partitionBy("reason").parquet(f"{out}/tagged")
    stored = spark.read.parquet(f"{out}/tagged")
    stored.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/importable")
    stored.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantined")
    return (spark.read.parquet(f"{out}/quarantined")
            .select("source", "name", "raw_position", "ingredient", "measure", "reason"))


QUARANTINE_STAGING_LINES_SQL = f"""
SELECT source, name, raw_position, ingredient, measure,
       CASE WHEN ingredient IS NULL THEN 'null_ingredient'
            WHEN {strip_sql('ingredient')} = '' THEN 'blank_ingredient'
            ELSE 'position_overflow' END AS reason
FROM ({LINES_SQL})
WHERE ingredient IS NULL OR {strip_sql('ingredient')} = '' OR position_overflow
"""


def staging_abort_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging problems that would make an import of both feeds fail."""
    return staging.abort_checks(staging.recipe_headers(_both(spark, tables_dir)))


STAGING_ABORT_CHECKS_SQL = f"""
SELECT source, CAST(NULL AS VARCHAR) AS name, 'null_name' AS problem, count(*) AS lines
FROM ({LINES_SQL}) WHERE name IS NULL GROUP BY source
UNION ALL
SELECT l.source, l.name, 'blank_glass', count(*) FROM ({LINES_SQL}) l
JOIN ({HEADERS_SQL}) h ON l.source = h.source AND l.name = h.name
WHERE h.raw_glass <> '' AND {strip_sql('h.raw_glass')} = '' GROUP BY l.source, l.name
UNION ALL
SELECT source, name, 'position_overflow', count(*) FROM ({LINES_SQL})
WHERE position_overflow AND ingredient IS NOT NULL GROUP BY source, name
"""


def glass_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-feed recipes per glass as the import assigns it, NULL included."""
    lines = read_feeds(spark, tables_dir, (schemas.SOURCE_COCKTAIL_DB,))
    return staging.recipe_headers(lines).groupBy("glass").agg(F.count(F.lit(1)).alias("recipes"))


GLASS_USAGE_SQL = f"""
SELECT glass, count(*) AS recipes FROM ({HEADERS_SQL}) WHERE source = 'the_cocktail_db' GROUP BY glass
"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged recipes per source and chosen category, NULL included."""
    return (staging.recipe_headers(_both(spark, tables_dir))
            .groupBy("source", "category").agg(F.count(F.lit(1)).alias("recipes")))


CATEGORY_COUNTS_SQL = f"SELECT source, category, count(*) AS recipes FROM ({HEADERS_SQL}) GROUP BY source, category"


def cross_source_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe names found in both feeds, with their ingredient sets compared."""
    lines = _both(spark, tables_dir)
    names = lines.select("source", "name").distinct().groupBy("name").agg(
        F.count(F.lit(1)).alias("feeds")).filter(F.col("feeds") == 2).select("name")
    keys = (staging.valid_lines(lines).select("source", "name", "ingredient_key").distinct()
            .groupBy("name", "ingredient_key").agg(
                F.count_if(F.col("source") == schemas.SOURCE_COCKTAIL_DB).alias("in_db"),
                F.count_if(F.col("source") == schemas.SOURCE_BOSTON).alias("in_boston")))
    per_name = keys.groupBy("name").agg(
        F.sum("in_db").alias("db_ingredients"),
        F.sum("in_boston").alias("boston_ingredients"),
        F.count_if((F.col("in_db") > 0) & (F.col("in_boston") > 0)).alias("shared"))
    out = names.join(per_name, "name", "left").select(
        "name",
        F.coalesce("db_ingredients", F.lit(0)).cast("bigint").alias("db_ingredients"),
        F.coalesce("boston_ingredients", F.lit(0)).cast("bigint").alias("boston_ingredients"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"))
    union = F.col("db_ingredients") + F.col("boston_ingredients") - F.col("shared")
    return out.withColumn("jaccard", F.when(union > 0, F.col("shared") / union).cast("double"))


CROSS_SOURCE_MATCHES_SQL = f"""
WITH names AS (SELECT name FROM ({LINES_SQL}) GROUP BY name HAVING count(DISTINCT source) = 2),
k AS (SELECT DISTINCT source, name, ingredient_key FROM ({VALID_LINES_SQL})),
c AS (SELECT n.name,
        (SELECT count(*) FROM k WHERE k.name = n.name AND k.source = 'the_cocktail_db') AS db_ingredients,
        (SELECT count(*) FROM k WHERE k.name = n.name AND k.source = 'boston_cocktails') AS boston_ingredients,
        (SELECT count(*) FROM k a JOIN k b ON a.name = b.name AND a.ingredient_key = b.ingredient_key
          WHERE a.name = n.name AND a.source = 'the_cocktail_db' AND b.source = 'boston_cocktails') AS shared
      FROM names n)
SELECT name, db_ingredients, boston_ingredients, shared,
       CASE WHEN db_ingredients + boston_ingredients - shared > 0
            THEN shared / (db_ingredients + boston_ingredients - shared) END AS jaccard
FROM c
"""


def conflicting_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged recipes whose lines disagree on category or glass."""
    return (_both(spark, tables_dir).groupBy("source", "name").agg(
        F.count_distinct("category").alias("categories"),
        F.count_distinct("glass").alias("glasses"),
        F.max("category").alias("chosen_category"))
        .filter((F.col("categories") >= 2) | (F.col("glasses") >= 2))
        .select("source", "name", "categories", "glasses", "chosen_category"))


CONFLICTING_HEADERS_SQL = f"""
SELECT source, name, count(DISTINCT category) AS categories, count(DISTINCT glass) AS glasses,
       max(category) AS chosen_category
FROM ({LINES_SQL}) GROUP BY source, name
HAVING count(DISTINCT category) >= 2 OR count(DISTINCT glass) >= 2
"""


def glass_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw glass spelling, NULL included, with its glass name and line count."""
    return (read_cocktail_db(spark, tables_dir).groupBy(F.col("glass").alias("raw_glass"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("raw_glass", text.normalize_glass("raw_glass").alias("glass"), "lines"))


GLASS_SPELLING_VARIANTS_SQL = f"""
SELECT glass AS raw_glass, {glass_sql('glass')} AS glass, count(*) AS lines FROM the_cocktail_db GROUP BY glass
"""


def ingredient_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ingredient spellings of both feeds and the pantry that differ only in
    case or padding, grouped by their folded form.

    Spellings are first counted per raw value (combined on the map side), so
    an ingredient on millions of lines reaches the shuffle as a few rows."""
    raw = (read_cocktail_db(spark, tables_dir).select("ingredient")
           .unionByName(read_boston(spark, tables_dir).select("ingredient"))
           .unionByName(read_table(spark, tables_dir, "pantry").select("ingredient")))
    per_raw = (raw.filter(F.col("ingredient").isNotNull())
               .groupBy(F.col("ingredient").alias("raw")).agg(F.count(F.lit(1)).alias("n")))
    return (per_raw.withColumn("folded", text.fold(text.strip("raw")))
            .filter(F.col("folded") != "")
            .groupBy("folded").agg(
                F.count(F.lit(1)).alias("spellings"),
                F.count_distinct(text.strip("raw")).alias("stripped_forms"),
                F.sum("n").alias("rows"))
            .filter(F.col("spellings") >= 2))


INGREDIENT_SPELLING_VARIANTS_SQL = f"""
WITH raw AS (SELECT ingredient FROM the_cocktail_db UNION ALL SELECT ingredient FROM boston_cocktails
             UNION ALL SELECT ingredient FROM pantry)
SELECT {fold_sql('ingredient')} AS folded, count(DISTINCT ingredient) AS spellings,
       count(DISTINCT {strip_sql('ingredient')}) AS stripped_forms, count(*) AS rows
FROM raw WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> ''
GROUP BY 1 HAVING count(DISTINCT ingredient) >= 2
"""


def staging_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, identical in every column, per feed."""
    parts = []
    for source in schemas.SOURCES:
        df = read_raw(spark, tables_dir, source)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") > 1).alias("repeated_groups"))
            .select(F.lit(source).alias("source"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.col("distinct_rows").cast("bigint"),
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                      F.col("repeated_groups").cast("bigint"))


STAGING_DUPLICATE_ROWS_SQL = """
WITH a AS (SELECT count(*) AS n FROM the_cocktail_db GROUP BY ALL_COLUMNS_DB),
b AS (SELECT count(*) AS n FROM boston_cocktails GROUP BY name, category, ingredient_number, ingredient, measure)
SELECT 'the_cocktail_db' AS source, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM a
UNION ALL
SELECT 'boston_cocktails', sum(n)::BIGINT, count(*), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE n > 1) FROM b
""".replace("ALL_COLUMNS_DB", "drink, category, glass, iba, ingredient_order, ingredient, measure, alcoholic, "
            "instructions, thumb_url, loaded_at")

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def staging_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column: rows, NULLs, blanks, distinct values and length range.

    Columns are unpivoted into (column, value) pairs and counted per value
    first, so the distinct count is a two-level aggregation that combines on
    the map side instead of one count-distinct per column."""
    parts = []
    for source in schemas.SOURCES:
        df = read_raw(spark, tables_dir, source)
        cells = []
        for field in df.schema.fields:
            c = F.col(field.name)
            is_text = field.dataType.typeName() == "string"
            if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
                value = F.date_format(c, ISO_TIMESTAMP)
            else:
                value = c.cast("string")
            blank = text.is_blank(c) if is_text else F.lit(False)
            cells.append(F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                                  F.coalesce(blank, F.lit(False)).alias("blank")))
        parts.append(df.select(F.lit(source).alias("source"), F.explode(F.array(*cells)).alias("cell"))
                     .select("source", "cell.*"))
    cells = parts[0].unionByName(parts[1])
    per_value = cells.groupBy("source", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blanks"))
    return per_value.groupBy("source", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.sum("blanks").cast("bigint").alias("blanks"),
        F.count("value").alias("distinct"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"))


def ingredient_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped ingredients ranked by how many staged recipes use them.

    The dense rank orders only the distinct recipe counts, a set far smaller
    than the ingredients, and joins it back."""
    valid = staging.valid_lines(_both(spark, tables_dir))
    per_recipe = valid.groupBy("ingredient_key", "source", "name").agg(F.count(F.lit(1)).alias("n"))
    per_ing = per_recipe.groupBy(F.col("ingredient_key").alias("ingredient")).agg(
        F.count(F.lit(1)).alias("recipes"), F.sum("n").cast("bigint").alias("lines"))
    levels = per_ing.select("recipes").distinct().withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc("recipes"))).cast("int"))
    return per_ing.join(levels, "recipes").select("ingredient", "recipes", "lines", "rank")


INGREDIENT_POPULARITY_SQL = f"""
SELECT ingredient, recipes, lines, CAST(dense_rank() OVER (ORDER BY recipes DESC) AS INTEGER) AS rank FROM (
  SELECT ingredient_key AS ingredient, count(DISTINCT (source, name)) AS recipes, count(*) AS lines
  FROM ({VALID_LINES_SQL}) GROUP BY ingredient_key)
"""


def late_staging_lines(spark: SparkSession, tables_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Per drink, lines that arrived more than ``delay_seconds`` after its first line.

    The first arrivals are written before the join, as for ``join_recipe_lines``."""
    lines = read_cocktail_db(spark, tables_dir, with_arrival=True).select("drink", "loaded_at")
    first = save_table(lines.groupBy("drink").agg(F.min("loaded_at").alias("first_at")), "arrivals")
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("first_at")
    return (lines.join(first, "drink")
            .groupBy("drink").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(delay_us > delay_seconds * 1_000_000).alias("late_lines"),
                F.max(delay_us).alias("max_delay_us"))
            .filter(F.col("late_lines") > 0)
            .select("drink", "lines", "late_lines",
                    F.floor(F.col("max_delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


LATE_STAGING_LINES_SQL = """
WITH f AS (SELECT drink, min(loaded_at) AS first_at FROM the_cocktail_db GROUP BY drink)
SELECT t.drink, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(t.loaded_at) - epoch_us(f.first_at) > 3600000000) AS late_lines,
       CAST(floor(max(epoch_us(t.loaded_at) - epoch_us(f.first_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM the_cocktail_db t JOIN f ON t.drink = f.drink GROUP BY t.drink
HAVING count(*) FILTER (WHERE epoch_us(t.loaded_at) - epoch_us(f.first_at) > 3600000000) > 0
"""


def approx_distinct_ingredients(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct stripped ingredients per feed and overall."""
    valid = staging.valid_lines(_both(spark, tables_dir))
    return (valid.rollup("source")
            .agg(F.approx_count_distinct("ingredient_key", rsd).alias("approx_distinct"))
            .select(F.coalesce("source", F.lit("both")).alias("scope"), "approx_distinct"))
