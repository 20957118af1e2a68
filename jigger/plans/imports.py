"""Importing staging feeds into the recipe catalog.

One import is one lazy dataflow:

    feeds -> conform -> (selected recipes) -+-> headers -> glass dimension -> recipe merge
                                            +-> last line per ingredient -> ingredient dimension
                                                  -> surrogate keys -> link merge

followed by the abort checks and, unless it is a preview, one versioned write
of the four tables. Every step is a DataFrame operator; the only shuffles are
the header and last-line aggregations (both combine on the map side), the
dimension anti-joins and the two merge joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jigger import schemas
from jigger.operators import keys, merge, staging
from jigger.sources.catalog import Catalog, CatalogStore, read_catalog
from jigger.sources.tables import read_boston, read_cocktail_db
from jigger.session import new_work_dir, save_table

# The instant stamped on links an import inserts, when the caller names none.
DEFAULT_RUN_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

SUMMARY_COLUMNS = ("source", "recipes_upserted", "recipes_skipped", "relations_upserted", "name_conflicts")


def source_choice(choice: str) -> tuple[str, ...]:
    """Feeds named by a choice of 'the_cocktail_db', 'boston_cocktails' or 'both'."""
    if choice == "both":
        return schemas.SOURCES
    if choice in schemas.SOURCES:
        return (choice,)
    raise ValueError(f"unknown source choice {choice!r}")


def read_feeds(spark: SparkSession, tables_dir: str, sources: tuple[str, ...]) -> DataFrame:
    """Conformed lines of the chosen feeds."""
    db = read_cocktail_db(spark, tables_dir) if schemas.SOURCE_COCKTAIL_DB in sources else None
    boston = read_boston(spark, tables_dir) if schemas.SOURCE_BOSTON in sources else None
    return staging.conform_sources(db, boston)


@dataclass
class ImportPlan:
    """Every intermediate of one import, all lazy."""

    sources: tuple[str, ...]
    lines: DataFrame
    headers: DataFrame
    winners: DataFrame
    glass_dim: DataFrame
    ingredient_dim: DataFrame
    cocktails: DataFrame
    resolved: DataFrame
    links: DataFrame

    def catalog(self) -> Catalog:
        """The catalog after the import."""
        return Catalog(
            glass_type=self.glass_dim.drop("is_new"),
            ingredient=self.ingredient_dim.drop("is_new"),
            cocktail=self.cocktails.drop(merge.ACTION),
            cocktail_ingredient=self.links.drop(merge.ACTION),
        )

    def summary(self) -> DataFrame:
        """Per-source counters: recipes upserted (updates included), lines linked
        before deduplication; skipped and name conflicts are always 0."""
        counts = self.headers.groupBy("source").agg(F.count_if(F.col("name").isNotNull()).alias("recipes_upserted"),
                                                    F.sum("valid_lines").alias("relations_upserted"))
        spark = self.lines.sparkSession
        chosen = spark.createDataFrame([(s,) for s in self.sources], "source string")
        return (chosen.join(counts, "source", "left")
                .select("source",
                        F.coalesce("recipes_upserted", F.lit(0)).cast("bigint").alias("recipes_upserted"),
                        F.lit(0).cast("bigint").alias("recipes_skipped"),
                        F.coalesce("relations_upserted", F.lit(0)).cast("bigint").alias("relations_upserted"),
                        F.lit(0).cast("bigint").alias("name_conflicts")))

    def actions(self) -> DataFrame:
        """Rows per (table_name, action) the import would produce."""
        parts = [
            merge.dimension_actions(self.glass_dim, self.headers.select(F.col("glass").alias("name")))
            .select(F.lit("glass_type").alias("table_name"), merge.ACTION),
            merge.dimension_actions(self.ingredient_dim, self.winners.select(F.col("ingredient").alias("name")))
            .select(F.lit("ingredient").alias("table_name"), merge.ACTION),
            self.cocktails.select(F.lit("cocktail").alias("table_name"), merge.ACTION),
            self.links.select(F.lit("cocktail_ingredient").alias("table_name"), merge.ACTION),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return (out.groupBy("table_name", F.col(merge.ACTION).alias("action"))
                .agg(F.count(F.lit(1)).alias("rows")))

    def check(self) -> None:
        """Raise if the selected lines hold a condition that fails the import."""
        staging.require_clean(self.headers)


def merge_headers(headers: DataFrame, catalog: Catalog, used_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The glass dimension and the recipe table after upserting recipe headers. New recipes get none
    of the ``used_ids``, by default those of the catalog."""
    glass_dim = keys.add_missing(catalog.glass_type, headers.select(F.col("glass").alias("name")))
    glass_ids = glass_dim.select(F.col("id").alias("glass_type_id"), F.col("name").alias("glass"))
    batch = headers.join(glass_ids, "glass", "left")
    new_keys = batch.select("name", "source").join(
        catalog.cocktail.select("name", "source"), ["name", "source"], "left_anti")
    new_ids = keys.mint_ids(new_keys, ["source", "name"], used_ids or catalog.cocktail.select("id"))
    batch = batch.join(new_ids, ["name", "source"], "left")
    return glass_dim, merge.merge_cocktails(catalog.cocktail, batch)


def link_lines(winners: DataFrame, cocktails: DataFrame, ingredients: DataFrame, stored_links: DataFrame,
               run_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Winning lines with their ids, and the link table after upserting them."""
    recipe_ids = cocktails.select(F.col("id").alias("cocktail_id"), "name", "source")
    ingredient_ids = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    resolved = (winners.join(recipe_ids, ["name", "source"], "inner")
                .join(ingredient_ids, "ingredient", "inner"))
    link_batch = resolved.select("cocktail_id", "ingredient_id", "quantity", "ingredient_order",
                                 F.col("source").alias("source_dataset"))
    return resolved, merge.merge_links(stored_links, link_batch, F.lit(run_at).cast("timestamp"))


def merge_winners(winners: DataFrame, catalog: Catalog, run_at: dt.datetime = DEFAULT_RUN_AT) -> Catalog:
    """The catalog after upserting winning lines only. Recipes it does not hold yet are added
    by name and source; stored ones keep their category and glass, which a few lines cannot tell."""
    stored = catalog.cocktail
    unseen = winners.select("name", "source").distinct().join(stored.select("name", "source"), ["name", "source"], "left_anti")
    unseen = keys.mint_ids(unseen, ["source", "name"], stored.select("id"))
    cocktails = stored.unionByName(unseen, allowMissingColumns=True)
    ingredients = keys.add_missing(catalog.ingredient, winners.select(F.col("ingredient").alias("name"))).drop("is_new")
    _, links = link_lines(winners, cocktails, ingredients, catalog.cocktail_ingredient, run_at)
    return catalog.with_tables(cocktail=cocktails, ingredient=ingredients, cocktail_ingredient=links.drop(merge.ACTION))


def plan_import(lines: DataFrame, catalog: Catalog, sources: tuple[str, ...] = (), limit: int = 0,
                run_at: dt.datetime = DEFAULT_RUN_AT) -> ImportPlan:
    """Build the import of conformed ``lines`` into ``catalog``; without ``sources``, of all lines."""
    if sources:
        lines = staging.select_recipes(lines.filter(F.col("source").isin(*sources)), limit, sources)
    headers = staging.recipe_headers(lines)
    winners = staging.last_lines(lines)
    glass_dim, cocktails = merge_headers(headers, catalog)
    ingredient_dim = keys.add_missing(catalog.ingredient, winners.select(F.col("ingredient").alias("name")))

    resolved, links = link_lines(winners, cocktails, ingredient_dim, catalog.cocktail_ingredient, run_at)
    return ImportPlan(sources, lines, headers, winners, glass_dim, ingredient_dim, cocktails, resolved, links)


def plan_small_import(lines: DataFrame, catalog: Catalog, run_at: dt.datetime = DEFAULT_RUN_AT) -> ImportPlan:
    """The same as ``plan_import`` for lines that are few beside the catalog: only the stored rows
    of their recipes are merged, and all others are copied."""
    headers = save_table(staging.recipe_headers(lines), "import")
    winners = save_table(staging.last_lines(lines), "import")
    stored, other_recipes = merge.split_stored(catalog.cocktail, headers, ["source", "name"])
    glass_dim, cocktails = merge_headers(headers, catalog.with_tables(cocktail=stored), catalog.cocktail.select("id"))
    cocktails = save_table(cocktails, "import")
    ingredient_dim = keys.add_missing(catalog.ingredient, winners.select(F.col("ingredient").alias("name")))

    stored, other_links = merge.split_stored(
        catalog.cocktail_ingredient, cocktails.select(F.col("id").alias("cocktail_id")), ["cocktail_id"])
    resolved, links = link_lines(winners, cocktails, ingredient_dim, stored, run_at)
    return ImportPlan((), lines, headers, winners, glass_dim, ingredient_dim, merge.add_untouched(cocktails, other_recipes),
                      resolved, merge.add_untouched(links, other_links))


def run_import(spark: SparkSession, plan: ImportPlan, store: CatalogStore, label: str = "",
               check_counts: bool = False, base: str | None = None, checked: bool = False,
               keep: bool = True) -> tuple[str, dict[str, int]]:
    """Check the abort conditions, unless the caller has ``checked`` them, then write the four
    tables as one new version (with ``base``: only if that is still the store's newest one).

    The headers and winning lines feed every table, and the dimensions and
    merged recipes feed the link table, so they are kept (memory, spilling to
    disk) for the run instead of being recomputed by each write; a lost block
    is rebuilt from its lineage. The plan of a small import has written them
    already, so ``keep`` is false for it."""
    persisted = [df.persist(StorageLevel.MEMORY_AND_DISK)
                 for df in (plan.headers, plan.winners, plan.glass_dim, plan.ingredient_dim, plan.cocktails) if keep]
    try:
        if not checked:
            plan.check()
        return store.publish(plan.catalog().import_tables(), label=label, check_counts=check_counts, base=base)
    finally:
        for df in persisted:
            df.unpersist()


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, int(n)) for name, n in counts.items()], "table_name string, rows bigint")


def import_into_store(spark: SparkSession, tables_dir: str, sources: tuple[str, ...], limit: int = 0,
                      purpose: str = "import", check_counts: bool = False, store_dir: str | None = None):
    """Import the chosen feeds of ``tables_dir`` into a catalog store.

    With ``store_dir``, the import builds on the newest version of the store in
    that folder, which starts as the catalog of ``tables_dir``. Without, that
    catalog is merged into a new store under the shared folder."""
    given, base = read_catalog(spark, tables_dir), None
    store = CatalogStore(spark, store_dir or new_work_dir(spark, purpose))
    if store_dir:
        base = store.open(given)
        given = store.read(base)
    plan = plan_import(read_feeds(spark, tables_dir, sources), given, sources, limit)
    version, counts = run_import(spark, plan, store, check_counts=check_counts, base=base)
    return plan, store, version, counts


# --- jobs -----------------------------------------------------------------------------


def import_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both feeds in one all-or-nothing run; row count of each written table."""
    _, _, _, counts = import_into_store(spark, tables_dir, schemas.SOURCES)
    return _counts_frame(spark, counts)


def import_cocktail_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import only the first feed; its counters."""
    plan, *_ = import_into_store(spark, tables_dir, (schemas.SOURCE_COCKTAIL_DB,))
    return plan.summary()


def import_boston(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import only the second feed (no glass, text positions); its counters."""
    plan, *_ = import_into_store(spark, tables_dir, (schemas.SOURCE_BOSTON,))
    return plan.summary()


def import_limited(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Trial import of the first ``limit`` recipe names of each feed."""
    plan, *_ = import_into_store(spark, tables_dir, schemas.SOURCES, limit=limit)
    return plan.summary()


def preview_import(spark: SparkSession, tables_dir: str, choice: str = "both", limit: int = 0) -> DataFrame:
    """Preview an import of the chosen feeds and the first ``limit`` recipes of each
    (0: all): rows per table and action, writing nothing. Only a selected recipe
    can make it fail."""
    sources = source_choice(choice)
    plan = plan_import(read_feeds(spark, tables_dir, sources), read_catalog(spark, tables_dir), sources, limit)
    plan.check()
    return plan.actions().filter(F.col("rows") > 0)


def import_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview an import of both feeds."""
    return preview_import(spark, tables_dir)


def import_trial_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a trial import of the first 1,000 recipes of the first feed."""
    return preview_import(spark, tables_dir, schemas.SOURCE_COCKTAIL_DB, 1000)


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source import counters for both feeds, computed without writing."""
    plan = plan_import(read_feeds(spark, tables_dir, schemas.SOURCES), read_catalog(spark, tables_dir), schemas.SOURCES)
    return plan.summary()


def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both feeds and store the result as a new published version; the
    counts are read back from storage and checked against the computed ones."""
    _, store, version, _ = import_into_store(spark, tables_dir, schemas.SOURCES, purpose="catalog",
                                             check_counts=True)
    stored = store.read(version)
    parts = [stored.table(name).select(F.lit(name).alias("table_name")) for name in schemas.IMPORT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def import_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import both feeds and show how many imported rows break each rule on required values
    and ranges. They are counted while the tables are written, so no table is read again."""
    _, store, version, _ = import_into_store(spark, tables_dir, schemas.SOURCES)
    return store.violations(version)


def _plan_both(spark: SparkSession, tables_dir: str) -> ImportPlan:
    return plan_import(read_feeds(spark, tables_dir, schemas.SOURCES), read_catalog(spark, tables_dir), schemas.SOURCES)


def merge_cocktails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recipe table after upserting both feeds, glass ids shown as glass names."""
    plan = _plan_both(spark, tables_dir)
    glass = plan.glass_dim.select(F.col("id").alias("glass_type_id"), F.col("name").alias("glass"))
    return (plan.cocktails.join(glass, "glass_type_id", "left")
            .select("id", "name", "source", "category", "glass", "description", "instructions",
                    "timing", "taste_profile", "iba_classification", "aliases"))


def _links_by_name(plan: ImportPlan) -> DataFrame:
    recipes = plan.cocktails.select(F.col("id").alias("cocktail_id"), "name", "source")
    ingredients = plan.ingredient_dim.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    return (plan.links.join(recipes, "cocktail_id", "left").join(ingredients, "ingredient_id", "left"))


def merge_cocktail_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table after upserting both feeds, ids shown as names."""
    return _links_by_name(_plan_both(spark, tables_dir)).select(
        "name", "source", "ingredient", "quantity", "unit", "ingredient_order", "optional", "notes",
        "source_dataset", "created_at")


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links an import of both feeds inserts, with the defaults they receive."""
    return (_links_by_name(_plan_both(spark, tables_dir))
            .filter(F.col(merge.ACTION) == "insert")
            .select("name", "source", "ingredient", "optional", "created_at", "unit", "notes"))


def dim_glass_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The glass table with the first feed's unseen winning glasses added."""
    plan = plan_import(read_feeds(spark, tables_dir, (schemas.SOURCE_COCKTAIL_DB,)),
                       read_catalog(spark, tables_dir), (schemas.SOURCE_COCKTAIL_DB,))
    return plan.glass_dim.select("id", "name", "is_new")


def dim_ingredient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingredient table with unseen stripped names of both feeds added."""
    return _plan_both(spark, tables_dir).ingredient_dim


def resolve_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated feed lines with recipe and ingredient names replaced by ids."""
    return _plan_both(spark, tables_dir).resolved.select("source", "name", "ingredient", "cocktail_id", "ingredient_id")


def imported_recipe_card(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Import both feeds (without writing) and show one recipe's card in serving
    order: the recipe is picked by a seeded hash among recipes with a card."""
    cat = _plan_both(spark, tables_dir).catalog()
    recipes = cat.cocktail.select(F.col("id").alias("cocktail_id"), "name")
    ingredients = cat.ingredient.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    card = (cat.cocktail_ingredient.join(recipes, "cocktail_id").join(ingredients, "ingredient_id")
            .select("cocktail_id", "name", "ingredient", "ingredient_order", "quantity"))
    pick = card.agg(F.min_by("cocktail_id", F.struct(F.xxhash64(F.lit(seed), "cocktail_id"), "cocktail_id"))
                    .alias("cocktail_id"))
    one = card.join(F.broadcast(pick), "cocktail_id")  # pick is a single row
    w = Window.orderBy(F.asc_nulls_last("ingredient_order"), F.asc("ingredient"))
    return one.withColumn("card_rank", F.row_number().over(w).cast("int"))


def _summary_sql(where: str = "") -> str:
    from jigger.functions.sql import LINES_SQL, strip_sql
    return f"""
SELECT source, count(DISTINCT name) AS recipes_upserted, CAST(0 AS BIGINT) AS recipes_skipped,
       count(*) FILTER (WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> '') AS relations_upserted,
       CAST(0 AS BIGINT) AS name_conflicts
FROM ({LINES_SQL}) {where} GROUP BY source
"""


IMPORT_SUMMARY_SQL = _summary_sql()
IMPORT_COCKTAIL_DB_SQL = _summary_sql("WHERE source = 'the_cocktail_db'")
IMPORT_BOSTON_SQL = _summary_sql("WHERE source = 'boston_cocktails'")


def _limited_sql(limit: int) -> str:
    from jigger.functions.sql import LINES_SQL, strip_sql
    return f"""
WITH picked AS (SELECT source, name FROM (
    SELECT source, name, row_number() OVER (PARTITION BY source ORDER BY name ASC NULLS LAST) AS r
    FROM (SELECT DISTINCT source, name FROM ({LINES_SQL}))) WHERE r <= {limit})
SELECT l.source, count(DISTINCT l.name) AS recipes_upserted, CAST(0 AS BIGINT) AS recipes_skipped,
       count(*) FILTER (WHERE l.ingredient IS NOT NULL AND {strip_sql('l.ingredient')} <> '') AS relations_upserted,
       CAST(0 AS BIGINT) AS name_conflicts
FROM ({LINES_SQL}) l JOIN picked p ON p.source = l.source AND p.name = l.name GROUP BY l.source
"""


IMPORT_LIMITED_SQL = _limited_sql(1000)


def imported_sql() -> str:
    """WITH clauses for what an import of both feeds adds: recipe headers ``h``, linked
    ingredients ``w``, and pairs of ids (``new:`` and a name where there is no id yet)."""
    from jigger.functions.sql import HEADERS_SQL, VALID_LINES_SQL
    return f"""
WITH h AS ({HEADERS_SQL}),
w AS (SELECT DISTINCT source, name, ingredient_key AS ingredient FROM ({VALID_LINES_SQL})),
rc AS (SELECT w.*, coalesce(CAST(c.id AS VARCHAR), 'new:' || w.source || ':' || w.name) AS cid
       FROM w LEFT JOIN cocktail c ON c.name = w.name AND c.source = w.source),
ri AS (SELECT rc.*, coalesce(CAST(i.id AS VARCHAR), 'new:' || rc.ingredient) AS iid
       FROM rc LEFT JOIN ingredient i ON i.name = rc.ingredient),
pairs AS (SELECT DISTINCT cid, iid FROM ri),
stored AS (SELECT DISTINCT CAST(cocktail_id AS VARCHAR) AS cid, CAST(ingredient_id AS VARCHAR) AS iid
           FROM cocktail_ingredient)
"""


def _import_counts_sql() -> str:
    return f"""{imported_sql()}
SELECT 'glass_type' AS table_name, (SELECT count(*) FROM glass_type)
       + (SELECT count(DISTINCT glass) FROM h WHERE glass IS NOT NULL AND glass NOT IN (SELECT name FROM glass_type)) AS rows
UNION ALL
SELECT 'ingredient', (SELECT count(*) FROM ingredient)
       + (SELECT count(DISTINCT ingredient) FROM w WHERE ingredient NOT IN (SELECT name FROM ingredient WHERE name IS NOT NULL))
UNION ALL
SELECT 'cocktail', (SELECT count(*) FROM cocktail)
       + (SELECT count(*) FROM h WHERE NOT EXISTS (SELECT 1 FROM cocktail c WHERE c.name = h.name AND c.source = h.source))
UNION ALL
SELECT 'cocktail_ingredient', (SELECT count(*) FROM cocktail_ingredient)
       + (SELECT count(*) FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.cid = p.cid AND s.iid = p.iid))
"""


IMPORT_ALL_SOURCES_SQL = _import_counts_sql()
WRITE_CATALOG_SQL = IMPORT_ALL_SOURCES_SQL
