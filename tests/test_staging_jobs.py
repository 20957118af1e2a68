"""Staging jobs against their SQL statements on DuckDB, on the generated tables
and on the small table copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from jigger.plans import staging_jobs as sj
from tests.helpers import same_rows
from tests.oracle import duckdb_rows, spark_rows

CASES = [
    ("scan_cocktail_db", sj.scan_cocktail_db, sj.SCAN_COCKTAIL_DB_SQL),
    ("scan_boston", sj.scan_boston, sj.SCAN_BOSTON_SQL),
    ("filter_null_ingredients", sj.filter_null_ingredients, sj.FILTER_NULL_INGREDIENTS_SQL),
    ("filter_blank_ingredients", sj.filter_blank_ingredients, sj.FILTER_BLANK_INGREDIENTS_SQL),
    ("normalize_glass_names", sj.normalize_glass_names, sj.NORMALIZE_GLASS_NAMES_SQL),
    ("normalize_ingredient_names", sj.normalize_ingredient_names, sj.NORMALIZE_INGREDIENT_NAMES_SQL),
    ("parse_ingredient_order", sj.parse_ingredient_order, sj.PARSE_INGREDIENT_ORDER_SQL),
    ("conform_sources", sj.conform_sources, sj.CONFORM_SOURCES_SQL),
    ("union_sources", sj.union_sources, sj.UNION_SOURCES_SQL),
    ("lookup_recipe_lines", sj.lookup_recipe_lines, sj.LOOKUP_RECIPE_LINES_SQL),
    ("join_recipe_lines", sj.join_recipe_lines, sj.JOIN_RECIPE_LINES_SQL),
    ("headers_cocktail_db", sj.headers_cocktail_db, sj.HEADERS_COCKTAIL_DB_SQL),
    ("headers_boston", sj.headers_boston, sj.HEADERS_BOSTON_SQL),
    ("count_source_recipes", sj.count_source_recipes, sj.COUNT_SOURCE_RECIPES_SQL),
    ("limit_recipes", sj.limit_recipes, sj.LIMIT_RECIPES_SQL),
    ("order_recipe_lines", sj.order_recipe_lines, sj.ORDER_RECIPE_LINES_SQL),
    ("dedupe_last_line", sj.dedupe_last_line, sj.DEDUPE_LAST_LINE_SQL),
    ("quarantine_staging_lines", sj.quarantine_staging_lines, sj.QUARANTINE_STAGING_LINES_SQL),
    ("staging_abort_checks", sj.staging_abort_checks, sj.STAGING_ABORT_CHECKS_SQL),
    ("glass_usage", sj.glass_usage, sj.GLASS_USAGE_SQL),
    ("category_counts", sj.category_counts, sj.CATEGORY_COUNTS_SQL),
    ("cross_source_matches", sj.cross_source_matches, sj.CROSS_SOURCE_MATCHES_SQL),
    ("conflicting_headers", sj.conflicting_headers, sj.CONFLICTING_HEADERS_SQL),
    ("glass_spelling_variants", sj.glass_spelling_variants, sj.GLASS_SPELLING_VARIANTS_SQL),
    ("ingredient_spelling_variants", sj.ingredient_spelling_variants, sj.INGREDIENT_SPELLING_VARIANTS_SQL),
    ("staging_duplicate_rows", sj.staging_duplicate_rows, sj.STAGING_DUPLICATE_ROWS_SQL),
    ("ingredient_popularity", sj.ingredient_popularity, sj.INGREDIENT_POPULARITY_SQL),
    ("late_staging_lines", sj.late_staging_lines, sj.LATE_STAGING_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    got = spark_rows(job(spark, tables_dir))
    want = duckdb_rows(tables_dir, sql)
    assert len(got) == len(want), name
    assert same_rows(got, want), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rank_of_every_name_matches_sql(spark, data_dir, folder):
    """With no limit, every name is ranked (by a distributed sort, not a window
    over a whole feed); the ranks equal SQL's row_number over each feed."""
    from jigger import schemas
    from jigger.functions.sql import LINES_SQL
    from jigger.operators import staging

    tables_dir = os.path.join(data_dir, folder)
    got = spark_rows(staging.first_names(sj._both(spark, tables_dir), 0, schemas.SOURCES)
                     .select("source", "name", "name_rank"))
    want = duckdb_rows(tables_dir, f"""
SELECT source, name, row_number() OVER (PARTITION BY source ORDER BY name ASC NULLS LAST) AS name_rank
FROM (SELECT DISTINCT source, name FROM ({LINES_SQL}))""")
    assert len(got) == len(want)
    assert same_rows(got, want)
