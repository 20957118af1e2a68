"""Catalog, audit and rating jobs against their SQL statements on DuckDB."""

import os

import pytest

from jigger.plans import catalog_reports as cr
from jigger.plans import quality_jobs as qj
from jigger.plans import ratings_jobs as rj
from tests.helpers import same_rows
from tests.oracle import duckdb_rows, spark_rows

CASES = [
    ("count_catalog_rows", cr.count_catalog_rows, cr.COUNT_CATALOG_ROWS_SQL),
    ("recipe_card", cr.recipe_card, cr.RECIPE_CARD_SQL),
    ("order_recipe_card", cr.order_recipe_card, cr.ORDER_RECIPE_CARD_SQL),
    ("search_by_ingredient_any", cr.search_by_ingredient_any, cr.SEARCH_BY_INGREDIENT_ANY_SQL),
    ("search_by_ingredient_all", cr.search_by_ingredient_all, cr.SEARCH_BY_INGREDIENT_ALL_SQL),
    ("recipes_from_pantry", cr.recipes_from_pantry, cr.RECIPES_FROM_PANTRY_SQL),
    ("recipes_without_links", cr.recipes_without_links, cr.RECIPES_WITHOUT_LINKS_SQL),
    ("image_coverage", cr.image_coverage, cr.IMAGE_COVERAGE_SQL),
    ("audit_not_null", qj.audit_not_null, qj.AUDIT_NOT_NULL_SQL),
    ("audit_unique_keys", qj.audit_unique_keys, qj.AUDIT_UNIQUE_KEYS_SQL),
    ("audit_ranges", qj.audit_ranges, qj.AUDIT_RANGES_SQL),
    ("audit_lengths", qj.audit_lengths, qj.AUDIT_LENGTHS_SQL),
    ("audit_foreign_keys", qj.audit_foreign_keys, qj.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_report", qj.audit_report, qj.AUDIT_REPORT_SQL),
    ("delete_cascade", qj.delete_cascade, qj.DELETE_CASCADE_SQL),
    ("delete_restrict", qj.delete_restrict, qj.DELETE_RESTRICT_SQL),
    ("rating_summary", rj.rating_summary, rj.RATING_SUMMARY_SQL),
    ("top_rated_cocktails", rj.top_rated_cocktails, rj.TOP_RATED_COCKTAILS_SQL),
    ("user_rating_activity", rj.user_rating_activity, rj.USER_RATING_ACTIVITY_SQL),
    ("latest_user_rating", rj.latest_user_rating, rj.LATEST_USER_RATING_SQL),
    ("rating_monthly_trend", rj.rating_monthly_trend, rj.RATING_MONTHLY_TREND_SQL),
    ("username_conflicts", rj.username_conflicts, rj.USERNAME_CONFLICTS_SQL),
    ("pantry_current", rj.pantry_current, rj.PANTRY_CURRENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    got = spark_rows(job(spark, tables_dir))
    want = duckdb_rows(tables_dir, sql)
    assert len(got) == len(want), name
    assert same_rows(got, want), name


def test_pantry_pairs_are_counted_where_they_are_found(spark, small_dir):
    """Users and the recipes offered to them may outnumber both tables by far, so nothing may be joined by such pairs."""
    steps = cr.recipes_from_pantry(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    meeting = next(i for i, line in enumerate(steps) if "array_except" in line and "Join" in line)
    above = [line for i, line in enumerate(steps[:meeting]) if depth(line) < depth(steps[meeting])]
    assert sum("Join" in line for line in above) == 1 and any("sum(recipes" in line for line in above)
