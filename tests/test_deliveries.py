"""Deliveries into a named store, and merging of repeated recipes."""

import datetime as dt
import os

import pytest

from jigger import schemas
from jigger.operators import merge
from jigger.plans import deliveries, duplicate_recipes, imports
from jigger.session import new_work_dir
from jigger.sources.catalog import CatalogStore, StaleCatalog
from tests.helpers import empty_catalog, rows, same_rows
from tests.oracle import duckdb_rows, spark_rows

CASES = [
    ("import_deliveries", deliveries.import_deliveries, deliveries.IMPORT_DELIVERIES_SQL),
    ("merge_delivered_recipes", deliveries.merge_delivered_recipes, deliveries.MERGE_DELIVERED_RECIPES_SQL),
    ("merge_duplicate_recipes", duplicate_recipes.merge_duplicate_recipes, duplicate_recipes.MERGE_DUPLICATE_RECIPES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    assert same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql)), name


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Four made-up deliveries into an empty catalog; the second, third and fourth each have one fault, the last none."""
    folder = str(tmp_path_factory.mktemp("tables"))
    line = lambda day, name, glass=None, text=None, position="1", category="Sour": (
        dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), "menu", name, category, glass, text, None, position, "Gin", "1 oz")
    made = [line(1, "Fizz", "coupe", "tall"), line(1, "Fizz", position="007"), line(2, "Fizz", text="lost"), line(2, None),
            line(3, "Fizz", " \t", text="lost"), line(4, "Fizz", position="99999999999", text="lost"),
            line(5, "Fizz", "", category=None), line(5, "Mule", "mug", "")]
    spark.createDataFrame(made, schemas.RECIPE_DELIVERIES_SCHEMA).write.parquet(f"{folder}/recipe_deliveries.parquet")
    for name, table in empty_catalog(spark).import_tables().items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_faulty_deliveries_leave_the_store_unchanged(spark, delivered):
    store_dir = new_work_dir(spark, "test")
    got = deliveries.import_into(spark, delivered, store_dir)
    assert [(r.problems, r.glasses, r.ingredients, r.recipes, r.links) for r in got.orderBy("delivered_at").collect()] == [
        ([], 1, 1, 1, 1), (["null_name"], 1, 1, 1, 1), (["blank_glass"], 1, 1, 1, 1), (["position_overflow"], 1, 1, 1, 1),
        ([], 2, 1, 2, 2)]
    store = CatalogStore(spark, store_dir)
    first = {name: rows(table) for name, table in store.read().import_tables().items()}
    assert [r[1:4] + r[5:6] for r in sorted(first["cocktail"], key=lambda r: r[1])] == [
        ("Fizz", "tall", None, None), ("Mule", "", None, "Sour")]

    before = store.latest_version()
    deliveries.import_into(spark, delivered, store_dir)
    assert store.latest_version() != before
    assert {name: rows(table) for name, table in store.read().import_tables().items()} == first
    with pytest.raises(StaleCatalog):
        store.publish(store.read(before).import_tables(), base=before)
    assert {name: rows(table) for name, table in store.read().import_tables().items()} == first


def test_untouched_rows_are_copied_without_a_shuffle(spark, delivered):
    """Made-up catalog with repeated recipes, NULL keys and links without a recipe: merging only the rows a delivery meets gives the same."""
    recipe = lambda i, name, source: (i, name, None, None, None, "Old", None, None, None, None, source)
    link = lambda recipe, ingredient: (recipe, ingredient, "a", None, None, None, None, None, None)
    data = {"cocktail": [recipe(1, "Fizz", "menu"), recipe(2, "Fizz", "menu"), recipe(3, "Fizz", None), recipe(4, None, "menu"),
                         recipe(5, "Flip", "menu")],
            "cocktail_ingredient": [link(1, 7), link(2, 8), link(5, 7), link(None, 7), link(77, 7)]}
    catalog = empty_catalog(spark).with_tables(**{
        name: spark.createDataFrame(made, schemas.TABLE_SCHEMAS[name]) for name, made in data.items()})
    lines = deliveries.read_deliveries(spark, delivered).where("day(delivered_at) = 5 or position = 1").drop("delivered_at")
    lines = lines.where("name is not null")
    small, whole = imports.plan_small_import(lines, catalog), imports.plan_import(lines, catalog)
    for name, table in whole.catalog().import_tables().items():
        assert same_rows(rows(small.catalog().table(name)), rows(table)), name
    assert same_rows(rows(small.actions()), rows(whole.actions()))
    _, others = merge.split_stored(catalog.cocktail, small.headers, ["source", "name"])
    assert others.count() == 3
    assert "hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()


def test_merging_repeated_recipes_twice_changes_nothing(spark):
    """Made-up recipes: ids 3 and 9 repeat 1; those without a source stay apart."""
    recipe = lambda i, name, source: (i, name, None, None, None, None, None, None, None, None, source)
    link = lambda recipe, ingredient, quantity: (recipe, ingredient, quantity, None, None, None, None, None, None)
    data = {
        "cocktail": [recipe(1, "Fizz", "menu"), recipe(3, "Fizz", "menu"), recipe(9, "Fizz", "menu"), recipe(4, "Fizz", None),
                     recipe(5, "Fizz", None), recipe(6, "Fizz", "web")],
        "cocktail_ingredient": [link(9, 7, "a"), link(1, 7, "z"), link(3, 8, "b"), link(9, 8, "c"), link(77, 7, "d")],
        "ratings": [(1, 1, 9, 5, None, None, None), (2, 1, None, 5, None, None, None)],
        "measurements": [(1, 3, 7, None, None, None)], "cocktail_images": [], "glass_type": [], "ingredient": []}
    tables = {name: spark.createDataFrame(made, schemas.TABLE_SCHEMAS[name]) for name, made in data.items()}
    store = CatalogStore(spark, new_work_dir(spark, "test"))
    got = duplicate_recipes.merge_duplicates(tables, store)
    assert {tuple(r) for r in got.collect()} == {
        ("cocktail", 6, 0, 4), ("cocktail_ingredient", 5, 3, 3), ("ratings", 2, 1, 2), ("measurements", 1, 1, 1),
        ("cocktail_images", 0, 0, 0)}
    stored = {name: spark.read.parquet(store.version_path(store.latest_version(), name)) for name in data}
    assert rows(stored["cocktail_ingredient"], ["cocktail_id", "ingredient_id", "quantity"]) == [(1, 7, "z"), (1, 8, "b"), (77, 7, "d")]
    again = duplicate_recipes.merge_duplicates(stored, store)
    assert all(r.rows_moved == 0 and r.rows_before == r.rows_after for r in again.collect())
