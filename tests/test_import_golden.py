"""Hand-written import cases: two feeds into an empty catalog, then a merge on top."""

from pyspark.sql import functions as F

from jigger import schemas
from jigger.operators import staging
from jigger.plans.imports import plan_import
from tests.helpers import empty_catalog, rows

BATCH1_DB = [
    ("Martini", "Cocktail", "cocktail glass", "Classic", 1, "Gin", "2 oz"),
    ("Martini", "Ordinary Drink", "Coupe", None, 2, " Dry Vermouth\t", "1/2 oz "),
    ("Martini", None, None, None, 3, "Gin ", None),
    ("Sour", "Cocktail", " old-fashioned GLASS ", None, 1, "Bourbon", "1 1/2 oz"),
    ("Sour", "Cocktail", None, None, None, "Bourbon", "float"),
    ("Sour", "Cocktail", None, None, 2, "  ", "1 dash"),
    ("Sour", "Cocktail", None, None, 3, "gin", "1 tsp"),
    ("Empty", "Shot", "", None, 1, None, None),
]
BATCH1_BOSTON = [
    ("Martini", "Classics", "1", "Gin", "1 1/2 oz"),
    ("Martini", "Classics", "007", "Olive", "1"),
    ("Martini", "Classics", "+3", "Dry Vermouth", "3/4 oz"),
    ("Martini ", "Classics", "10", "Gin", "top"),
    ("Martini ", "Classics", "2", "Gin", "1 oz"),
]
BATCH2_DB = [
    ("Martini", None, None, None, 1, "Gin", "3 oz"),
    ("Martini", None, None, None, 2, "Lemon", "twist"),
]


def _lines(spark, db_rows, boston_rows):
    db = spark.createDataFrame(db_rows, schemas.COCKTAIL_DB_SCHEMA) if db_rows is not None else None
    boston = spark.createDataFrame(boston_rows, schemas.BOSTON_SCHEMA) if boston_rows is not None else None
    return staging.conform_sources(db, boston)


def _cocktails(plan):
    cat = plan.catalog()
    glass = cat.glass_type.select(F.col("id").alias("glass_type_id"), F.col("name").alias("glass"))
    return rows(cat.cocktail.join(glass, "glass_type_id", "left"), ["name", "source", "category", "glass"])


def _links(plan):
    cat = plan.catalog()
    c = cat.cocktail.select(F.col("id").alias("cocktail_id"), "name", "source")
    i = cat.ingredient.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    df = cat.cocktail_ingredient.join(c, "cocktail_id").join(i, "ingredient_id")
    return rows(df, ["name", "source", "ingredient", "ingredient_order", "quantity"])


def _materialize(spark, plan):
    cat = plan.catalog()
    from jigger.sources.catalog import Catalog
    return Catalog(**{name: spark.createDataFrame(df.collect(), df.schema) for name, df in cat.import_tables().items()})


def test_batch_one_then_two(spark):
    plan1 = plan_import(_lines(spark, BATCH1_DB, BATCH1_BOSTON), empty_catalog(spark), schemas.SOURCES)
    cat1 = plan1.catalog()
    assert sorted(r.name for r in cat1.glass_type.collect()) == ["Cocktail Glass", "Old-Fashioned Glass"]
    assert sorted(r.name for r in cat1.ingredient.collect()) == ["Bourbon", "Dry Vermouth", "Gin", "Olive", "gin"]
    assert _cocktails(plan1) == rows(spark.createDataFrame([
        ("Empty", "the_cocktail_db", "Shot", None),
        ("Martini", "the_cocktail_db", "Ordinary Drink", "Cocktail Glass"),
        ("Sour", "the_cocktail_db", "Cocktail", "Old-Fashioned Glass"),
        ("Martini", "boston_cocktails", "Classics", None),
        ("Martini ", "boston_cocktails", "Classics", None),
    ], "name string, source string, category string, glass string"))
    assert _links(plan1) == rows(spark.createDataFrame([
        ("Martini", "the_cocktail_db", "Dry Vermouth", 2, "1/2 oz "),
        ("Martini", "the_cocktail_db", "Gin", 3, None),
        ("Sour", "the_cocktail_db", "gin", 3, "1 tsp"),
        ("Sour", "the_cocktail_db", "Bourbon", None, "float"),
        ("Martini", "boston_cocktails", "Gin", 1, "1 1/2 oz"),
        ("Martini", "boston_cocktails", "Olive", 7, "1"),
        ("Martini", "boston_cocktails", "Dry Vermouth", None, "3/4 oz"),
        ("Martini ", "boston_cocktails", "Gin", 10, "top"),
    ], "name string, source string, ingredient string, ingredient_order int, quantity string"))
    assert rows(plan1.summary()) == sorted([
        ("the_cocktail_db", 3, 0, 6, 0), ("boston_cocktails", 2, 0, 5, 0)], key=lambda t: t[0])

    stored = _materialize(spark, plan1)
    plan2 = plan_import(_lines(spark, BATCH2_DB, None), stored, (schemas.SOURCE_COCKTAIL_DB,))
    assert sorted(r.name for r in plan2.catalog().ingredient.collect()) == [
        "Bourbon", "Dry Vermouth", "Gin", "Lemon", "Olive", "gin"]
    martini = [r for r in _cocktails(plan2) if r[0] == "Martini" and r[1] == "the_cocktail_db"]
    assert martini == [("Martini", "the_cocktail_db", None, "Cocktail Glass")]
    martini_links = [r for r in _links(plan2) if r[0] == "Martini" and r[1] == "the_cocktail_db"]
    assert martini_links == sorted([
        ("Martini", "the_cocktail_db", "Gin", 1, "3 oz"),
        ("Martini", "the_cocktail_db", "Dry Vermouth", 2, "1/2 oz "),
        ("Martini", "the_cocktail_db", "Lemon", 2, "twist"),
    ], key=lambda t: tuple(str(v) for v in t))
    assert rows(plan2.summary()) == [("the_cocktail_db", 1, 0, 2, 0)]
    # Untouched recipes keep their rows and ids.
    before = {r.id for r in stored.cocktail.collect()}
    after = {r.id for r in plan2.catalog().cocktail.collect()}
    assert before == after


def test_rerun_changes_nothing(spark):
    plan1 = plan_import(_lines(spark, BATCH1_DB, BATCH1_BOSTON), empty_catalog(spark), schemas.SOURCES)
    stored = _materialize(spark, plan1)
    plan2 = plan_import(_lines(spark, BATCH1_DB, BATCH1_BOSTON), stored, schemas.SOURCES)
    for name, df in stored.import_tables().items():
        assert rows(df) == rows(plan2.catalog().table(name)), name
    actions = {(r.table_name, r.action) for r in plan2.actions().collect()}
    assert all(a in ("unchanged", "untouched") for _, a in actions)


def test_limit_picks_first_names(spark):
    plan = plan_import(_lines(spark, BATCH1_DB, BATCH1_BOSTON), empty_catalog(spark), schemas.SOURCES, limit=1)
    assert rows(plan.headers, ["source", "name"]) == [("boston_cocktails", "Martini"), ("the_cocktail_db", "Empty")]
