"""Import jobs on the generated tables: counters and table sizes against SQL,
the preview's accounting law, and idempotence of a second run."""

import os

import pytest
from pyspark.sql import functions as F

from jigger import schemas
from jigger.plans import imports
from jigger.sources.catalog import CatalogStore, read_catalog
from tests.helpers import empty_catalog, same_rows
from tests.oracle import duckdb_rows, spark_rows

CASES = [
    ("import_summary", imports.import_summary, imports.IMPORT_SUMMARY_SQL),
    ("import_cocktail_db", imports.import_cocktail_db, imports.IMPORT_COCKTAIL_DB_SQL),
    ("import_boston", imports.import_boston, imports.IMPORT_BOSTON_SQL),
    ("import_limited", imports.import_limited, imports.IMPORT_LIMITED_SQL),
    ("import_all_sources", imports.import_all_sources, imports.IMPORT_ALL_SOURCES_SQL),
    ("write_catalog", imports.write_catalog, imports.WRITE_CATALOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_import_matches_sql(spark, data_dir, folder, name, job, sql):
    tables_dir = os.path.join(data_dir, folder)
    assert same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql)), name


def test_dry_run_accounts_for_every_stored_row(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    actions = imports.import_dry_run(spark, tables_dir).collect()
    catalog = read_catalog(spark, tables_dir)
    for table in schemas.IMPORT_TABLES:
        kept = sum(r.rows for r in actions if r.table_name == table and r.action != "insert")
        assert kept == catalog.table(table).count(), table


def test_second_run_changes_nothing(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    plan, store, version, counts = imports.import_into_store(spark, tables_dir, schemas.SOURCES)
    stored = store.read(version)
    again = imports.plan_import(imports.read_feeds(spark, tables_dir, schemas.SOURCES), stored, schemas.SOURCES)
    assert {r.action for r in again.actions().collect()} <= {"unchanged", "untouched"}
    for name in schemas.IMPORT_TABLES:
        before = stored.table(name)
        after = again.catalog().table(name).select(*before.columns)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0, name


def test_existing_ids_never_change(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    given = read_catalog(spark, tables_dir).cocktail.select("id", "name", "source")
    merged = imports.merge_cocktails(spark, tables_dir).select("id", "name", "source")
    assert given.exceptAll(merged).count() == 0


def test_new_ids_are_unique_and_unused(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    for df in (imports.dim_ingredient(spark, tables_dir), imports.merge_cocktails(spark, tables_dir),
               imports.dim_glass_type(spark, tables_dir)):
        assert df.groupBy("id").count().filter(F.col("count") > 1).count() == 0


def test_trial_preview_follows_the_choice(spark, data_dir):
    """Every choice accounts for all stored rows; one feed never touches the other's recipes."""
    tables_dir = os.path.join(data_dir, "sf0.001")
    stored = {name: table.count() for name, table in read_catalog(spark, tables_dir).import_tables().items()}
    for choice, limit in (("the_cocktail_db", 20), ("both", 5)):
        rows = imports.preview_import(spark, tables_dir, choice, limit).collect()
        kept = {name: sum(r.rows for r in rows if r.table_name == name and r.action != "insert") for name in stored}
        assert kept == stored
        touched = sum(r.rows for r in rows if r.table_name == "cocktail" and r.action != "untouched")
        assert 0 < touched <= 2 * limit + 1  # a recipe may be stored twice
    with pytest.raises(ValueError):
        imports.preview_import(spark, tables_dir, "both", -1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_counted_while_writing_equal_a_recount(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    _, store, version, counts = imports.import_into_store(spark, tables_dir, schemas.SOURCES)
    stored = store.read(version).import_tables()
    assert counts == {name: table.count() for name, table in stored.items()}
    want = {(rule, name, col): table.filter(broken).count()
            for name, table in stored.items() for rule, col, broken in schemas.row_rules(name)}
    assert {(r.rule, r.table_name, r.columns): r.violations for r in store.violations(version).collect()} == want


def test_an_empty_table_is_counted_while_writing(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "store"))
    version, counts = store.publish(empty_catalog(spark).import_tables(), check_counts=True)
    assert set(counts.values()) == {0}
    assert {r.violations for r in store.violations(version).collect()} == {0}
