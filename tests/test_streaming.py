"""Streaming jobs: the final result equals the batch answer, whatever the
batch boundaries, and a restart from the checkpoint neither loses nor doubles rows."""

import os
import tempfile

from pyspark.sql import functions as F

from jigger.streaming import jobs
from tests.helpers import same_rows
from tests.oracle import duckdb_rows, spark_rows


def _split_table(spark, source_dir, name, parts, out_dir):
    """Copy a table as a folder of ``parts`` files, rows spread round-robin."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    target = os.path.join(out_dir, f"{name}.parquet")
    df.repartition(parts).write.parquet(target)
    return target


def test_ratings_stream_over_many_batches(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-test-")
    _split_table(spark, src, "ratings", 4, out)
    got = spark_rows(jobs.stream_daily_ratings(spark, out))
    want = duckdb_rows(out, jobs.STREAM_DAILY_RATINGS_SQL)
    assert same_rows(got, want)


def test_restart_resumes_from_checkpoint(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="stream-test-")
    ratings = spark.read.parquet(os.path.join(src, "ratings.parquet"))
    first, second = ratings.filter(F.col("id") % 2 == 0), ratings.filter(F.col("id") % 2 == 1)
    folder = os.path.join(out, "ratings.parquet")
    first.repartition(2).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.stream_rating_totals(spark, out, work).collect()
    second.repartition(2).write.mode("append").parquet(folder)
    again = jobs.stream_rating_totals(spark, out, work)
    want = duckdb_rows(out, jobs.STREAM_RATING_TOTALS_SQL)
    assert same_rows(spark_rows(again), want)


def test_import_lines_stream_matches_batch(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-test-")
    _split_table(spark, src, "the_cocktail_db", 3, out)
    for name in ("boston_cocktails", "glass_type", "ingredient", "cocktail", "cocktail_ingredient"):
        _split_table(spark, src, name, 1, out)
    got = spark_rows(jobs.stream_import_lines(spark, out))
    want = duckdb_rows(out, jobs.STREAM_IMPORT_LINES_SQL)
    assert same_rows(got, want)


def test_stored_links_after_a_restart_equal_one_import(spark, data_dir):
    """Lines arrive in three batches with a stop between them; one batch is then merged again."""
    from jigger import schemas
    from jigger.plans.imports import plan_import
    from jigger.operators import staging
    from jigger.sources.catalog import CatalogStore, read_catalog
    from jigger.sources.tables import read_cocktail_db
    from tests.helpers import rows

    src, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    for name in schemas.IMPORT_TABLES:
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(src, "the_cocktail_db.parquet"))
    folder, work = os.path.join(out, "the_cocktail_db.parquet"), tempfile.mkdtemp(prefix="stream-work-")
    for part in range(3):
        lines.filter(F.pmod(F.hash("drink", "ingredient_order"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
        jobs.stream_import_lines(spark, out, work)
    store = CatalogStore(spark, f"{work}/catalog")
    version = store.latest_version()
    jobs.merge_batch(store, spark.read.parquet(f"{work}/log/batch=0"), 0)
    assert store.latest_version() == version

    plan = plan_import(staging.conform_cocktail_db(read_cocktail_db(spark, src)), read_catalog(spark, src))
    assert rows(store.read().cocktail_ingredient) == rows(plan.catalog().cocktail_ingredient)
