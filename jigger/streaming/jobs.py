"""Structured Streaming jobs over the first feed and the ratings.

Each job reads its table as a file stream, keeps its running result in
Spark's state store (checkpointed under the shared folder, so a restart
neither loses nor repeats input), and writes every micro-batch's updated rows
to a log folder named by batch id. Writing a batch again after a failure
overwrites the same folder, so the log is idempotent; the current result is
the latest logged row of each key.

The import also merges each micro-batch into a catalog store, whose version
carries the batch's number. A batch that comes again after a failure finds its
number there and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger import schemas
from jigger.functions.times import utc_date
from jigger.operators import staging
from jigger.plans.imports import merge_winners
from jigger.plans.ratings_jobs import VALID_RATINGS_SQL, is_valid
from jigger.plans.staging_jobs import DEDUPE_LAST_LINE_SQL
from jigger.session import new_work_dir
from jigger.sources.catalog import CatalogStore, read_catalog
from jigger.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def _stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream: a folder of part files is read part by part, a
    single file as the one file of its folder with that name."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _log_batches(log_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
    return write


def run_to_end(updates: DataFrame, work_dir: str, then: Callable[[DataFrame, int], None] | None = None) -> str:
    """Run an update-mode streaming query over everything available, then stop.
    ``then`` is called with each batch as it was logged, and its number.
    Returns the folder holding the per-batch log."""
    log_dir = f"{work_dir}/log"
    log = _log_batches(log_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        if then:
            then(batch.sparkSession.read.schema(batch.schema).parquet(f"{log_dir}/batch={batch_id}"), batch_id)

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return log_dir


def current_rows(spark: SparkSession, log_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest logged row of each key."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def merge_batch(store: CatalogStore, winners: DataFrame, batch_id: int) -> None:
    """Merge a batch of winning lines of the first feed into the newest version of ``store``, once."""
    label = f"batch {batch_id}"
    if store.latest_version(label) is None:
        base = store.latest_version()
        merged = merge_winners(winners.withColumn("source", F.lit(schemas.SOURCE_COCKTAIL_DB)), store.read(base))
        store.publish(merged.import_tables(), label=label, check_counts=False, base=base)


def stream_import_lines(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Import the first feed's lines as they arrive: per (recipe, stripped
    ingredient) the winning line so far, exactly as a one-shot import picks it,
    whatever the arrival order or batch boundaries (a max is order-free).

    Every batch updates the links of the catalog store in ``<work>/catalog``,
    which starts as the catalog of ``tables_dir``. The result shows the fed links
    as that store holds them. Passing the ``work`` folder of an earlier run
    resumes it."""
    work = work or new_work_dir(spark, "stream_import")
    store = CatalogStore(spark, f"{work}/catalog")
    store.open(read_catalog(spark, tables_dir))
    lines = staging.conform_cocktail_db(_stream(spark, tables_dir, "the_cocktail_db", schemas.COCKTAIL_DB_ARRIVAL_SCHEMA))
    winners = (staging.valid_lines(lines)
               .groupBy("name", F.col("ingredient_key").alias("ingredient"))
               .agg(F.max(F.struct(F.col("ingredient_order").isNull().alias("missing"),
                                   "ingredient_order", "measure")).alias("w"))
               .select("name", "ingredient", F.col("w.ingredient_order").alias("ingredient_order"),
                       F.col("w.measure").alias("quantity")))
    log_dir = run_to_end(winners, work, lambda batch, batch_id: merge_batch(store, batch, batch_id))
    final = store.read()
    fed = spark.read.schema(winners.schema).parquet(log_dir).select("name", "ingredient").distinct()
    recipes = final.cocktail.filter(F.col("source") == schemas.SOURCE_COCKTAIL_DB).select(
        F.col("id").alias("cocktail_id"), "name")
    ingredients = final.ingredient.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient"))
    # A recipe that is stored twice has its links twice.
    return (final.cocktail_ingredient.join(recipes, "cocktail_id").join(ingredients, "ingredient_id")
            .join(fed, ["name", "ingredient"], "left_semi")
            .select("name", "ingredient", "ingredient_order", "quantity").distinct())


STREAM_IMPORT_LINES_SQL = f"""
SELECT name, ingredient, ingredient_order, quantity FROM ({DEDUPE_LAST_LINE_SQL}) WHERE source = 'the_cocktail_db'
"""


def _valid_ratings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _stream(spark, tables_dir, "ratings", schemas.RATINGS_SCHEMA)
    return ratings.filter(is_valid()).dropDuplicates(["id"])


def stream_rating_totals(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running count and mean of valid ratings per recipe id, copies counted once.
    Passing the ``work`` folder of an earlier run resumes it."""
    work = work or new_work_dir(spark, "stream_totals")
    totals = (_valid_ratings_stream(spark, tables_dir).groupBy("cocktail_id")
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))
    log_dir = run_to_end(totals, work)
    return current_rows(spark, log_dir, ["cocktail_id"], ["ratings", "avg_rating"])


STREAM_RATING_TOTALS_SQL = f"""
SELECT cocktail_id, count(*) AS ratings, avg(rating) AS avg_rating FROM {VALID_RATINGS_SQL} GROUP BY cocktail_id
"""


def stream_daily_ratings(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily count, mean and public count of valid ratings by event day; a late
    rating updates its own day, whenever it arrives. Passing the ``work``
    folder of an earlier run resumes it."""
    work = work or new_work_dir(spark, "stream_daily")
    daily = (_valid_ratings_stream(spark, tables_dir).groupBy(utc_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
                  F.count_if(F.col("private") == F.lit(False)).alias("public_ratings")))
    log_dir = run_to_end(daily, work)
    return current_rows(spark, log_dir, ["day"], ["ratings", "avg_rating", "public_ratings"])


STREAM_DAILY_RATINGS_SQL = f"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE private = false) AS public_ratings
FROM {VALID_RATINGS_SQL} GROUP BY 1
"""
