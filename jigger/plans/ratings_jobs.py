"""Jobs over users, ratings and pantries.

Ratings arrive with repeated deliveries (rows with equal id are copies), late
rows, invalid scores and unknown ids. Every job removes the copies first with
one shuffle on id and then aggregates; a valid rating has a score of 1 to 5 and
a recipe id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jigger.functions import text
from jigger.functions.sql import fold_sql, strip_sql
from jigger.sources.tables import read_table


def unique_ratings(ratings: DataFrame) -> DataFrame:
    """One row per rating id (copies of a delivery are identical)."""
    return ratings.dropDuplicates(["id"])


def is_valid(rating: Column | str = "rating", cocktail_id: Column | str = "cocktail_id") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    c = F.col(cocktail_id) if isinstance(cocktail_id, str) else cocktail_id
    return r.between(1, 5) & c.isNotNull()


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_ratings(read_table(spark, tables_dir, "ratings")).filter(is_valid())


UNIQUE_RATINGS_SQL = "(SELECT DISTINCT ON (id) * FROM ratings)"
VALID_RATINGS_SQL = f"(SELECT * FROM {UNIQUE_RATINGS_SQL} WHERE rating BETWEEN 1 AND 5 AND cocktail_id IS NOT NULL)"


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe id with a valid rating: count, mean, range and distinct raters."""
    stats = valid_ratings(spark, tables_dir).groupBy("cocktail_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.count_distinct("user_id").alias("raters"))
    known = read_table(spark, tables_dir, "cocktail").select(F.col("id").alias("_id")).distinct()
    return (stats.join(known, stats["cocktail_id"] == known["_id"], "left")
            .select("cocktail_id", F.col("_id").isNotNull().alias("known"), "ratings", "avg_rating",
                    "min_rating", "max_rating", "raters"))


RATING_SUMMARY_SQL = f"""
SELECT cocktail_id, cocktail_id IN (SELECT id FROM cocktail WHERE id IS NOT NULL) AS known, count(*) AS ratings,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT user_id) AS raters
FROM {VALID_RATINGS_SQL} GROUP BY cocktail_id
"""


def top_rated_cocktails(spark: SparkSession, tables_dir: str, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` best-rated recipes among those with at least ``min_ratings`` valid
    ratings; ties go to more ratings, then the smaller id. A bounded top-k."""
    stats = valid_ratings(spark, tables_dir).groupBy("cocktail_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    recipes = read_table(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id"), "name")
    order = [F.desc("avg_rating"), F.desc("ratings"), F.asc("cocktail_id")]
    top = (stats.filter(F.col("ratings") >= min_ratings).join(recipes, "cocktail_id")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cocktail_id", "name", "ratings", "avg_rating")


TOP_RATED_COCKTAILS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, cocktail_id) AS INTEGER) AS rank,
       cocktail_id, name, ratings, avg_rating
FROM (SELECT s.cocktail_id, c.name, s.ratings, s.avg_rating
      FROM (SELECT cocktail_id, count(*) AS ratings, avg(rating) AS avg_rating FROM {VALID_RATINGS_SQL}
            GROUP BY cocktail_id HAVING count(*) >= 20) s JOIN cocktail c ON c.id = s.cocktail_id)
ORDER BY rank LIMIT 10
"""


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating user: how many ratings, on how many recipes, first and last."""
    stats = (unique_ratings(read_table(spark, tables_dir, "ratings")).filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(
                 F.count(F.lit(1)).alias("ratings"), F.count_distinct("cocktail_id").alias("cocktails"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.count_if(F.col("private") == F.lit(False)).alias("public_ratings")))
    known = read_table(spark, tables_dir, "users").select(F.col("id").alias("_id")).distinct()
    return (stats.join(known, stats["user_id"] == known["_id"], "left")
            .select("user_id", F.col("_id").isNotNull().alias("known"), "ratings", "cocktails",
                    "first_at", "last_at", "public_ratings"))


USER_RATING_ACTIVITY_SQL = f"""
SELECT user_id, user_id IN (SELECT id FROM users WHERE id IS NOT NULL) AS known, count(*) AS ratings,
       count(DISTINCT cocktail_id) AS cocktails, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) FILTER (WHERE private = false) AS public_ratings
FROM {UNIQUE_RATINGS_SQL} WHERE user_id IS NOT NULL GROUP BY user_id
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, recipe) the current rating: greatest created_at, then greatest id.
    A max over a struct, so it combines on the map side."""
    return (unique_ratings(ratings).filter(F.col("user_id").isNotNull() & F.col("cocktail_id").isNotNull())
            .groupBy("user_id", "cocktail_id").agg(
                F.max(F.struct("created_at", "id", "rating")).alias("w"),
                F.count(F.lit(1)).alias("versions"))
            .select("user_id", "cocktail_id", F.col("w.rating").alias("rating"),
                    F.col("w.created_at").alias("created_at"), F.col("w.id").alias("rating_id"), "versions"))


def latest_user_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each recipe, late arrivals included."""
    return latest_ratings(read_table(spark, tables_dir, "ratings"))


LATEST_USER_RATING_SQL = f"""
SELECT user_id, cocktail_id, rating, created_at, id AS rating_id, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, cocktail_id ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, cocktail_id) AS versions
  FROM {UNIQUE_RATINGS_SQL} WHERE user_id IS NOT NULL AND cocktail_id IS NOT NULL)
WHERE rn = 1
"""


def rating_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC calendar month of event time: valid ratings, mean, raters, new raters."""
    valid = valid_ratings(spark, tables_dir).withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    monthly = valid.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("raters"))
    firsts = (valid.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("month").alias("month"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("new_raters")))
    return (monthly.join(firsts, "month", "left")
            .select("month", "ratings", "avg_rating", "raters",
                    F.coalesce("new_raters", F.lit(0)).cast("bigint").alias("new_raters")))


RATING_MONTHLY_TREND_SQL = f"""
WITH v AS (SELECT *, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM {VALID_RATINGS_SQL}),
f AS (SELECT month, count(*) AS new_raters FROM (SELECT user_id, min(month) AS month FROM v
      WHERE user_id IS NOT NULL GROUP BY user_id) GROUP BY month)
SELECT v.month, count(*) AS ratings, avg(rating) AS avg_rating, count(DISTINCT user_id) AS raters,
       coalesce(max(f.new_raters), 0) AS new_raters
FROM v LEFT JOIN f ON f.month = v.month GROUP BY v.month
"""


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, min_ratings: int = 50,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid ratings per recipe with at
    least ``min_ratings`` of them (Greenwald-Khanna sketches, merged per recipe)."""
    return (valid_ratings(spark, tables_dir).groupBy("cocktail_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"))
        .filter(F.col("ratings") >= min_ratings)
        .select("cocktail_id", "ratings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def username_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames that collide once case and padding are ignored."""
    users = read_table(spark, tables_dir, "users")
    return (users.withColumn("folded", text.fold_key("username")).filter(F.col("folded").isNotNull())
            .groupBy("folded").agg(F.count(F.lit(1)).alias("accounts"),
                                   F.count_distinct("username").alias("spellings"),
                                   F.min("id").alias("first_id"))
            .filter(F.col("accounts") >= 2))


USERNAME_CONFLICTS_SQL = f"""
SELECT {fold_sql('username')} AS folded, count(*) AS accounts, count(DISTINCT username) AS spellings,
       min(id) AS first_id
FROM users WHERE username IS NOT NULL AND {strip_sql('username')} <> '' GROUP BY 1 HAVING count(*) >= 2
"""


def pantry_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's pantry as one row per ingredient key, with first and last addition."""
    return (read_table(spark, tables_dir, "pantry")
            .withColumn("key", text.fold_key("ingredient")).filter(F.col("key").isNotNull())
            .groupBy("user_id", F.col("key").alias("ingredient")).agg(
                F.min("added_at").alias("first_added"), F.max("added_at").alias("last_added"),
                F.count(F.lit(1)).alias("entries")))


PANTRY_CURRENT_SQL = f"""
SELECT user_id, {fold_sql('ingredient')} AS ingredient, min(added_at) AS first_added, max(added_at) AS last_added,
       count(*) AS entries
FROM pantry WHERE ingredient IS NOT NULL AND {strip_sql('ingredient')} <> '' GROUP BY 1, 2
"""
