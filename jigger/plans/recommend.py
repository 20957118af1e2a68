"""Recommendations learned from ratings with alternating least squares (ALS).

Each user's latest valid rating of each existing recipe is one training
example. Ids are 64-bit and opaque, so users and recipes are first mapped to
dense integer indexes (``dense_index``), which ALS requires. The trained model
is saved under the shared folder for reuse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jigger.operators.graph import dense_index
from jigger.plans.ratings_jobs import is_valid, latest_ratings
from jigger.session import new_work_dir, save_table
from jigger.sources.tables import read_table

#: Users and recipes that one task compares, about, and the fewest groups of users.
_TASK_USERS, _TASK_ITEMS, _LEAST_GROUPS = 100_000, 1_000_000, 12
#: Strengths of regularization that are tried, strongest first.
STRENGTHS = (1.0, 0.3, 0.1)


def training_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, cocktail_id, rating, created_at, id): each user's latest valid
    rating of each existing recipe."""
    recipes = read_table(spark, tables_dir, "cocktail").select(F.col("id").alias("cocktail_id")).distinct()
    ratings = read_table(spark, tables_dir, "ratings").filter(is_valid())
    latest = latest_ratings(ratings).select("user_id", "cocktail_id", "rating", "created_at",
                                            F.col("rating_id").alias("id"))
    return latest.join(recipes, "cocktail_id", "left_semi")


def active_users(spark: SparkSession, tables_dir: str, training: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Users rows with at least ``min_ratings`` training ratings, with that count."""
    users = read_table(spark, tables_dir, "users").select(F.col("id").alias("user_id")).distinct()
    counts = training.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    return counts.filter(F.col("rated") >= min_ratings).join(users, "user_id", "left_semi")


def _error(model: ALSModel, ratings: DataFrame) -> tuple[float, float]:
    """Mean squared error on centred ratings, and how far chance may have moved it (its standard
    error); a user or recipe unknown to the model counts as average."""
    known = F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    squared = (known - F.col("centred")) ** 2
    mean, spread = model.transform(ratings).agg(F.avg(squared), F.stddev_samp(squared) / F.sqrt(F.count(squared))).head()
    return (float("inf") if mean is None else mean), spread or 0.0


def fit(training: DataFrame, rank: int = 8, strengths: tuple[float, ...] = STRENGTHS, iterations: int = 12, seed: int = 42):
    """Index ids and fit ALS on ratings centred on their mean.

    How strongly the model is regularized is decided by a tenth of the ratings, predicted
    by models trained without them: the strongest of ``strengths`` that is as good as the
    best one, within a standard error. Noisy ratings need a strong one, which stays near
    the mean; shared tastes a weak one.

    Centring keeps the factors small under strong regularization; the mean is
    one constant, so it does not change any user's ranking. Returns the model,
    the two index tables and the mean."""
    mean = float(training.agg(F.avg("rating")).head()[0])
    users = dense_index(training, "user_id", "u")
    items = dense_index(training, "cocktail_id", "i")
    data = save_table(training.join(users, "user_id").join(items, "cocktail_id")
                      .select("u", "i", (F.col("rating") - F.lit(mean)).alias("centred")), "recommender")
    als = ALS(userCol="u", itemCol="i", ratingCol="centred", rank=rank, maxIter=iterations,
              coldStartStrategy="nan", nonnegative=False, seed=seed)
    held = F.pmod(F.xxhash64("u", "i"), F.lit(10)) == 0
    kept, test = data.filter(~held), data.filter(held)
    best = strengths[0]
    if len(strengths) > 1 and not kept.isEmpty():
        errors = {reg: _error(als.copy({als.regParam: reg}).fit(kept), test) for reg in strengths}
        bound = sum(min(errors.values()))
        best = next(reg for reg in strengths if errors[reg][0] <= bound)
    return als.copy({als.regParam: best}).fit(data), users, items, mean


def _as_rating(centred, mean: float):
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.coalesce(F.nanvl(centred, F.lit(0.0)), F.lit(0.0)) + mean))


def predict(model: ALSModel, users: DataFrame, items: DataFrame, mean: float, pairs: DataFrame) -> DataFrame:
    """Predicted ratings, clipped to 1..5, for (user_id, cocktail_id) pairs; a user
    or recipe the model has not seen gets the mean."""
    indexed = pairs.join(users, "user_id", "left").join(items, "cocktail_id", "left")
    known = indexed.filter(F.col("u").isNotNull() & F.col("i").isNotNull())
    unknown = indexed.filter(F.col("u").isNull() | F.col("i").isNull()).withColumn("prediction", F.lit(None).cast("float"))
    scored = model.transform(known).unionByName(unknown)
    return scored.withColumn("prediction", _as_rating(F.col("prediction"), mean))


def held_out_split(training: DataFrame, active: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Hold out about the latest ``share`` of each active user's ratings.

    The cutoff is a per-user approximate percentile of event time, an
    aggregate that combines on the map side, so no user's ratings are ever
    gathered into one task."""
    key = F.col("created_at").cast("double") + F.col("id") * F.lit(1e-12)
    cutoffs = (training.join(active.select("user_id"), "user_id")
               .groupBy("user_id").agg(F.percentile_approx(key, 1.0 - share, 10000).alias("cutoff")))
    marked = training.join(cutoffs, "user_id", "left").withColumn(
        "held", F.coalesce(key > F.col("cutoff"), F.lit(False)))
    return marked.filter(~F.col("held")).drop("held", "cutoff"), marked.filter("held").drop("held", "cutoff")


def evaluate(spark: SparkSession, tables_dir: str) -> float:
    """Root mean squared error on each active user's latest ratings, when
    trained without them."""
    training = training_ratings(spark, tables_dir)
    active = active_users(spark, tables_dir, training)
    fit_part, test_part = held_out_split(training, active)
    model, users, items, mean = fit(fit_part)
    scored = predict(model, users, items, mean, test_part.select("user_id", "cocktail_id", "rating"))
    row = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse")).head()
    return float(row["rmse"])


def _matrix(table: pa.Table) -> np.ndarray:
    features = table.column("features").combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).astype(np.float64)


def _best_of_part(k: int):
    """The ``k`` best unrated items of a part for each user of a group.

    Items come by falling length of their factors. No later item can score more than its
    length times the user's, so a user is done once that is below their k-th best score.
    Recipes rated alike have equal factors; of those, the smallest ids are taken."""
    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if users.num_rows and items.num_rows:
            y = _matrix(items)
            lengths = np.linalg.norm(y, axis=1)
            order = np.lexsort((items.column("cocktail_id").to_numpy(), -lengths.astype(np.float32)))
            y, lengths, ids = y[order], lengths[order], items.column("i").to_numpy()[order]
            recipes = items.column("cocktail_id").to_numpy()[order]
            by_id = np.argsort(ids)
            sorted_ids = ids[by_id]
            for start in range(0, users.num_rows, 1000):
                part = users.slice(start, 1000)
                x, lists = _matrix(part), part.column("rated").combine_chunks()
                reach = np.linalg.norm(x, axis=1) * (1 + 1e-5)  # more than rounding can add
                rated = lists.flatten().to_numpy()
                row = np.repeat(np.arange(len(x)), lists.value_lengths().to_numpy())
                at = np.minimum(np.searchsorted(sorted_ids, rated), len(ids) - 1)
                here = sorted_ids[at] == rated
                at, row = by_id[at[here]], row[here]
                scores, picks = np.full((len(x), k), -np.inf, np.float32), np.full((len(x), k), -1)
                left, first, width = np.arange(len(x)), 0, 1024
                while first < len(y) and len(left):
                    last = first + width
                    new = (x[left] @ y[first:last].T).astype(np.float32)
                    place = np.full(len(x), -1)
                    place[left] = np.arange(len(left))
                    hit = (at >= first) & (at < last) & (place[row] >= 0)
                    new[place[row[hit]], at[hit] - first] = -np.inf
                    both = np.hstack([scores[left], new])
                    least = -np.partition(-both, k - 1, axis=1)[:, k - 1:k]
                    more, even = both > least, both == least
                    even &= np.cumsum(even, axis=1) <= k - more.sum(axis=1, keepdims=True)
                    top = np.nonzero(more | even)[1].reshape(-1, k)
                    numbers = np.hstack([picks[left], np.broadcast_to(np.arange(first, first + new.shape[1]), new.shape)])
                    scores[left], picks[left] = np.take_along_axis(both, top, 1), np.take_along_axis(numbers, top, 1)
                    first = last
                    if first < len(y):
                        left = left[reach[left] * lengths[first] >= scores[left].min(axis=1)]
                user, rank = np.nonzero(scores > -np.inf)
                found.append(pa.table({"u": part.column("u").to_numpy()[user], "cocktail_id": recipes[picks[user, rank]],
                                       "score": scores[user, rank]}))
        schema = pa.schema([("u", pa.int32()), ("cocktail_id", pa.int64()), ("score", pa.float32())])
        return pa.concat_tables(found).cast(schema) if found else schema.empty_table()
    return best


def best_unrated(model: ALSModel, recipes: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """(u, cocktail_id, score): at least the ``k`` recipes with the highest scores for each user of
    ``rated`` (u, rated: the indexes they have rated), without these. ``recipes`` has i and cocktail_id.

    Groups of users meet parts of the items, and each meeting returns ``k`` items per user,
    however many the user has rated."""
    groups = max(_LEAST_GROUPS, -(-rated.count() // _TASK_USERS))
    parts = -(-model.itemFactors.count() // _TASK_ITEMS)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    users = (model.userFactors.withColumnRenamed("id", "u").join(rated, "u")
             .select("u", "features", "rated", (F.col("u") % groups).alias("group"), every(parts).alias("part")))
    items = model.itemFactors.withColumnRenamed("id", "i").join(recipes, "i").select(
        "i", "cocktail_id", "features", every(groups).alias("group"), (F.col("i") % max(parts, 1)).alias("part"))
    return (users.groupBy("group", "part").cogroup(items.groupBy("group", "part"))
            .applyInArrow(_best_of_part(k), "u int, cocktail_id long, score float"))


def recommend_cocktails(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten recipes per active user, ranked by predicted rating, among existing
    recipes the user has not rated validly."""
    training = training_ratings(spark, tables_dir)
    active = active_users(spark, tables_dir, training)
    model, users, items, mean = fit(training)
    model.write().overwrite().save(new_work_dir(spark, "recommender") + "/model")
    rated = (training.join(active.select("user_id"), "user_id", "left_semi").join(users, "user_id").join(items, "cocktail_id")
             .groupBy("u").agg(F.collect_set("i").alias("rated")))
    unrated = best_unrated(model, items, rated, k).join(users, "u")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("cocktail_id"))
    return (unrated.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("user_id", "rank", "cocktail_id",
                    _as_rating(F.col("score"), mean).cast("double").alias("score")))
