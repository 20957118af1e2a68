"""Jobs whose result SQL cannot state row for row (sketches, seeded picks,
nested rows, graph groups, models), checked against brute force, exact counts
within the sketch's error, round trips, or held-out accuracy."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jigger.functions import text
from jigger.operators import staging
from jigger.plans import catalog_reports as cr
from jigger.plans import ratings_jobs as rj
from jigger.plans import recommend as rec
from jigger.plans import staging_jobs as sj
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_error(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    valid = staging.valid_lines(sj._both(spark, tables_dir))
    exact = {r.source: r.n for r in valid.groupBy("source").agg(F.count_distinct("ingredient_key").alias("n")).collect()}
    exact["both"] = valid.select("ingredient_key").distinct().count()
    got = {r.scope: r.approx_distinct for r in sj.approx_distinct_ingredients(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= max(2, 0.05 * n), scope


def test_rating_quantiles_within_one_rank(spark, mid_dir):
    values = defaultdict(list)
    for r in rj.valid_ratings(spark, mid_dir).select("cocktail_id", "rating").collect():
        values[r.cocktail_id].append(r.rating)
    got = rj.approx_rating_quantiles(spark, mid_dir).collect()
    assert len(got) == sum(1 for v in values.values() if len(v) >= 50)
    for r in got:
        v = sorted(values[r.cocktail_id])
        n = len(v)
        assert r.ratings == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            below = sum(1 for x in v if x < q)
            at_most = sum(1 for x in v if x <= q)
            assert below <= math.ceil(p * n) and at_most >= math.floor(p * n), (r.cocktail_id, p)


@pytest.mark.parametrize("folder", FOLDERS)
def test_random_recipe_is_one_whole_card_and_stable(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    first = sorted(map(tuple, cr.random_recipe(spark, tables_dir).collect()), key=repr)
    again = sorted(map(tuple, cr.random_recipe(spark, tables_dir).collect()), key=repr)
    assert first == again
    picked = {r[0] for r in first}
    assert len(picked) <= 1
    if picked:
        (cid,) = picked
        card = cr.recipe_card(spark, tables_dir).filter(F.col("cocktail_id") == cid)
        want = sorted(map(tuple, card.select("cocktail_id", "name", "ingredient", "ingredient_order",
                                             "quantity").collect()), key=repr)
        assert first == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_view_flattens_to_the_joined_links(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    view = cr.cocktail_full_view(spark, tables_dir)
    base = duckdb_rows(tables_dir, "SELECT count(*) FROM cocktail c LEFT JOIN glass_type g ON g.id = c.glass_type_id")
    assert view.count() == base[0][0]
    flat = Counter(tuple(r) for r in view.select("cocktail_id", F.explode("ingredients").alias("x")).select(
        "cocktail_id", "x.ingredient", "x.ingredient_order", "x.quantity").collect())
    want = Counter(duckdb_rows(tables_dir, """
SELECT c.id, i.name, ci.ingredient_order, ci.quantity
FROM cocktail c LEFT JOIN glass_type g ON g.id = c.glass_type_id
JOIN cocktail_ingredient ci ON ci.cocktail_id = c.id JOIN ingredient i ON i.id = ci.ingredient_id"""))
    assert flat == want
    for r in view.select("ingredients").collect():
        keys = [(x.ingredient_order is None, x.ingredient_order or 0) for x in r.ingredients]
        assert keys == sorted(keys)


def test_recommendations_are_unrated_ranked_and_no_worse_than_the_mean(spark, small_dir):
    got = rec.recommend_cocktails(spark, small_dir)
    rows = got.collect()
    rated = {(r.user_id, r.cocktail_id) for r in rec.training_ratings(spark, small_dir).collect()}
    per_user = defaultdict(list)
    for r in rows:
        assert (r.user_id, r.cocktail_id) not in rated
        assert 1.0 <= r.score <= 5.0
        per_user[r.user_id].append((r.rank, r.score))
    for ranks in per_user.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    # Held-out accuracy: no worse than predicting every rating with the mean.
    training = rec.training_ratings(spark, small_dir)
    active = rec.active_users(spark, small_dir, training)
    fit_part, test_part = rec.held_out_split(training, active)
    mean = fit_part.agg(F.avg("rating")).head()[0]
    baseline = test_part.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).head()[0]
    assert rec.evaluate(spark, small_dir) <= baseline * 1.05


def test_recommender_learns_the_tastes_of_groups(spark):
    """Made-up ratings: four groups of users, each of which rates every recipe alike."""
    liked = F.pmod(F.xxhash64(F.col("user_id") % 4, "cocktail_id"), F.lit(5)) + 1
    pairs = spark.range(120).withColumnRenamed("id", "user_id").crossJoin(spark.range(80).withColumnRenamed("id", "cocktail_id"))
    ratings = (pairs.where(F.pmod(F.xxhash64("user_id", "cocktail_id", F.lit(1)), F.lit(2)) == 0)
               .select("user_id", "cocktail_id", liked.cast("int").alias("rating"),
                       F.timestamp_seconds(F.pmod(F.xxhash64("cocktail_id", "user_id"), F.lit(10**8))).alias("created_at"),
                       (F.col("user_id") * 80 + F.col("cocktail_id")).alias("id")))
    fit_part, test_part = rec.held_out_split(ratings, ratings.select("user_id").distinct())
    model, users, items, mean = rec.fit(fit_part)
    scored = rec.predict(model, users, items, mean, test_part.select("user_id", "cocktail_id", "rating"))
    error, baseline = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)),
                                 F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).head()
    assert error <= 0.8 * baseline


def test_resolved_ids_map_back_to_their_names(spark, small_dir):
    from jigger.plans import imports

    recipes = {r.id: (r.name, r.source) for r in imports.merge_cocktails(spark, small_dir).collect()}
    ingredients = {r.id: r.name for r in imports.dim_ingredient(spark, small_dir).collect()}
    rows = imports.resolve_surrogate_keys(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert recipes[r.cocktail_id] == (r.name, r.source)
        assert ingredients[r.ingredient_id] == r.ingredient


def test_inserted_links_get_the_defaults(spark, small_dir):
    from jigger.plans import imports

    rows = imports.apply_defaults(spark, small_dir).collect()
    assert rows
    assert all(r.optional is False and r.created_at.timestamp() == imports.DEFAULT_RUN_AT.timestamp() for r in rows)
    assert all(r.unit is None and r.notes is None for r in rows)


def test_best_unrated_items_equal_brute_force(spark, monkeypatch):
    from types import SimpleNamespace

    import numpy as np

    monkeypatch.setattr(rec, "_TASK_ITEMS", 1500)
    rng = np.random.default_rng(3)
    users, items = rng.standard_normal((40, 4)).astype("f4"), (rng.standard_normal((4000, 4)) * rng.random((4000, 1))).astype("f4")
    items[2000:] = items[:2000]  # equal scores: the smaller id comes first
    frame = lambda m: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(m)], "id int, features array<float>")
    rated = {u: np.argsort(-(items @ users[u]))[:u * 20:2].tolist() + [9999] for u in range(40)}
    found = rec.best_unrated(SimpleNamespace(userFactors=frame(users), itemFactors=frame(items)),
                             spark.range(4000).selectExpr("int(id) i", "5000 - id cocktail_id"),
                             spark.createDataFrame(list(rated.items()), "u int, rated array<int>"), 5).collect()
    assert len(found) <= 40 * 3 * 5  # per user and part, whatever the user has rated
    for u in range(40):
        best = sorted((-r.score, r.cocktail_id) for r in found if r.u == u)[:5]
        scores = (items.astype("f8") @ users[u].astype("f8")).astype("f4")
        want = sorted((-float(scores[i]), 5000 - i) for i in range(4000) if i not in set(rated[u]))[:5]
        assert best == want
