"""Ids when hashes clash, and joins in which one key holds most rows."""

import pytest
from pyspark.sql import functions as F

from jigger.operators import keys
from jigger.plans import staging_jobs


def test_ids_stay_unique_and_stable_with_a_narrow_hash(spark, monkeypatch):
    monkeypatch.setattr(keys, "_POSITIVE", 1023)
    new = spark.range(400).select(F.concat(F.lit("n"), "id").alias("name"))
    stored = spark.range(0, 1024, 4).union(spark.range(1))  # a stored id that occurs twice is no clash
    runs = [{r.name: r.id for r in keys.mint_ids(new.repartition(n), ["name"], stored).collect()} for n in (2, 5)]
    assert runs[0] == runs[1]
    assert len(set(runs[0].values())) == 400
    assert not any(i % 4 == 0 for i in runs[0].values())


def test_repeated_keys_are_refused(spark):
    with pytest.raises(ValueError):
        keys.mint_ids(spark.createDataFrame([("a",), ("a",)], "name string"), ["name"], spark.range(0))


@pytest.fixture
def split_small_partitions(spark):
    """Settings under which a few hundred kilobytes count as a partition to split."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_huge_recipe_is_joined_in_several_tasks(spark, tmp_path, split_small_partitions):
    rows = spark.range(0, 60_000, 1, 8)
    name = F.when(F.col("id") % 10 < 8, "Huge").otherwise(F.concat(F.lit("r"), F.col("id") % 500))
    feed = rows.select(name.alias("drink"), F.lit("c").alias("category"), F.lit("g").alias("glass"), F.lit("").alias("iba"),
                       F.lit(1).alias("ingredient_order"), F.sha2(F.col("id").cast("string"), 256).alias("ingredient"),
                       F.lit("1 oz").alias("measure"), F.timestamp_seconds(F.col("id") * 60).alias("loaded_at"))
    feed.write.parquet(f"{tmp_path}/the_cocktail_db.parquet")
    spark.createDataFrame([], "name string, category string, row_id string, ingredient_number string, ingredient string, "
                              "measure string").write.parquet(f"{tmp_path}/boston_cocktails.parquet")
    joined = staging_jobs.join_recipe_lines(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    got = joined.collect()
    tasks = {r.task for r in got if r.name == "Huge"}
    assert len(got) == 60_000 and len(tasks) > 1
