"""Catalog rules as jobs: each audit returns the violations instead of rejecting
writes, and each delete returns (and stores) the tables that remain.

The rules are the ones ``jigger.schemas`` declares: required columns, primary
and unique keys, value ranges, string lengths and foreign keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jigger import schemas
from jigger.schemas import row_rules
from jigger.session import new_work_dir, save_table
from jigger.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in schemas.RULE_TABLES}


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column; one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in schemas.NOT_NULL):
        cols = [c for t, c in schemas.NOT_NULL if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols]))
        parts.append(counts.select(F.lit(table).alias("table_name"), stacked.alias("s"))
                     .select("table_name", "s.column_name", "s.nulls"))
    return _union(parts)


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in every required column, zeros included."""
    return not_null_counts(_tables(spark, tables_dir))


AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, c in schemas.NOT_NULL)


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows; keys with a NULL part never collide."""
    parts = []
    for table, cols in schemas.UNIQUE_KEYS:
        df = tables[table].select(*cols).dropna(subset=list(cols))
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "occurrences"))
    return _union(parts)


def audit_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return repeated_keys(_tables(spark, tables_dir))


AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in schemas.UNIQUE_KEYS)


def out_of_range(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose value lies outside its inclusive range; NULL passes."""
    parts = []
    for table, col, low, high in schemas.RANGES:
        c = F.col(col)
        parts.append(tables[table].filter(~c.between(low, high))
                     .select(F.lit(table).alias("table_name"), "id", F.lit(col).alias("column_name"),
                             c.cast(schemas.DECIMAL).alias("value")))
    return _union(parts)


def audit_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alcohol contents outside 0 to 100 and ratings outside 1 to 5."""
    return out_of_range(_tables(spark, tables_dir))


AUDIT_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST({c} AS DECIMAL(38,18)) AS value "
    f"FROM {t} WHERE NOT ({c} BETWEEN {lo} AND {hi})"
    for t, c, lo, hi in schemas.RANGES)


def too_long(tables: dict[str, DataFrame]) -> DataFrame:
    """Strings over their declared length, counted in code points after
    dropping trailing spaces (trailing spaces alone are no violation)."""
    parts = []
    for table, col, limit in schemas.MAX_LENGTHS:
        length = F.length(F.rtrim(F.col(col), F.lit(" ")))
        parts.append(tables[table].filter(length > limit)
                     .select(F.lit(table).alias("table_name"), "id", F.lit(col).alias("column_name"),
                             length.cast("int").alias("length"), F.lit(limit).alias("max_length")))
    return _union(parts)


def audit_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values longer than their declared limits."""
    return too_long(_tables(spark, tables_dir))


AUDIT_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length, "
    f"{n} AS max_length FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, c, n in schemas.MAX_LENGTHS)


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key, rows whose non-NULL value matches no parent id, and the
    distinct such values. Rows are counted per value before the anti-join against
    the parent ids, so a value held by a third of all rows is one row there."""
    parts = []
    for table, col, parent in schemas.FOREIGN_KEYS:
        ids = tables[parent].select(F.col("id").alias("_pid")).distinct()
        child = (tables[table].select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
                 .groupBy("_v").agg(F.count(F.lit(1)).alias("n")))
        lost = child.join(ids, child["_v"] == ids["_pid"], "left_anti")
        parts.append(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                              F.count(F.lit(1)).alias("orphan_values"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "orphan_rows", "orphan_values"))
    return _union(parts)


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows and values for all eight foreign keys, zeros included."""
    return orphans(_tables(spark, tables_dir))


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, count(DISTINCT {c}) AS orphan_values "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for t, c, p in schemas.FOREIGN_KEYS)


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rule instance (40), with its violation count, zeros included.
    All rules that look at single rows share one scan of their table."""
    tables = _tables(spark, tables_dir)
    row_parts = [
        tables[name].agg(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("table_name"),
                                            F.lit(col).alias("columns"), F.count_if(broken).alias("violations"))
                                   for rule, col, broken in rules]).alias("counts")).select(F.inline("counts"))
        for name, rules in ((name, row_rules(name)) for name in tables) if rules]
    unique_parts = []
    for table, cols in schemas.UNIQUE_KEYS:
        df = tables[table].select(*cols).dropna(subset=list(cols))
        extra = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")))
        unique_parts.append(extra.select(F.lit("unique").alias("rule"), F.lit(table).alias("table_name"),
                                         F.lit(",".join(cols)).alias("columns"), "violations"))
    fk = orphans(tables).select(F.lit("foreign_key").alias("rule"), "table_name",
                                F.col("column_name").alias("columns"), F.col("orphan_rows").alias("violations"))
    return _union(row_parts + unique_parts + [fk])


AUDIT_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS rule, '{t}' AS table_name, '{c}' AS columns, count(*) FILTER (WHERE {c} IS NULL) "
     f"AS violations FROM {t}" for t, c in schemas.NOT_NULL]
    + [f"SELECT 'unique', '{t}', '{','.join(cols)}', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM "
       f"(SELECT count(*) AS n FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
       f"GROUP BY {', '.join(cols)})" for t, cols in schemas.UNIQUE_KEYS]
    + [f"SELECT 'range', '{t}', '{c}', count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi})) FROM {t}"
       for t, c, lo, hi in schemas.RANGES]
    + [f"SELECT 'length', '{t}', '{c}', count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) FROM {t}"
       for t, c, n in schemas.MAX_LENGTHS]
    + [f"SELECT 'foreign_key', '{t}', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
       f"(SELECT id FROM {p} WHERE id IS NOT NULL)) FROM {t}" for t, c, p in schemas.FOREIGN_KEYS])


def _referenced_recipe_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([tables[t].select(F.col("cocktail_id").alias("id")).filter(F.col("id").isNotNull())
                   for t in ("ratings", "cocktail_images", "measurements")]).distinct()


def delete_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids of hand-entered recipes (NULL source) that nothing references."""
    hand = tables["cocktail"].filter(F.col("source").isNull()).select("id").distinct()
    return hand.join(_referenced_recipe_ids(tables), "id", "left_anti")


def delete_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete unreferenced hand-entered recipes together with their links; the
    remaining tables are stored under the shared folder and counted there.

    The ids to delete are written first: they are needed twice, and the join with the
    links can then split a recipe that has a huge number of them."""
    tables = _tables(spark, tables_dir)
    doomed = save_table(delete_candidates(tables), "delete")
    cocktail, links = tables["cocktail"], tables["cocktail_ingredient"]
    kept_cocktail = cocktail.join(doomed, "id", "left_anti")
    kept_links = links.join(doomed.select(F.col("id").alias("cocktail_id")), "cocktail_id", "left_anti")
    out = new_work_dir(spark, "delete")
    kept_cocktail.write.parquet(f"{out}/cocktail")
    kept_links.write.parquet(f"{out}/cocktail_ingredient")
    parts = []
    for name, before in (("cocktail", cocktail), ("cocktail_ingredient", links)):
        left = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_left"))
        total = before.agg(F.count(F.lit(1)).alias("total"))
        both = _union([left.select(F.lit(0).cast("bigint").alias("total"), "rows_left"),
                       total.select("total", F.lit(0).cast("bigint").alias("rows_left"))])
        parts.append(both.agg(F.sum("total").alias("total"), F.sum("rows_left").alias("rows_left"))
                     .select(F.lit(name).alias("table_name"),
                             (F.col("total") - F.col("rows_left")).cast("bigint").alias("rows_removed"),
                             F.col("rows_left").cast("bigint")))
    return _union(parts)


DELETE_CASCADE_SQL = """
WITH doomed AS (SELECT DISTINCT id FROM cocktail WHERE source IS NULL AND id NOT IN (
    SELECT cocktail_id FROM ratings WHERE cocktail_id IS NOT NULL UNION
    SELECT cocktail_id FROM cocktail_images WHERE cocktail_id IS NOT NULL UNION
    SELECT cocktail_id FROM measurements WHERE cocktail_id IS NOT NULL))
SELECT 'cocktail' AS table_name, count(*) FILTER (WHERE id IN (SELECT id FROM doomed)) AS rows_removed,
       count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM doomed)) AS rows_left FROM cocktail
UNION ALL
SELECT 'cocktail_ingredient', count(*) FILTER (WHERE cocktail_id IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE cocktail_id IS NULL OR cocktail_id NOT IN (SELECT id FROM doomed))
FROM cocktail_ingredient
"""


def delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate deletions (hand-entered recipes, every glass) blocked by rows that
    still reference them, with the number of referencing rows per child table."""
    tables = _tables(spark, tables_dir)
    recipes = tables["cocktail"].filter(F.col("source").isNull()).select(F.col("id").alias("parent_id")).distinct()
    parts = []
    for child in ("ratings", "cocktail_images", "measurements"):
        refs = (tables[child].select(F.col("cocktail_id").alias("parent_id")).filter(F.col("parent_id").isNotNull())
                .groupBy("parent_id").agg(F.count(F.lit(1)).alias("child_rows")))
        parts.append(recipes.join(refs, "parent_id").select(
            F.lit("cocktail").alias("parent_table"), "parent_id", F.lit(child).alias("child_table"), "child_rows"))
    glasses = tables["glass_type"].select(F.col("id").alias("parent_id")).distinct()
    refs = (tables["cocktail"].select(F.col("glass_type_id").alias("parent_id")).filter(F.col("parent_id").isNotNull())
            .groupBy("parent_id").agg(F.count(F.lit(1)).alias("child_rows")))
    parts.append(glasses.join(refs, "parent_id").select(
        F.lit("glass_type").alias("parent_table"), "parent_id", F.lit("cocktail").alias("child_table"), "child_rows"))
    return _union(parts)


DELETE_RESTRICT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'cocktail' AS parent_table, r.cocktail_id AS parent_id, '{child}' AS child_table, count(*) AS child_rows "
     f"FROM {child} r WHERE r.cocktail_id IN (SELECT id FROM cocktail WHERE source IS NULL) GROUP BY r.cocktail_id"
     for child in ("ratings", "cocktail_images", "measurements")]
    + ["SELECT 'glass_type', c.glass_type_id, 'cocktail', count(*) FROM cocktail c "
       "WHERE c.glass_type_id IN (SELECT id FROM glass_type) GROUP BY c.glass_type_id"])
