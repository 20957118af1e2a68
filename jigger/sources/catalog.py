"""The catalog: named DataFrames, and a versioned Parquet store for them.

A store is a folder. Each write puts every table under a new version folder and
only then appends one record to the store's publish log. Readers take the newest
published version, so a failed or stopped write never becomes visible and the
previous version stays readable. The log is itself a Parquet dataset written by
Spark, so this works on any file system Spark can write to.

A store keeps its name: an import reads the newest version, and publishes its
result only if no other version has appeared meanwhile. Two writers that reach
that last check in the same moment can still pass each other, so run one import
into a store at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jigger import schemas
from jigger.sources.tables import read_table

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("violations", T.ArrayType(T.StructType([
        T.StructField("rule", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("violations", T.LongType()),
    ]))),
])


class StaleCatalog(RuntimeError):
    """Raised when a store has moved on since the version that a write started from."""


@dataclass(frozen=True)
class Catalog:
    """The catalog tables an import reads and writes."""

    glass_type: DataFrame
    ingredient: DataFrame
    cocktail: DataFrame
    cocktail_ingredient: DataFrame
    extra: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in schemas.IMPORT_TABLES:
            return getattr(self, name)
        return self.extra[name]

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return replace(self, **tables)

    def import_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.IMPORT_TABLES}


def read_catalog(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> Catalog:
    """Read the catalog tables stored as ``<tables_dir>/<table>.parquet``."""
    return Catalog(
        glass_type=read_table(spark, tables_dir, "glass_type"),
        ingredient=read_table(spark, tables_dir, "ingredient"),
        cocktail=read_table(spark, tables_dir, "cocktail"),
        cocktail_ingredient=read_table(spark, tables_dir, "cocktail_ingredient"),
        extra={name: read_table(spark, tables_dir, name) for name in extra},
    )


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class CatalogStore:
    """A folder of published catalog versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_published"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # the log does not exist before the first publish
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest_version(self, label: str | None = None) -> str | None:
        log = self._log()
        if log is None:
            return None
        if label is not None:
            log = log.filter(F.col("label") == label)
        row = log.agg(F.max_by("version", "published_at").alias("v")).head(1)
        return row[0]["v"] if row else None

    def published_labels(self) -> DataFrame | None:
        """Distinct labels of published versions (used to resume multi-step loads)."""
        log = self._log()
        return None if log is None else log.select("label").distinct()

    def version_path(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    def read(self, version: str | None = None) -> Catalog:
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no published catalog under {self.root}")
        tables = {name: self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(self.version_path(version, name))
                  for name in schemas.IMPORT_TABLES}
        return Catalog(**tables)

    def open(self, given: Catalog) -> str:
        """The newest version, which is first made of the ``given`` tables if the store is new."""
        return self.latest_version() or self.publish(given.import_tables(), label="given", check_counts=False)[0]

    def publish(self, tables: dict[str, DataFrame], label: str = "", check_counts: bool = True,
                base: str | None = None) -> tuple[str, dict[str, int]]:
        """Write every table under a new version, then publish it.

        With ``base``, the version that the tables were made from, nothing is
        published unless that is still the newest one.

        Rows, and violations of the rules that a single row can break, are counted
        while the tables are written and recorded with the version.

        Returns the version and the row count of each stored table. With
        ``check_counts`` the count read back from storage must equal the count
        of rows handed to the writers, else nothing is published.
        """
        version = f"v{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"

        def write(name: str, df: DataFrame) -> tuple[int, list[tuple[str, str, int]]]:
            rules, seen = schemas.row_rules(name), Observation()
            counted = [F.count_if(broken).alias(f"rule_{i}") for i, (_, _, broken) in enumerate(rules)]
            (_conform(df, name).observe(seen, F.count(F.lit(1)).alias("rows"), *counted)
             .write.mode("errorifexists").parquet(self.version_path(version, name)))
            return seen.get["rows"], [(rule, col, seen.get[f"rule_{i}"]) for i, (rule, col, _) in enumerate(rules)]

        # The tables are independent jobs: submitted together, a small table's
        # tasks fill executors a large table leaves idle. Nothing is published
        # unless every write succeeds.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(write, name, df) for name, df in tables.items()}
            results = {name: f.result() for name, f in futures.items()}
        counts = {name: n for name, (n, _) in results.items()}
        if check_counts:
            for name, n in self._stored_counts(version, list(tables)).items():
                if counts[name] != n:
                    raise RuntimeError(f"{name}: stored {n} rows, expected {counts[name]}")
        if base is not None and self.latest_version() != base:
            raise StaleCatalog(f"{self.root} was changed since version {base}")
        now = dt.datetime.now(dt.timezone.utc)
        record = self.spark.createDataFrame(
            [(version, now, label, name, *results[name]) for name in tables], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.log_path)
        return version, counts

    def _stored_counts(self, version: str, names: list[str]) -> dict[str, int]:
        """Row counts of stored tables, read back in one job."""
        parts = [self.spark.read.parquet(self.version_path(version, n)).select(F.lit(n).alias("t")) for n in names]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        found = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {n: int(found.get(n, 0)) for n in names}

    def counts(self, version: str) -> DataFrame:
        """Row counts recorded when the version was published."""
        log = self._log()
        return log.filter(F.col("version") == version).select("table_name", "rows")

    def violations(self, version: str) -> DataFrame:
        """(rule, table_name, columns, violations) as counted when the version was written."""
        recorded = self._log().filter(F.col("version") == version).select("table_name", F.inline("violations"))
        return recorded.select("rule", "table_name", "columns", "violations")

    def row_counts(self, version: str) -> dict[str, int]:
        """Row count of each table of a version, as recorded."""
        return {r["table_name"]: r["rows"] for r in self.counts(version).collect()}
