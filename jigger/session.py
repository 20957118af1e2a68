"""Spark session defaults and the shared working folder.

Jobs that persist state (catalog versions, checkpoints, streaming progress,
trained models) write under the folder Spark names in ``spark.checkpoint.dir``,
so every executor of a cluster sees the same files and lost executors can be
replaced without losing work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "jigger",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    It is ``spark.checkpoint.dir`` when the cluster names one. A local session
    without it gets a fresh temporary folder, which is safe there because the
    driver and the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            current = tempfile.mkdtemp(prefix="jigger-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/jigger/{purpose}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.

    This cuts the lineage: a lost executor is replaced without redoing the work
    behind the table, and later joins see an input with an exchange of its own,
    which adaptive execution can split where a key is hot.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
