"""Session construction and lineage helpers shared by every job."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many keys fit into every task's memory with ease.
FEW_KEYS = 1 << 19

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Raw records may repeat object keys; the catalog accepts them as JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "vercat",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the catalog jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on.

    Timestamps are rendered in UTC and JSON validation accepts repeated object
    keys. Called by every job entry point; cheap and idempotent.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local run (or a test) gets a fresh local
    folder so lineage can still be cut; on a cluster that is an error, since
    executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vercat-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark).rstrip("/")
    token = spark.sparkContext._jvm.java.util.UUID.randomUUID().toString()
    return f"{base}/{name}-{token}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage so that later stages see one fixed copy of ``df``.

    Uses a reliable checkpoint in the shared checkpoint folder.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own in the checkpoint folder and read back, for steps of a loop.

    A checkpoint hands on the estimated size of its plan, and every join multiplies
    the sizes of its sides: after some rounds of a loop the estimate alone, a whole number of
    millions of digits, fills the driver. Files have a size of their own.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(df: DataFrame) -> DataFrame:
    """``df``, a fixed table of keys, sent to every task if its rows are few, so that large tables need not be shuffled to meet it."""
    return F.broadcast(df) if df.count() <= FEW_KEYS else df


def persist(df: DataFrame) -> DataFrame:
    """Keep a deterministic intermediate result for reuse by several branches."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
