"""Session settings the library relies on, and where it may write scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators are planned for.

    Adaptive execution picks broadcast or sort-merge joins from measured sizes and
    splits skewed partitions; dynamic partition overwrite lets keyed writes replace
    only the partitions they touch.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list a table with a folder for each day in a few tasks, not in one task a folder."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


def local_session(app: str = "tapeworks", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). On a
    cluster one must be configured, since a machine-local folder does not survive the
    loss of an executor; a local session without one gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if root:
            context.setCheckpointDir(root)
        elif context.master.split("[")[0] == "local":
            context.setCheckpointDir(tempfile.mkdtemp(prefix="tapeworks-"))
    if not root:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/tapeworks-{purpose}-{uuid.uuid4().hex}"


def computed_once(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a scratch table: later steps don't compute them again, and know their size."""
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
