"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job here benefits from. Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page parsing receives whole HTML bodies in Arrow batches; bounding rows
    # and bytes keeps one batch of large pages within a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "dirforge") -> SparkSession:
    """Build (or reuse) a local session sized for ``cores`` threads."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder,
    since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="dirforge-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the scratch folder."""
    base = scratch_dir(spark)
    return os.path.join(base, "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` computed once, written as a Parquet table to the shared scratch
    folder and read back.

    Meant for wide results that later steps read a few columns of, such as
    parsed pages: reads of the table prune columns and push filters down,
    which a checkpoint cannot. A lost executor re-reads the written files
    instead of replaying the plan. The shuffle files behind the table are of no
    more use and go at once, so a job of many stages needs the disk of one.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` checkpointed to the shared scratch folder, with its row count.

    For small tables of an iteration that are read whole: the rows are
    counted while the checkpoint is written, so the count costs no extra job,
    and the lineage of each round stays one step long.
    """
    scratch_dir(df.sparkSession)
    seen = Observation()
    out = df.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return out, int(seen.get["rows"])
