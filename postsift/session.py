"""Spark session defaults and the few helpers every job shares.

The jobs are plain DataFrame transformations; these helpers only decide
where intermediate tables are written, how lineage is cut and when a side
of a join is small enough to broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes; it is what turns a derived
# table into a broadcast only when its measured size is under the threshold.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Largest table that a job broadcasts, measured as JSON text.
MAX_BROADCAST_BYTES = 512 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting = Lock()


def build_session(master: str | None = None, app_name: str = "postsift",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    ``postsift.output.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  On a local master with neither set a fresh
    temporary folder is made and registered as the checkpoint folder, so a
    laptop run works; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("postsift.output.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="postsift-")
        spark.conf.set("postsift.output.dir", root)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root + "/checkpoints")
        return root
    raise RuntimeError("set spark.checkpoint.dir (or postsift.output.dir) to a shared folder")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/postsift/{name}-{uuid.uuid4().hex[:12]}"


def _without_shuffle_files(df: DataFrame) -> DataFrame:
    """``df`` again, whose shuffle files go as soon as it has been computed."""
    conf = df.sparkSession.conf
    # Spark reads the setting when a DataFrame is made.
    with _setting:
        before = conf.get(_SHUFFLE_CLEANUP, "false")
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the cluster's checkpoint folder when one is
    configured, so a lost executor does not force recomputation from the
    source; otherwise persists to memory and disk.  Nothing reads the shuffle
    files behind a checkpoint again, so a long job does not pile them up.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    if sc.getCheckpointDir() is not None:
        return _without_shuffle_files(df).checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring that it holds at most ``max_bytes``.

    Meant for tables that should be small (label dictionaries, quotas,
    vocabularies, lexicons, coefficients) and are reused by several joins:
    the table is computed once, its rows are measured as JSON text, and a
    larger table is left to the planner, which then shuffles both sides.
    """
    table = materialize(df)
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def at_once(*jobs: Callable):
    """Run independent Spark jobs side by side, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(job)) for job in jobs]]


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side.

    Each frame gets a constant key and they are equi-joined on it, so the
    plan is a hash join of one-row tables rather than a Cartesian product.
    """
    out = frames[0].withColumn("_one", F.lit(1))
    for frame in frames[1:]:
        out = out.join(frame.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when ``df`` has fewer partitions than the cluster has cores.

    A small input stored as one or two Parquet row groups is read by one or
    two tasks; row-wise text work after the scan would then leave most
    cores idle.  Large inputs already have enough splits and pass through.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
