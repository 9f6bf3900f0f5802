"""Utilities for Spark session setup, checkpointing, staging and running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more stages than the default codegen cache holds, and streaming repeats them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files can be far too low, whereas AQE's runtime statistics are reliable.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Documents are expensive to parse relative to their size, so preserve parallelism in small stages.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

_RUN_FOLDER = f"run-{uuid.uuid4().hex}"
_checkpoint_setup_lock = threading.Lock()
_scoped_staging_paths: ContextVar[list[str]] = ContextVar("staged_in_scope")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. None of the settings affect results."""
    overrides = dict(conf or {})
    builder = SparkSession.builder.appName("backhaul").config(
        map=STARTUP_SETTINGS | overrides
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in overrides and not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def java_paths_to_strings(spark: SparkSession, java_paths: JavaObject) -> list[str]:
    """Convert a Java array of paths to strings in bulk, avoiding a Py4J call per element."""
    return (
        spark._jvm.scala.Predef.genericWrapArray(java_paths).mkString("\0").split("\0")
        if java_paths
        else []
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder inside the shared one that `spark.checkpoint.dir` names.

    Only a local session may leave that unset and gets a temporary folder: on a cluster, files on one
    machine's disk would be lost with that machine.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if shared_dir:
            if not (current_dir or "").startswith(
                f"{resolve_hadoop_path(spark, shared_dir)[1]}/"
            ):
                sc.setCheckpointDir(shared_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="backhaul-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's checkpoint subdirectory, which is deleted on exit."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    fs, path = resolve_hadoop_path(spark, run_dir)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint.

    The result survives executor loss and is unaffected when its source tables are overwritten.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    This is more expensive than `materialize`, but worthwhile when readers need column pruning or a realistic
    size estimate. A checkpoint inherits its plan's size estimate, which multiplies with every join.
    """
    staging_path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.mode("errorifexists").parquet(staging_path)
    _scoped_staging_paths.get([]).append(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories `stage` created in the block so they don't accumulate in a streaming job."""
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for staging_path in staging_paths:
            fs, path = resolve_hadoop_path(spark, staging_path)
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in submission order.

    All steps finish before the first exception is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
