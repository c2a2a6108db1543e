"""SparkSession builders for the CLI and tests, and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; the library works with any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Apply skew join optimization even if it adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use concurrent file writers for partitioned writes instead of sorting the input first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Every micro-batch runs the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Local files are cheap to open, so split even small inputs across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Without Hadoop's native library, every checksum file and rename on a local disk forks a process.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_job_session(
    job_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session whose master and resources are configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(job_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_job_session(
        "stridelake", {**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently in the caller's job group."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
