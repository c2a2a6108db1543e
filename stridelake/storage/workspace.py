"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stridelake.storage.files import ScratchFolder

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path of its own below ``spark.checkpoint.dir``.

    Where that is unset, a local session uses a temporary folder that goes with the process.
    """
    return f"{_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from shared storage.

    This truncates its lineage and gives downstream joins accurate size statistics.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete any intermediate results that it materialized."""
    folder = ScratchFolder(spark, f"{_shared_folder(spark)}/table")
    _scoped_scratch_folders.get([]).append(folder)
    with scratch():
        result_df = compute()
        result_df.write.parquet(folder.qualified())
    return spark.read.schema(result_df.schema).parquet(folder.qualified())


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete everything materialized within the block, as it may contain personal data."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_local_workspace().name).as_uri()


@cache
def _local_workspace() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stridelake-", ignore_cleanup_errors=True)
