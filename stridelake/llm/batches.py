"""Helpers for running NumPy and Arrow code on executors in size-limited batch slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.functions.quoting import column
from stridelake.llm.arrays import find_run_offsets
from stridelake.storage.files import Folder
from stridelake.storage.workspace import new_scratch_path

Columns = Sequence[pa.Array | np.ndarray]

SLICE_BYTES = 2 * 2**20

# Every row counts as at least this many bytes, which caps the number of rows in a slice.
_MIN_ROW_BYTES = 1024

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(text_col: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def passthrough_columns(keep: Iterable[str], added_cols: Iterable[str]) -> list[str]:
    """Return the names in ``keep`` that do not collide with ``added_cols``, ignoring case."""
    added_names = {name.lower() for name in added_cols}
    return [name for name in keep if name.lower() not in added_names]


def map_values(
    df: DataFrame,
    value: Column,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    keep: Iterable[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns plus the ``added_ddl`` columns that ``func`` computes from ``value``."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough = passthrough_columns(keep, added_schema.names)
    input_df = df.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(passthrough)),
        value.alias("value"),
    )
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [*batch.columns[:-1], *func(batch["value"])]

    return map_slices(input_df, "value", append_columns, schema, slice_bytes).toDF(
        *passthrough, *added_schema.names
    )


def map_slices(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`iter_slices`. It may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_slices(batches, payload_col, slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to rows grouped by a non-null numeric ``key``. Groups must be bounded in size.

    Each call receives a batch of complete groups and their offsets, which amortizes the overhead of small groups.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: (func(*args) for args in _iter_group_batches(batches, key)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that depends on this package and yields plain lists of columns."""
    _ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = (
                col if isinstance(col, pa.Array) else pa.array(col) for col in columns
            )
            yield pa.record_batch(
                [col.cast(field.type) for col, field in zip(arrays, arrow_schema)],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], payload_col: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices whose ``payload_col`` size exceeds ``slice_bytes`` by at most one row."""
    for batch in batches:
        values = batch[payload_col]
        if pa.types.is_list(values.type):
            sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
                values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        sizes = np.maximum(sizes, _MIN_ROW_BYTES)
        for start, end in pairwise(
            find_run_offsets((np.cumsum(sizes) - sizes) // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def _iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_run_offsets(batch[key].to_numpy())
        start = 0
        for end in range(1, len(bounds) - 1):
            complete_groups = batch.slice(bounds[start], bounds[end] - bounds[start])
            if complete_groups.nbytes >= SLICE_BYTES or end == len(bounds) - 2:
                yield complete_groups, bounds[start : end + 1] - bounds[start]
                start = end
        pending_group = batch.slice(bounds[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def _ship_package(spark: SparkSession) -> None:
    """Ship the library's sources to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = __package__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(files(package), package):
            archive.writestr(path, source)
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.add_file(f"{package}-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{package}-tasks.zip")
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
