"""Data lake storage: folders under one root, registered as external tables in one catalog database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.functions.quoting import identifier, sql_string_literal
from stridelake.operators.frames import create_empty_df
from stridelake.storage.files import Folder, ScratchFolder
from stridelake.storage.workspace import new_scratch_path

ALL_SUBFOLDERS = {"recursiveFileLookup": "true"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Rows per Parquet page, which sets the granularity of page skipping for filters on the sort column.
_SORTED_PAGE_ROWS = 2048

# Parquet v2 pages use delta encoding, which stores ascending timestamps compactly.
_DENSE_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

# Gzip files are not splittable, so cap the number of records per file.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "200000",
}

# Maps each partition key to the value parsed from its folder name; None represents null.
Partition = dict[str, str | None]


@dataclass(frozen=True)
class Table:
    """A table's catalog name, folder relative to the lake root, and file layout."""

    name: str
    folder: str
    format: str = "json"
    partition_keys: tuple[str, ...] = ()
    sorted_by: str | None = None

    def write_options(self, compressed: bool) -> dict[str, str]:
        if self.sorted_by:
            return {
                "parquet.page.row.count.limit": str(_SORTED_PAGE_ROWS),
                **_DENSE_PARQUET,
            }
        # Write null fields so that all-null columns are visible to readers that bypass the catalog.
        return (
            {"ignoreNullFields": "false", **(_GZIP if compressed else {})}
            if self.format == "json"
            else {}
        )


class SchemaConflict(ValueError):
    """Raised when a schema or partition layout is incompatible with an existing table."""


class Lake:
    """Reads and writes the tables of a data lake. Concurrent writes to the same table are not supported.

    If ``compressed`` is set, JSON files are written with gzip. Reads always support both compressed and
    uncompressed files, even within one table.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str, compressed: bool = False
    ):
        self.spark = spark
        self.compressed = compressed
        self.root = Folder(spark, root).qualified().rstrip("/")
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {sql_string_literal(self.path('catalog'))}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession, compressed: bool = False) -> Lake:
        """Create an empty lake in the session's scratch space."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"lake_{uuid4().hex}", compressed
        )

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def folder(self, folder: str) -> Folder:
        return Folder(self.spark, self.path(folder))

    # Catalog operations

    def full_name(self, table: Table) -> str:
        return f"{identifier(self.database)}.{identifier(table.name)}"

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def sample(self, table: Table, fraction: float) -> DataFrame:
        """Sample an unpartitioned JSON table, parsing only the sampled lines."""
        lines_df = self.spark.read.text(
            self.path(table.folder), **ALL_SUBFOLDERS
        ).sample(fraction, seed=0)
        return lines_df.select(
            F.from_json("value", self.read(table).schema).alias("row")
        ).select("row.*")

    def refresh(self, table: Table) -> None:
        """Refresh the table's cached metadata so that this session sees externally added files."""
        self.spark.catalog.refreshTable(self.full_name(table))

    def partitions(self, table: Table, **partition_values: object) -> list[Partition]:
        """List the partitions in the table's folder, optionally filtered by partition values."""
        pattern = "/".join(
            f"{key}={partition_values.get(key, '*')}" for key in table.partition_keys
        )
        return [
            _parse_partition_path(path)
            for path in self.folder(table.folder).names(pattern)
        ]

    def register(
        self,
        table: Table,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Register the table's folder as an external table if it is not already in the catalog."""
        ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({ddl}) USING {table.format}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {sql_string_literal(value)}' for key, value in options.items())})"
            )
        if table.partition_keys:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, table.partition_keys))})"
            )
        clauses.append(f"LOCATION {sql_string_literal(self.path(table.folder))}")
        clauses.append(
            f"TBLPROPERTIES ('classification' = {sql_string_literal(table.format)})"
        )
        folder = self.folder(table.folder)
        folder.create()
        self.spark.sql(" ".join(clauses))
        if table.partition_keys and folder.count("*=*"):
            self.spark.catalog.recoverPartitions(self.full_name(table))

    def declare(self, table: Table, schema: StructType | str) -> None:
        """Ensure that the table exists with the given layout and schema. ``schema`` includes the partition keys."""
        if self.folder(table.folder).count("part-*" if table.partition_keys else "*=*"):
            raise SchemaConflict(
                f"the folder of {table.name} holds a table that is partitioned differently"
            )
        if not self.has(table):
            self.register(table, schema)
            return
        expected_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        if dict(self.read(table).dtypes) != {
            field.name: field.dataType.simpleString() for field in expected_schema
        }:
            raise SchemaConflict(
                f"{table.name} exists with other columns than {expected_schema.simpleString()}"
            )

    def add_columns(self, table: Table, schema: StructType) -> None:
        """Add the columns of ``schema`` that the table is missing. They read as null in files that lack them."""
        existing_columns = {name.lower() for name in self.read(table).columns}
        if new_fields := StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
            )

    def unregister(self, table: Table) -> None:
        """Drop the table from the catalog without deleting its files."""
        if self.has(table):
            self.spark.sql(f"DROP TABLE {self.full_name(table)}")

    # Full overwrites

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Create the table, or overwrite its data and schema, and read it back."""
        self.stage(table, df)
        self.register(table, df.schema)
        return self.read(table)

    def stage(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's files and drop it from the catalog; call :meth:`register` to publish them.

        The table stays readable until the new files are complete and is unchanged if the write fails, so ``df``
        may read from the table itself. The exception is a partitioned table whose folder contains anything other
        than its partitions: that folder is cleared first.
        """
        if not table.partition_keys and self.folder(table.folder).count("[^_.]*"):
            self._overwrite_at_commit(table, df)
            self.unregister(table)
        elif self._holds_only_partitions(table):
            self._overwrite_partitions(table, df)
            self.unregister(table)
        else:
            self.unregister(table)
            self._writer(table, df, "overwrite").save(self.path(table.folder))

    def may_be_torn(self, table: Table) -> bool:
        """Return whether an interrupted :meth:`stage` may have left the table partially overwritten."""
        return self.folder("staging").count(f"{table.name}-*") > 0

    def _overwrite_at_commit(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table at job commit.

        Spark defers an overwrite until commit only for partitions, so the table's folder is temporarily
        registered as the single partition of a staging table.
        """
        folder = self.folder(table.folder)
        staging_folder = ScratchFolder(self.spark, self.path(f"staging/{table.name}"))
        staging_table = Table(
            f"staging_{staging_folder.suffix}",
            f"staging/{table.name}-{staging_folder.suffix}",
            table.format,
            ("_whole",),
        )
        observation = Observation()
        old_files = folder.names("[^_.]*")
        staging_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
            "_whole", F.lit(0)
        )
        try:
            options = {
                "partitionOverwriteMode": "dynamic",
                **table.write_options(self.compressed),
            }
            self.register(staging_table, staging_df.schema, options)
            location = sql_string_literal(self.path(table.folder))
            self.spark.sql(
                f"ALTER TABLE {self.full_name(staging_table)} ADD PARTITION (_whole = 0) LOCATION {location}"
            )
            staging_df.write.insertInto(self.full_name(staging_table), overwrite=True)
            if not observation.get["rows"]:
                self._writer(
                    table, create_empty_df(self.spark, df.schema), "overwrite"
                ).save(self.path(table.folder))
        except BaseException:
            if folder.names("[^_.]*") == old_files:
                staging_folder.remove()
            raise
        finally:
            self.unregister(staging_table)
        staging_folder.remove()

    def _holds_only_partitions(self, table: Table) -> bool:
        """Return whether the table's folder contains data partitioned by its keys and nothing else."""
        folder = self.folder(table.folder)
        partition_globs = [f"{key}=*" for key in table.partition_keys]
        if not partition_globs or not folder.count(_file_pattern(table)):
            return False
        return folder.count("[^.]*") == folder.count(partition_globs[0]) + folder.has(
            "_SUCCESS"
        )

    def _overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` at job commit, then truncate all other partitions."""
        folder = self.folder(table.folder)
        old_files = set(folder.names(_file_pattern(table)))
        self._writer(table, df, "overwrite").save(
            self.path(table.folder), partitionOverwriteMode="dynamic"
        )
        stale_files = old_files.intersection(folder.names(_file_pattern(table)))
        empty_df = create_empty_df(self.spark, df.drop(*table.partition_keys).schema)
        for partition in {name.rpartition("/")[0] for name in stale_files}:
            empty_df.write.save(
                self.path(f"{table.folder}/{partition}"), table.format, "overwrite"
            )

    def replace_parts(
        self,
        folder: str,
        df: DataFrame,
        parts: Mapping[str, tuple[str, StructType | str]],
    ) -> list[Table]:
        """Write several Parquet tables in one pass over ``df`` and return them.

        The ``part`` column routes each row to a table; ``parts`` maps its values to table names and schemas.
        If the write fails, the tables are unchanged.
        """
        tables = [
            Table(name, f"{folder}/part={part}", "parquet")
            for part, (name, _) in parts.items()
        ]
        parent_table = Table(folder, folder, "parquet", ("part",))
        if self._holds_only_partitions(parent_table):
            self._overwrite_partitions(parent_table, df)
        else:
            self._writer(parent_table, df, "overwrite").save(self.path(folder))
        for table, (_, schema) in zip(tables, parts.values(), strict=True):
            self.unregister(table)
            self.register(table, schema)
        return tables

    # Incremental writes

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Existing files are never rewritten.

        Columns are matched by name. New columns are added to the catalog and read as null in older rows,
        missing columns are written as null, and a type mismatch raises :class:`SchemaConflict`.
        """
        if not self.has(table):
            self._writer(table, df, "append").save(self.path(table.folder))
            self.register(table, df.schema)
            return
        existing_types = {
            name.lower(): sql_type for name, sql_type in self.read(table).dtypes
        }
        mismatched_columns = [
            name.lower()
            for name, sql_type in df.dtypes
            if existing_types.get(name.lower(), sql_type) != sql_type
        ]
        if mismatched_columns:
            raise SchemaConflict(
                f"{table.name} holds other types in {', '.join(mismatched_columns)}"
            )
        self.add_columns(table, df.schema)
        df.to(self.read(table).schema).write.insertInto(self.full_name(table))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not table.partition_keys:
            raise ValueError(f"{table.name} has no partition keys")
        self.declare(table, df.schema)
        self._writer(table, df, "overwrite").save(
            self.path(table.folder), partitionOverwriteMode="dynamic"
        )
        self.spark.catalog.recoverPartitions(self.full_name(table))

    def put_partition(
        self, table: Table, df: DataFrame, **partition_values: object
    ) -> None:
        """Write the part of a declared table that has the given values in its leading partition keys.

        Whatever that part held is replaced, so a repeated call doubles nothing. ``rows`` hold the
        remaining keys. The catalog learns of a new partition only when all its files are written.
        """
        static_keys = table.partition_keys[: len(partition_values)]
        dynamic_keys = table.partition_keys[len(partition_values) :]
        if not partition_values or set(static_keys) != set(partition_values):
            raise ValueError(
                f"give values for the leading partition keys of {table.name}"
            )
        folder = "/".join(
            [table.folder, *(f"{key}={partition_values[key]}" for key in static_keys)]
        )
        self._writer(
            Table(table.name, folder, table.format, dynamic_keys), df, "overwrite"
        ).save(self.path(folder))
        clauses = " ".join(
            map(_partition_clause, self.partitions(table, **partition_values))
        )
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {clauses}"
            )
        self.refresh(table)

    def _writer(self, table: Table, df: DataFrame, mode: str) -> DataFrameWriter:
        options = {
            "partitionOverwriteMode": "static",
            **table.write_options(self.compressed),
        }
        writer = df.write.format(table.format).mode(mode).options(**options)
        return (
            writer.partitionBy(*table.partition_keys)
            if table.partition_keys
            else writer
        )


def _file_pattern(table: Table) -> str:
    return "/".join([*(f"{key}=*" for key in table.partition_keys), "part-*"])


def _parse_partition_path(path: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        key: None if value == _NULL_PARTITION else unquote(value)
        for key, value in pairs
    }


def _partition_clause(partition: Partition) -> str:
    pairs = (
        f"{identifier(key)} = {'NULL' if value is None else sql_string_literal(value)}"
        for key, value in partition.items()
    )
    return f"PARTITION ({', '.join(pairs)})"
