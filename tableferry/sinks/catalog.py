"""Access to a catalog table's definition and partition metadata."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, split, substring_index, url_decode, when
from pyspark.sql.types import StructField, StructType

from tableferry.errors import TargetExists
from tableferry.functions.names import quote, text_literal
from tableferry.session import session_with
from tableferry.sinks.formats import table_options
from tableferry.storage import StoragePath

# The placeholder Spark and Hive use in directory names for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition spec, mapping partition column names to string values.
Partition = Mapping[str, str | None]


@dataclass(frozen=True)
class StorageLayout:
    """How and where a table is stored."""

    file_format: str
    partition_by: tuple[str, ...]
    location: str
    options: Mapping[str, str]
    external: bool
    bucketed: bool


@dataclass(frozen=True)
class Table:
    """A reference to a table in the session catalog. The table may not exist yet."""

    spark: SparkSession = field(repr=False, compare=False)
    database: str
    name: str

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, database: str | None = None
    ) -> Table:
        """Resolve ``database.table``, or an unqualified name in the given or current database."""
        qualifier, _, name = name.rpartition(".")
        return cls(
            spark, qualifier or database or spark.catalog.currentDatabase(), name
        )

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def identifier(self) -> str:
        return f"{quote(self.database)}.{quote(self.name)}"

    def sibling(self, name: str) -> Table:
        """Return a reference to another table in the same database."""
        return Table(self.spark, self.database, name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def refresh(self) -> None:
        """Invalidate cached file listings to pick up files added manually or by another session."""
        self.spark.catalog.refreshTable(self.identifier)

    def layout(self) -> StorageLayout:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        return StorageLayout(
            file_format=_file_format(metadata),
            partition_by=tuple(metadata.get("partition_columns", ())),
            location=metadata["location"],
            options=metadata.get("storage_properties", {}),
            external=metadata["type"] == "EXTERNAL",
            bucketed="num_buckets" in metadata,
        )

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties_sql := _format_properties(properties):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET TBLPROPERTIES ({properties_sql})"
            )

    def unset_property(self, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier} UNSET TBLPROPERTIES ({text_literal(name)})"
        )

    def create_database(self) -> None:
        """Create this table's database if it doesn't exist."""
        if not self.spark.catalog.databaseExists(quote(self.database)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.database)}")

    def database_folder(self) -> StoragePath:
        """Return the database's directory for managed tables. The database must exist."""
        location = self.spark.catalog.getDatabase(quote(self.database)).locationUri
        return StoragePath.at(self.spark, unquote(location))

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table and its database if they don't exist. Partition columns go last.

        ``options`` defaults to those the file format needs for a lossless round trip.
        """
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toNullable().toDDL()}) "
            f"USING {quote(file_format)}"
        )
        if options_sql := _format_properties(
            table_options(file_format) if options is None else options
        ):
            statement += f" OPTIONS ({options_sql})"
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(quote, partition_by))})"
        self.create_database()
        self.spark.sql(statement)

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting any files. The new columns are null for existing rows."""
        columns_ddl = StructType(list(fields)).toNullable().toDDL()
        self.spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({columns_ddl})")

    def rename_to(self, target: Table) -> None:
        """Rename the table. For a managed table, this also moves its directory.

        Unlike a Hive metastore, Spark's in-memory catalog leaves partition locations pointing at
        the old directory. They would read as empty, and dropping them would delete data of the next
        table to use that path. It also doesn't detect an existing destination directory, whose
        files would then be read as table data.
        """
        in_memory = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if (
            in_memory
            and (target_dir := target.database_folder() / target.name.lower()).names()
        ):
            raise TargetExists(
                f"{target} can't be placed in {target_dir}, which holds other files"
            )
        self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {target.identifier}")
        if in_memory and target.layout().partition_by:
            no_stats_session = session_with(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            )
            no_stats_session.sql(f"REPAIR TABLE {target.identifier} SYNC PARTITIONS")

    def partitions(self) -> DataFrame:
        """Return the registered partitions as typed partition columns, without reading files."""
        schema = self.read().schema
        segments = split("partition", "/")
        return self.spark.sql(f"SHOW PARTITIONS {self.identifier}").select(
            *(
                _decode_partition_value(segments[depth])
                .cast(schema[name].dataType)
                .alias(name)
                for depth, name in enumerate(self.layout().partition_by)
            )
        )

    def partition_count(self) -> int:
        """Return the number of registered partitions, or 0 for an unpartitioned table."""
        if not self.layout().partition_by:
            return 0
        return self.spark.sql(f"SHOW PARTITIONS {self.identifier}").count()

    def register_partitions(self) -> None:
        """Discover and register all partition directories under the table's location."""
        self.spark.catalog.recoverPartitions(self.identifier)

    def add_partition_folders(self, paths: Iterable[str]) -> None:
        """Register partitions by path, e.g. ``year=2024/month=3``, without scanning for others."""
        if partitions_sql := " ".join(
            _partition_clause(_parse_partition_path(path)) for path in paths
        ):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partitions_sql}"
            )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the catalog. For a managed table, this also deletes their files."""
        if partitions_sql := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {partitions_sql}"
            )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(" = ".join(map(text_literal, pair)) for pair in properties.items())


def _file_format(metadata: Mapping) -> str:
    """Return a table's file format. Hive tables expose it only through their SerDe."""
    provider = metadata.get("provider", "hive").lower()
    serde = metadata.get("serde_library", "").lower() if provider == "hive" else ""
    return next((name for name in ("parquet", "orc") if name in serde), provider)


def _partition_clause(partition: Partition) -> str:
    assignments = (
        f"{quote(name)} = {text_literal(value)}" for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def _parse_partition_path(path: str) -> Partition:
    pairs = (map(unquote, segment.split("=")) for segment in path.split("/"))
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}


def _decode_partition_value(segment: Column) -> Column:
    """Decode the value of a ``column=value`` path segment, percent-encoded except for ``+``."""
    encoded = substring_index(segment, "=", -1)
    return when(
        encoded != NULL_PARTITION, url_decode(replace(encoded, lit("+"), lit("%2B")))
    )
