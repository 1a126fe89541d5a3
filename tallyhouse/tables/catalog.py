"""Create and open catalog tables."""

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import epoch_hour_to_timestamp
from tallyhouse.schemas import as_struct, get_column_types
from tallyhouse.sources.filesystem import Folder
from tallyhouse.tables.errors import SchemaMismatchError, TableNotFoundError
from tallyhouse.tables.layout import DEFAULT_LAYOUT, Layout

LAYOUT_PROPERTY = "tallyhouse.layout"
# Subdirectory of the table root where new versions are written before they are published.
VERSIONS_FOLDER = "_versions"
# Spark's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition spec: maps each partition column to its value as a string.
Partition = Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A catalog table with its declared schema and stored layout."""

    spark: SparkSession
    name: str
    schema: StructType
    layout: Layout

    @property
    def stored_columns(self) -> list[str]:
        """The declared column names, followed by those added by the layout."""
        return [field.name for field in (*self.schema, *self.layout.added_fields)]

    @cached_property
    def partition_columns(self) -> list[str]:
        """The partition columns from the catalog. Also works for tables created by other tools."""
        return _describe(self.spark, self.name).get("partition_columns", [])

    def scan(self) -> DataFrame:
        """Return all rows, including the columns added by the layout.

        Use this for an intentional full scan of a table that requires a partition filter.
        """
        stored_df = self.spark.table(self.name)
        if not self.layout.stamps_ingestion_time:
            return stored_df
        partitioning = self.layout.partitioning
        return stored_df.withColumn(
            partitioning.column,
            epoch_hour_to_timestamp(F.col(partitioning.partition_field.name)),
        )

    def rows(self) -> DataFrame:
        """Return all rows with only the declared columns."""
        return self.scan().select(*self.schema.names)

    def files(self) -> list[str]:
        """List the URIs of the table's current data files without reading them."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).inputFiles()

    def location(self, partition: Partition | None = None) -> str:
        """Return the current storage location of the table or one of its partitions."""
        return _describe(self.spark, self.name, partition)["location"]

    def home(self) -> str:
        """Return the table's original root directory, which contains its versions."""
        return re.sub(rf"/{VERSIONS_FOLDER}/\w+$", "", self.location())

    def properties(self) -> dict[str, str]:
        """Fetch the current table properties from the catalog."""
        return _describe(self.spark, self.name).get("table_properties", {})

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set table properties in one atomic catalog update."""
        self._alter(f"SET TBLPROPERTIES ({_format_assignments(properties)})")

    def partitions(self, partial_spec: Partition | None = None) -> list[Partition]:
        """List the partitions registered in the catalog, optionally filtered by a partial spec."""
        partition_clause = (
            f"PARTITION ({_format_assignments(partial_spec)})" if partial_spec else ""
        )
        rows = self.spark.sql(
            f"SHOW PARTITIONS {quoted(self.name)} {partition_clause}"
        ).collect()
        return [parse_partition(path) for (path,) in rows]

    def point_at(self, location: str) -> None:
        """Atomically set the location of an unpartitioned table."""
        self._alter(f"SET LOCATION {_quote_literal(location)}")

    def point_partitions(
        self, partition_locations: Iterable[tuple[Partition, str]]
    ) -> None:
        """Set each partition's location, adding missing partitions. Atomic per partition."""
        existing_specs = {
            frozenset(partition.items()) for partition in self.partitions()
        }
        add_clauses = []
        for partition, location in partition_locations:
            partition_clause = f"PARTITION ({_format_assignments(partition)})"
            if frozenset(partition.items()) in existing_specs:
                self._alter(
                    f"{partition_clause} SET LOCATION {_quote_literal(location)}"
                )
            else:
                add_clauses.append(
                    f"{partition_clause} LOCATION {_quote_literal(location)}"
                )
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions and their rows from the table.

        If a partition's default directory would survive the drop, the partition is pointed at an
        empty location instead. Otherwise Spark would write the next insert to that directory, and
        the stale rows in it would reappear.
        """
        if not partitions:
            return
        retained_paths = self._lasting_folders()
        empty_dir = f"{self.home()}/{VERSIONS_FOLDER}/{uuid.uuid4().hex}"
        paths = [
            (partition, retained_paths.get(frozenset(partition.items())))
            for partition in partitions
        ]
        if to_empty := [
            (partition, f"{empty_dir}/{path}") for partition, path in paths if path
        ]:
            self.point_partitions(to_empty)
        if to_drop := [partition for partition, path in paths if not path]:
            self._alter(
                "DROP "
                + ", ".join(f"PARTITION ({_format_assignments(p)})" for p in to_drop)
            )

    def partition_folders(self, base_dir: str) -> list[str]:
        """List the partition directories under ``base_dir`` as relative paths."""
        pattern = "/".join(f"{column}=*" for column in self.partition_columns)
        return Folder(self.spark, base_dir).find(pattern)

    def drop(self) -> None:
        """Drop the table from the catalog, along with its data and previous versions."""
        if self.spark.catalog.tableExists(self.name) and self.location() != self.home():
            self.point_at(self.home())
        self.spark.sql(f"DROP TABLE IF EXISTS {quoted(self.name)}")

    def _lasting_folders(self) -> dict[frozenset, str]:
        """Return the default directories that DROP PARTITION would leave behind, keyed by spec."""
        paths = set(self.partition_folders(self.home()))
        if paths and _describe(self.spark, self.name)["type"] == "MANAGED":
            depth = len(self.partition_columns)
            unversioned_files = (
                unquote(file)
                for file in self.files()
                if f"/{VERSIONS_FOLDER}/" not in file
            )
            paths -= {
                "/".join(file.split("/")[-depth - 1 : -1]) for file in unversioned_files
            }
        return {frozenset(parse_partition(path).items()): path for path in paths}

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {quoted(self.name)} {clause}")


def quoted(name: str) -> str:
    """Validate and backtick-quote an identifier such as ``database.table`` for use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(
            f"{name!r} is not a name of letters, digits, underscores and dots"
        )
    return ".".join(f"`{part}`" for part in name.split("."))


def parse_partition(path: str) -> Partition:
    """Parse a relative path such as ``day=3/load_id=monday`` into a partition spec."""
    return dict(map(unquote, part.split("=")) for part in path.split("/"))


def create_database(
    spark: SparkSession, name: str, *, location: str | None = None, comment: str = ""
) -> None:
    """Create a database if it does not exist, by default in the Spark warehouse directory."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} COMMENT {_quote_literal(comment)} {location_clause}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    layout: Layout = DEFAULT_LAYOUT,
) -> Table:
    """Create a table if it does not exist.

    An existing table keeps its data, but must have the same schema and layout.
    """
    schema = as_struct(schema).toNullable()
    layout.check(schema)
    if existing := find_table(spark, name):
        if (
            get_column_types(existing.schema) != get_column_types(schema)
            or existing.layout != layout
        ):
            raise SchemaMismatchError(
                f"{name} exists as {existing.schema.simpleString()} with {existing.layout}"
            )
        return existing
    columns_ddl = StructType([*schema, *layout.added_fields]).toDDL()
    partition_columns = ", ".join(
        f"`{field.name}`" for field in layout.partition_fields
    )
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns_ddl}) USING parquet {partition_clause}
            TBLPROPERTIES ({_format_assignments({LAYOUT_PROPERTY: layout.to_json()})})"""
    )
    return Table(spark, name, schema, layout)


def create_table_like(source: Table, name: str) -> Table:
    """Create a table with the schema, partitioning and layout of ``source``, unless it exists."""
    # CREATE TABLE LIKE only supports the session catalog and rejects catalog-qualified names.
    target_name, source_name = (
        quoted(n.removeprefix("spark_catalog.")) for n in (name, source.name)
    )
    properties_sql = _format_assignments({LAYOUT_PROPERTY: source.layout.to_json()})
    source.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target_name} LIKE {source_name} TBLPROPERTIES ({properties_sql})"
    )
    return open_table(source.spark, name)


def find_table(spark: SparkSession, name: str) -> Table | None:
    """Return the named table, or None. Tables created by other tools get the default layout."""
    if not spark.catalog.tableExists(name):
        return None
    properties = _describe(spark, name).get("table_properties", {})
    layout = Layout.from_json(properties.get(LAYOUT_PROPERTY, "{}"))
    layout_columns = {field.name for field in layout.added_fields}
    declared_fields = [
        field for field in spark.table(name).schema if field.name not in layout_columns
    ]
    return Table(spark, name, StructType(declared_fields), layout)


def open_table(spark: SparkSession, name: str) -> Table:
    """Return the named table, or raise ``TableNotFoundError`` if it does not exist."""
    if table := find_table(spark, name):
        return table
    raise TableNotFoundError(f"There is no table {name}")


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} = {_quote_literal(value)}" for name, value in values.items()
    )


def _quote_literal(text: str) -> str:
    """Quote a SQL string literal, escaping ``{`` to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def _describe(
    spark: SparkSession, name: str, partition: Partition | None = None
) -> dict:
    partition_clause = (
        f"PARTITION ({_format_assignments(partition)})" if partition else ""
    )
    description_df = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quoted(name)} {partition_clause} AS JSON"
    )
    return json.loads(description_df.collect()[0][0])
