"""Manage Parquet tables and views in the session catalog.

Replacement data is written to a new directory under the namespace before the table is pointed at
it. As a result, a failed load leaves the old data readable, a query can read the table it replaces,
and no files are deleted. `list_unreferenced_folders` lists the directories a retention job may expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripmill.filesystem import escape_glob, glob, qualify_path
from tripmill.functions.names import quoted, sql_text
from tripmill.operators.columns import conform_to_schema

LOAD_PREFIX = "load-"


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create `namespace` if it does not exist, at `location` or by default in the session's warehouse directory."""
    if not spark.catalog.databaseExists(namespace):
        location_clause = f" LOCATION {sql_text(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{location_clause}")


def get_namespace_location(spark: SparkSession, namespace: str) -> str:
    """Return the location URI of an existing namespace."""
    return spark.catalog.getDatabase(namespace).locationUri


def ensure_table_location(spark: SparkSession, name: str) -> str:
    """Return the root directory for all loads of table `name`, creating its namespace if needed."""
    namespace = _get_namespace(spark, name)
    table = name.rpartition(".")[2]
    ensure_namespace(spark, namespace)
    return f"{get_namespace_location(spark, namespace)}/{table.lower()}"


def new_load_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for the next load of table `name`, containing the load's UTC start time."""
    started_at = datetime.now(timezone.utc)
    return f"{ensure_table_location(spark, name)}/{LOAD_PREFIX}{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    cluster_by: Sequence[str] = (),
    regroup: bool = True,
) -> None:
    """Append Parquet files to `path`, partitioned by `partition_by` and sorted within each file by `cluster_by`.

    `regroup` rebalances the rows first, which compacts small partitions into one file and splits large
    ones across tasks. Disable it to skip the shuffle if the input is already clustered.
    """
    sort_columns = [partition_by, *cluster_by]
    sorted_df = (
        rows.hint("rebalance", *sort_columns) if regroup else rows
    ).sortWithinPartitions(*sort_columns)
    sorted_df.write.mode("append").partitionBy(partition_by).parquet(path)


def define_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
    nested: bool = False,
) -> None:
    """Create or replace external table `name` over the Parquet files at `location`, recursively if `nested`.

    Raises `ValueError` if `name` is a managed table, because dropping it would delete files from other writers.
    """
    _raise_if_managed(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    options_clause = "OPTIONS (recursiveFileLookup 'true')" if nested else ""
    table_ddl = f"({_columns_ddl(schema)}) USING parquet {options_clause} {partition_clause} LOCATION {sql_text(location)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {table_ddl}")


def matches_table_definition(
    spark: SparkSession, name: str, schema: StructType, partition_by: str | None = None
) -> bool:
    """Return True if `name` is a Parquet table with exactly this schema and partitioning."""
    if not spark.catalog.tableExists(name) or _columns_ddl(
        spark.table(name).schema
    ) != _columns_ddl(schema):
        return False
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    partition_columns = [partition_by] if partition_by else []
    return (
        metadata.get("Provider") == "parquet"
        and get_partition_columns(spark, name) == partition_columns
    )


def register_files(spark: SparkSession, name: str, pattern: str) -> DataFrame:
    """Create or replace an external table over the Parquet files matching a glob pattern, without copying them."""
    ensure_namespace(spark, _get_namespace(spark, name))
    define_external_table(
        spark, name, spark.read.parquet(pattern).schema, qualify_path(spark, pattern)
    )
    return spark.table(name)


def replace_table(
    rows: DataFrame,
    name: str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Create or fully replace table `name`, including its schema, and return the resulting table.

    An unpartitioned table with an unchanged schema is swapped in a single catalog operation and keeps
    its comments and properties. Any other table is dropped and recreated, so it is briefly unavailable.
    """
    spark = rows.sparkSession
    load_path = new_load_path(spark, name)
    if partition_by:
        write_partitions(rows, load_path, partition_by, cluster_by)
        define_external_table(spark, name, rows.schema, load_path, partition_by)
        spark.catalog.recoverPartitions(name)
        return spark.table(name)
    (rows.sortWithinPartitions(*cluster_by) if cluster_by else rows).write.parquet(
        load_path
    )
    if matches_table_definition(spark, name, rows.schema):
        _set_table_location(spark, name, load_path)
    else:
        define_external_table(spark, name, rows.schema, load_path)
    return spark.table(name)


def create_empty_like(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace `name` as an empty table with the schema of `rows`."""
    return replace_table(rows.limit(0), name)


def append_table(rows: DataFrame, name: str) -> DataFrame:
    """Append to table `name`, creating it if needed. Not idempotent: a rerun inserts duplicates."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        return replace_table(rows, name)
    conform_to_schema(rows, add_new_columns(spark, name, rows.schema)).write.insertInto(
        name
    )
    return spark.table(name)


def add_new_columns(
    spark: SparkSession, name: str, incoming_schema: StructType
) -> StructType:
    """Add any columns of `incoming_schema` missing from table `name`, and return the table's schema.

    Existing rows are not rewritten and read as null in new columns. Columns are never dropped or retyped.
    """
    table_schema = spark.table(name).schema
    existing_columns = {column.lower() for column in table_schema.names}
    new_fields = [
        field for field in incoming_schema if field.name.lower() not in existing_columns
    ]
    if not new_fields:
        return table_schema
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})")
    return spark.table(name).schema


def truncate_and_insert(rows: DataFrame, name: str) -> DataFrame:
    """Replace all rows of a table while keeping its definition. Partitions are swapped one at a time.

    Columns are matched by name and cast to the table's types; a value that cannot be cast fails the load.
    """
    spark = rows.sparkSession
    load_path = new_load_path(spark, name)
    partition_columns = get_partition_columns(spark, name)
    conformed_df = conform_to_schema(rows, spark.table(name).schema)
    if partition_columns:
        conformed_df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(load_path)
        set_partition_locations(spark, name, load_path, drop_others=True)
    else:
        conformed_df.write.parquet(load_path)
    _set_table_location(spark, name, load_path)
    return spark.table(name)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a permanent view, visible to all users of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def list_unreferenced_folders(spark: SparkSession, name: str) -> list[str]:
    """List the directories from previous or incomplete loads that table `name` does not reference.

    This includes loads still in progress, so expire by age, using the UTC start time in each path.
    """

    def to_relative_path(path: str) -> str:
        return unquote(path.rpartition(f"/{LOAD_PREFIX}")[2])

    def get_location(spec: str) -> str:
        metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {name} {spec}").collect()
        return next(
            row.data_type
            for row in metadata
            if row.col_name == "Location" and "/" in row.data_type
        )

    partition_specs = (
        map(_partition_spec, _list_partitions(spark, name))
        if get_partition_columns(spark, name)
        else [""]
    )
    referenced_paths = {
        to_relative_path(get_location(spec)) for spec in partition_specs
    }
    referenced_loads = {path.partition("/")[0] for path in referenced_paths}
    unreferenced_paths = []
    for load_path in glob(
        spark, f"{escape_glob(ensure_table_location(spark, name))}/{LOAD_PREFIX}*"
    ):
        candidate_paths = (
            glob(spark, f"{escape_glob(load_path)}/*=*")
            if to_relative_path(load_path) in referenced_loads
            else [load_path]
        )
        unreferenced_paths += [
            path
            for path in candidate_paths
            if to_relative_path(path) not in referenced_paths
        ]
    return unreferenced_paths


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the partition column names of table `name`."""
    return [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]


def set_partition_locations(
    spark: SparkSession, name: str, load_path: str, drop_others: bool = False
) -> None:
    """Point the table at the partitions under `load_path`, using one ALTER TABLE per existing partition."""
    depth = len(get_partition_columns(spark, name))
    existing_partitions = _list_partitions(spark, name)
    paths = glob(spark, escape_glob(load_path) + "/*=*" * depth)
    location_clauses = {
        "/".join(path.split("/")[-depth:]): f"LOCATION {sql_text(path)}"
        for path in paths
    }
    alter_clauses = [
        f"{_partition_spec(partition)} SET {location_clauses[partition]}"
        for partition in sorted(existing_partitions & location_clauses.keys())
    ]
    if new_partitions := location_clauses.keys() - existing_partitions:
        alter_clauses.append(
            "ADD "
            + " ".join(
                f"{_partition_spec(partition)} {location_clauses[partition]}"
                for partition in new_partitions
            )
        )
    if drop_others and (
        stale_partitions := existing_partitions - location_clauses.keys()
    ):
        _raise_if_managed(spark, name)
        alter_clauses.append(
            "DROP " + ", ".join(map(_partition_spec, stale_partitions))
        )
    for clause in alter_clauses:
        spark.sql(f"ALTER TABLE {name} {clause}")


def _set_table_location(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(path)}")


def _list_partitions(spark: SparkSession, name: str) -> set[str]:
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _partition_spec(partition: str) -> str:
    pairs = (map(unquote, segment.split("=")) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quoted(column)} = {sql_text(value)}' for column, value in pairs)})"


def _raise_if_managed(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(f"{name} is a managed table; drop it first if its data may go")


def _get_namespace(spark: SparkSession, name: str) -> str:
    return name.rpartition(".")[0] or spark.catalog.currentDatabase()


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return (
        StructType([StructField(field.name, field.dataType) for field in fields])
        .toNullable()
        .toDDL()
    )
