"""Derive relational tables from nested JSON records without a declared schema.

Object fields are flattened into columns named by their path, joined with '__'. An array becomes a child table
named after its parent table and its path, with one row per element; non-object elements go into the
'value' column. Names are lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    lit,
    lower,
    posexplode_outer,
    row_number,
    when,
)

from tripmill.functions.casts import parse_time
from tripmill.functions.inference import json_evidence, narrowest_type
from tripmill.functions.json_values import elements, is_json_non_null, variant_to_map
from tripmill.operators.columns import union_all
from tripmill.workspace import checkpoint

SEPARATOR = "__"

# Number of nesting levels flattened in one pass over the data. Deeper values need additional passes.
LEVELS_PER_PASS = 3

NameNormalizer = Callable[[Column], Column]


def infer_tables(records: DataFrame, record_col: str, root: str) -> DataFrame:
    """Return the `inferred_type` and `filled_values` count for each populated `table_name` and `column_name`.

    `record_col` is a variant column; its top-level objects form the table `root`.
    """
    nodes = _build_root_nodes(records, record_col, root)
    summaries = []
    while True:
        flattened = _flatten_levels(nodes).filter(is_json_non_null(col("value")))
        summaries.append(checkpoint(_summarize_nodes(flattened)))
        if summaries[-1].filter("nested").isEmpty():
            return _infer_column_types(union_all(summaries))
        nodes = checkpoint(flattened.filter("nested"))


def normalize_records(
    records: DataFrame, record_col: str, root: str, key: str, **options
) -> dict[str, DataFrame]:
    """Populate the tables found by `infer_tables` and all their parent tables, and return them by name.

    `options` are passed to `build_tables_from_cells`.
    """
    return build_tables_from_cells(
        flatten_to_cells(records, record_col, root, key), root, key, **options
    )


def flatten_to_cells(
    records: DataFrame,
    record_col: str,
    root: str,
    key: str,
    normalize_name: NameNormalizer = lower,
) -> DataFrame:
    """Return one row per scalar value, with its record's `key`, its table name and its column `name`.

    Field names are normalized with `normalize_name`, so fields of one object can collide, such as 'Title' and
    'title'. `copy` numbers the colliding fields in order of their original names.
    """
    nodes = _build_root_nodes(records, record_col, root, col(key))
    passes = []
    while not passes or not nodes.isEmpty():
        passes.append(checkpoint(_flatten_levels(nodes, normalize_name)))
        nodes = passes[-1].filter("nested")
    scalars = (
        union_all(passes)
        .filter("NOT nested")
        .withColumn("name", when(is_json_non_null(col("value")), _column_name()))
    )
    collision_window = Window.partitionBy(
        "key", "name", "table_name", "list_path"
    ).orderBy("spelling")
    numbered = scalars.withColumn(
        "copy", when(col("name").isNotNull(), row_number().over(collision_window))
    )
    return checkpoint(
        numbered.select("key", "table_name", "list_path", "name", "copy", "value")
    )


def build_tables_from_cells(
    cells: DataFrame,
    root: str,
    key: str,
    reserved: Collection[str] = (),
    evidence: Callable[[Column], Column] = json_evidence,
    max_columns: int = 5_000,
) -> dict[str, DataFrame]:
    """Pivot the output of `flatten_to_cells` into tables and return them by name.

    Column types are inferred using `evidence`. Every table has the `key` column. Child tables also have
    `list_path`, the element's index in each enclosing array, outermost first; dropping its last entry gives
    the `list_path` of the parent row.

    Name collisions never lose data. A second `title` becomes `title_2`, and a name that is already in use or
    `reserved` gets trailing underscores. Raises ValueError if more than `max_columns` are needed, which suggests
    that the object keys hold data, such as ids, and should not become columns.
    """
    column_types = cells.groupBy("copy", "name", "table_name").agg(
        narrowest_type(evidence(col("value")))
    )
    schema = column_types.take(max_columns + 1)
    if len(schema) > max_columns:
        raise ValueError(f"the records need more than {max_columns} columns")

    columns = {
        table: {} for table in sorted({root, *(row.table_name for row in schema)})
    }
    for occurrence, name, table, sql_type in sorted(
        row for row in schema if row["name"] is not None
    ):
        unique_name = name if occurrence == 1 else f"{name}_{occurrence}"
        while unique_name in columns[table] or unique_name in (
            "",
            key.lower(),
            "list_path",
            *reserved,
        ):
            unique_name += "_"
        value = col("value")
        typed_value = (
            parse_time(value.try_cast("string"))
            if sql_type == "timestamp"
            else value.try_cast(sql_type)
        )
        cell = when((col("name") == name) & (col("copy") == occurrence), typed_value)
        columns[table][unique_name] = F.max(cell).alias(unique_name)

    def build_table(table: str) -> DataFrame:
        table_cells = cells.filter(col("table_name") == table)
        row_key = [col("key").alias(key), *([] if table == root else ["list_path"])]
        agg_exprs = columns[table].values()
        return (
            table_cells.groupBy(*row_key).agg(*agg_exprs)
            if agg_exprs
            else table_cells.select(*row_key).distinct()
        )

    return {table: build_table(table) for table in columns}


def _build_root_nodes(
    records: DataFrame, record_col: str, root: str, key: Column | None = None
) -> DataFrame:
    return records.filter(variant_to_map(col(record_col)).isNotNull()).select(
        (lit(0) if key is None else key).alias("key"),
        array().cast("array<int>").alias("list_path"),
        lit(root).alias("table_name"),
        lit(None).cast("string").alias("path"),
        lit("").alias("spelling"),
        col(record_col).alias("value"),
    )


def _flatten_levels(
    nodes: DataFrame, normalize_name: NameNormalizer = lower
) -> DataFrame:
    for _ in range(LEVELS_PER_PASS):
        nodes = _explode_arrays(_explode_objects(nodes, normalize_name))
    return nodes.withColumn(
        "nested",
        variant_to_map(col("value")).isNotNull() | elements(col("value")).isNotNull(),
    )


def _explode_objects(nodes: DataFrame, normalize_name: NameNormalizer) -> DataFrame:
    """Explode each object into one row per field. An empty object yields a null value."""
    objects = nodes.withColumn("inner", variant_to_map(col("value")))
    fields = objects.select("*", explode_outer("inner").alias("name", "child"))
    name = col("name")
    path = when(name.isNull(), col("path")).otherwise(
        concat_ws(SEPARATOR, "path", normalize_name(name))
    )
    original_path = concat_ws(".", "spelling", "name").alias("spelling")
    return fields.select(
        "key",
        "list_path",
        "table_name",
        path.alias("path"),
        original_path,
        _child_or_current_value(),
    )


def _explode_arrays(nodes: DataFrame) -> DataFrame:
    """Explode each array into a child table, leaving a null placeholder so that the parent row still exists."""
    with_placeholder = concat(
        expr("array(CAST(NULL AS variant))"), elements(col("value"))
    )
    items = nodes.withColumn("inner", with_placeholder).select(
        "*", posexplode_outer("inner").alias("place", "child")
    )
    is_element = coalesce(col("place") > 0, lit(False))
    return items.select(
        "key",
        when(is_element, array_append("list_path", col("place") - 1))
        .otherwise(col("list_path"))
        .alias("list_path"),
        concat_ws(SEPARATOR, "table_name", when(is_element, _column_name())).alias(
            "table_name"
        ),
        when(~is_element, col("path")).alias("path"),
        "spelling",
        _child_or_current_value(),
    )


def _child_or_current_value() -> Column:
    return (
        when(col("inner").isNull(), col("value")).otherwise(col("child")).alias("value")
    )


def _column_name() -> Column:
    return coalesce("path", lit("value"))


def _summarize_nodes(non_null_nodes: DataFrame) -> DataFrame:
    return non_null_nodes.groupBy(
        "table_name", _column_name().alias("column_name"), "nested"
    ).agg(
        bit_or(json_evidence(col("value"))).alias("evidence"),
        count("*").alias("filled_values"),
    )


def _infer_column_types(summaries: DataFrame) -> DataFrame:
    return (
        summaries.filter("NOT nested")
        .groupBy("table_name", "column_name")
        .agg(
            narrowest_type(col("evidence")).alias("inferred_type"),
            F.sum("filled_values").alias("filled_values"),
        )
    )
