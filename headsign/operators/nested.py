"""Flatten nested documents into typed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def explode_records(
    df: DataFrame,
    record_path: Sequence[str],
    meta: Sequence[Sequence[str]] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per record at ``record_path``, whose first element is a column of ``df``.

    Each level may be a struct or an array. The result has the other columns of ``df``, the
    ancestor fields whose full paths are in ``meta``, the record's own fields, and ``position``:
    the record's index in each array along the path, which sorts in document order.

    A null or empty array yields no rows, or with ``keep_empty`` one row with a null ``position``.
    """
    passthrough_cols = [name for name in df.columns if name != record_path[0]]
    index_cols: list[str] = []
    explode = posexplode_outer if keep_empty else posexplode
    node, node_type = None, df.schema
    for depth, name in enumerate(record_path):
        meta_fields = [path[-1] for path in meta if depth and len(path) == depth + 1]
        parent_cols = [
            *passthrough_cols,
            *index_cols,
            *[node[field].alias(field) for field in meta_fields],
        ]
        child = node[name] if depth else _quoted_col(name)
        node_type = node_type[name].dataType
        if isinstance(node_type, ArrayType):
            index_cols.append(f"_index{depth}")
            df = df.select(*parent_cols, explode(child).alias(index_cols[-1], "_node"))
            node_type = node_type.elementType
        else:
            df = df.select(*parent_cols, child.alias("_node"))
        passthrough_cols += meta_fields
        node = col("_node")

    ends_in_array = f"_index{len(record_path) - 1}" in index_cols
    has_record = isnotnull(index_cols[-1]) if ends_in_array else node.isNotNull()
    position = when(has_record, array(*index_cols).cast("array<int>")).alias("position")
    return (df if keep_empty else df.filter(has_record)).select(
        *passthrough_cols, position, "_node.*"
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten every struct into one column per leaf field, named by its path."""

    def iter_leaves(column: Column, data_type: DataType, name: str) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaves(
                column[field.name], field.dataType, name + separator + field.name
            )

    return df.select(
        [
            leaf
            for root in df.schema
            for leaf in iter_leaves(_quoted_col(root.name), root.dataType, root.name)
        ]
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Missing columns are filled with null."""
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        if input_types.get(field.name) == field.dataType:
            return _quoted_col(field.name)
        value = _quoted_col(field.name) if field.name in input_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select([conform_column(field) for field in schema])


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
