"""Parse JSON documents strictly, but accept a single object where an array of objects is expected.

The expressions are deeply nested, so they are built as SQL strings to need only one call to Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
MALFORMED_FIELD = "_misshapen"
# String fields with this prefix are markers, set when their object appeared in place of an array.
SINGLE_PREFIX = "_single_"


def parse_document(column: str, schema: StructType) -> Column:
    """Parse ``column`` with ``schema``, returning null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array and accepted only if a sentinel element directly follows.

    ``from_json`` also returns null for a level whose structure doesn't match the schema, so a
    document with a null array is reparsed level by level. Above the innermost array, an object is
    then treated as a single-element array. Any other mismatch gives a document with null fields
    and the added ``MALFORMED_FIELD`` flag set to true.
    """
    parsed_fields = {name: f"doc.{name}" for name in schema.names} | {
        MALFORMED_FIELD: "false"
    }
    reparsed_fields = {
        name: f"if(again.sound, again.value.{name}, NULL)" for name in schema.names
    }
    reparsed = _let(
        "again",
        _reparse(column, schema),
        _struct(reparsed_fields | {MALFORMED_FIELD: "!again.sound"}),
    )
    document = (
        f"if({_has_null_list('doc', schema)}, {reparsed}, {_struct(parsed_fields)})"
    )
    is_single_object = (
        "size(found) = 2 AND get(found, 0) IS NOT NULL AND get(found, 1)._end"
    )
    validated = f"if({is_single_object}, {_let('doc', 'found[0]', document)}, NULL)"
    with_sentinel = f"""concat('[', {column}, ',{{"_end":true}}]')"""
    parsed = _from_json(
        with_sentinel, ArrayType(StructType([*schema]).add("_end", "boolean"))
    )
    return expr(_let("found", parsed, validated))


def _has_null_list(value: str, data_type: DataType) -> str:
    """Build SQL that checks for a null array at any level from ``value`` to the innermost array."""
    nested_field = _find_nested_list_field(data_type)
    if not isinstance(data_type, ArrayType):
        return _has_null_list(f"{value}.{nested_field.name}", nested_field.dataType)
    if not nested_field:
        return f"{value} IS NULL"
    return f"({value} IS NULL OR exists({value}, item -> {_has_null_list('item', data_type.elementType)}))"


def _reparse(json_expr: str, data_type: DataType) -> str:
    """Build SQL that recursively parses JSON into ``value``, with ``sound`` true if well-formed."""
    nested_field = _find_nested_list_field(data_type)
    is_array = isinstance(data_type, ArrayType)
    is_object = f"({json_expr} RLIKE r'^\\s*[{{]')"
    if not nested_field:
        is_valid = f"{json_expr} IS NULL OR (records IS NOT NULL AND !{is_object})"
        result = _struct({"value": "records", "sound": is_valid})
        return _let("records", _from_json(json_expr, data_type), result)

    # ``from_json`` already treats a top-level object as a single-element array.
    element_type = data_type.elementType if is_array else data_type
    shallow_schema = StructType(
        [
            StructField(f.name, StringType()) if f is nested_field else f
            for f in element_type
        ]
    )
    parent_var = f"above_{nested_field.name}"
    child_var = f"at_{nested_field.name}"
    fields = {
        name: (
            f"if({is_object}, '', NULL)"
            if name.startswith(SINGLE_PREFIX)
            else f"{parent_var}.{name}"
        )
        for name in element_type.names
    }
    item_result = {
        "value": _struct(fields | {nested_field.name: f"{child_var}.value"}),
        "sound": f"{child_var}.sound",
    }
    item_expr = _let(
        child_var,
        _reparse(f"{parent_var}.{nested_field.name}", nested_field.dataType),
        _struct(item_result),
    )
    items = f"transform({_from_json(json_expr, ArrayType(shallow_schema))}, {parent_var} -> {item_expr})"
    matches_type = (
        "items IS NOT NULL" if is_array else f"items IS NOT NULL AND {is_object}"
    )
    result = {
        "value": "items.value" if is_array else "get(items, 0).value",
        "sound": f"{json_expr} IS NULL OR ({matches_type} AND !array_contains(items.sound, false))",
    }
    return _let("items", items, _struct(result))


def _find_nested_list_field(data_type: DataType) -> StructField | None:
    """Return the first field of a struct or array element that is or contains an array, if any."""
    element_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    fields = element_type if isinstance(element_type, StructType) else ()
    candidates = (
        f
        for f in fields
        if isinstance(f.dataType, ArrayType) or _find_nested_list_field(f.dataType)
    )
    return next(candidates, None)


def _from_json(json_expr: str, data_type: DataType) -> str:
    return f"from_json({json_expr}, '{data_type.simpleString()}', {STRICT_JSON})"


def _struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
