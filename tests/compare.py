"""Compare Spark results with reference SQL in DuckDB, and inspect query plans."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from headsign.catalog import Query
from headsign.plain_sql import get_query_sql, prepend_definitions
from headsign.session import run_in_parallel
from tests.builders import FOLDER_TABLES


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a complete statement in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in FOLDER_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions prepended and return its rows."""
    return _to_tuples(run_sql(folder, prepend_definitions(statement)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def assert_matches_sql(
    spark: SparkSession, query: Query, folders: dict[str, str]
) -> dict[str, int]:
    """Compare a query with its SQL on three folders in parallel and return each row count."""

    def check_folder(name: str) -> tuple[str, int]:
        expected = run_sql(folders[name], get_query_sql(query))
        try:
            assert_same_table(query(spark, folders[name]), expected)
        except AssertionError as error:
            error.add_note(f"on the {name} folder")
            raise
        return name, expected.num_rows

    comparisons = [
        partial(check_folder, name) for name in ("sample", "awkward", "empty")
    ]
    return dict(run_in_parallel(spark, *comparisons))


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, with a small tolerance for floating-point values."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[str(label)].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_groups(nodes: Iterable, edges: Iterable[Sequence]) -> set[frozenset]:
    """Find connected components by merging the components of each edge's endpoints."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the plan's Parquet scans."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return "\n".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple[int, Any]]:
    def key(value: Any) -> tuple[int, Any]:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_match(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return actual == wanted
