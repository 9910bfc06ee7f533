"""Running totals, row numbers and neighbours over a whole table, without a single-task sort.

A window with no partition sends every row to one task. Here the order is cut into nested blocks
instead. A row's running value is that of the rows before it in its own block, combined with the
value carried in from earlier blocks, and the carried values are the same problem on one row per
block. The blocks depend on the data alone, so a retried task computes the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    zeroifnull,
)

from headsign.functions.times import epoch_micros

# 2**36 microseconds are about 19 hours.
TIME_BLOCK_BITS = 36
# A fine block spans 2**16 ids unless told otherwise, and a coarse block 2**20 fine ones.
FINE_BLOCK_BITS = 16
COARSE_BLOCK_BITS = 20
NULLS_LAST_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order and the nested blocks that cut it into ranges, coarsest first.

    Block expressions are whole numbers. Sorting by all of them must not contradict ``columns``.
    """

    columns: Sequence[Column | str]
    blocks: Sequence[Sequence[Column]]


@dataclass(frozen=True)
class RunningAggregate:
    """A value, the aggregate to take of it, and how two partial aggregates combine."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


def order_by_time(time: str, *then: Column | str, descending: bool = False) -> Ordering:
    """Order by a time that few rows share. Null counts as the newest time."""
    micros = _epoch_micros_nulls_last(time)
    micros = -micros if descending else micros
    return Ordering([micros, *then], [[shiftright(micros, TIME_BLOCK_BITS)]])


def order_by_id(
    id_column: str, *then: Column | str, block_bits: int = FINE_BLOCK_BITS
) -> Ordering:
    """Order by a whole number. Where many rows share one, lower ``block_bits`` to match."""
    coarse = shiftright(id_column, block_bits + COARSE_BLOCK_BITS)
    return Ordering([id_column, *then], [[coarse], [shiftright(id_column, block_bits)]])


def order_by_time_then(time: str, within: Ordering) -> Ordering:
    """Order by a time that any number of rows may share, nulls last, and then by ``within``."""
    micros = _epoch_micros_nulls_last(time)
    coarse, *finer = within.blocks
    blocks = [[shiftright(micros, TIME_BLOCK_BITS)], [micros, *coarse], *finer]
    return Ordering([isnull(time), time, *within.columns], blocks)


def sum_before(value: Column) -> RunningAggregate:
    """The sum of ``value`` over the earlier rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """The greatest ``value`` among the earlier rows; null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """The least ``value`` among the earlier rows; null if there is none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    keys: Sequence[str] = (),
    **folds: RunningAggregate,
) -> DataFrame:
    """Add a column for each named fold, over the earlier rows with the same non-null keys."""

    def scan(
        rows: DataFrame, levels: list[list[str]], order: Sequence[Column | str]
    ) -> DataFrame:
        block = [*keys, *[column for level in levels for column in level]]
        earlier = (
            Window.partitionBy(*block)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            name: fold.aggregate(f"_value_{name}") for name, fold in folds.items()
        }
        inside = rows.withColumns(
            {f"_before_{name}": totals[name].over(earlier) for name in folds}
        )
        if not levels:
            return inside
        per_block = rows.groupBy(*block).agg(
            *[totals[n].alias(f"_value_{n}") for n in folds]
        )
        carried = scan(per_block, levels[:-1], levels[-1]).select(
            *block,
            *[col(f"_before_{name}").alias(f"_carried_{name}") for name in folds],
        )
        combined = [
            fold.combine(f"_carried_{name}", f"_before_{name}").alias(f"_before_{name}")
            for name, fold in folds.items()
        ]
        return inside.join(carried, block).select(*rows.columns, *combined)

    # Blocks that can't be null draw no inferred filters, so every level reuses the same shuffle.
    added = {f"_value_{name}": fold.value for name, fold in folds.items()}
    levels = []
    for depth, level in enumerate(ordering.blocks):
        levels.append([f"_block{depth}_{index}" for index in range(len(level))])
        added |= zip(
            levels[-1], [coalesce(block, lit(NULLS_LAST_SENTINEL)) for block in level]
        )
    scanned = scan(df.withColumns(added), levels, ordering.columns)
    named = scanned.withColumns({name: col(f"_before_{name}") for name in folds})
    return named.select(*dict.fromkeys([*df.columns, *folds]))


def number_rows(
    df: DataFrame,
    name: str,
    ordering: Ordering,
    keys: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number the rows in order and without gaps, starting at ``after`` + 1."""
    counted = with_running_aggregates(df, ordering, keys, **{name: sum_before(lit(1))})
    return counted.withColumn(name, zeroifnull(name) + (after + 1))


def _epoch_micros_nulls_last(time: str) -> Column:
    return coalesce(epoch_micros(time), lit(NULLS_LAST_SENTINEL))
