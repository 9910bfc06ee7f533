"""Schemas, keys and constraints of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
WHOLE, REAL = LongType(), DoubleType()

POLL = "response_timestamp"
DEPARTURE = "expected_departure_time"
ARRIVAL = "expected_arrival_time"
POLL_DATE = "poll_date"
BLOCK = "id_block"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to ``parent``'s key. ``name`` labels the dimension in reports."""

    name: str
    column: str
    parent: TableSpec


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``key`` is used to detect rows that already exist. In a ``checked`` table, a load must also have
    unique keys, no nulls outside the ``optional`` columns, and valid ``foreign_keys``.

    Parquet data skipping does not work on TIMESTAMP_NTZ, so ``dates`` maps additional stored date
    columns to their source timestamps; ``poll_date`` partitions the files.
    ``locator`` is one of those dates, or an integer column, that is determined by the key. A key
    lookup for a batch reads only the loads that overlap the batch's locator range, and prunes those
    to the batch's partitions: its dates, or its blocks of ``2**block_bits`` integers.

    ``alike`` lists clustering columns: key columns that, within an hour of the locator's timestamp,
    identify a small group of rows with similar string values.
    """

    name: str
    layer: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    checked: bool = False
    optional: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    dates: Mapping[str, str] = field(default_factory=dict)
    locator: str | None = None
    block_bits: int = 0
    alike: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.columns if self.checked and name not in self.optional
        )

    @property
    def locator_partition(self) -> str | None:
        if self.locator in self.dates:
            return self.locator
        return BLOCK if self.block_bits else None

    @property
    def partitions(self) -> list[str]:
        """The partition columns for a load's files, outermost first."""
        names = [self.locator_partition, POLL_DATE if POLL_DATE in self.dates else None]
        return [name for name in dict.fromkeys(names) if name]

    @property
    def referrers(self) -> list[tuple[TableSpec, str]]:
        """The (layer table, foreign key column) pairs that reference this table."""
        references = [(spec, fk) for spec in LAYER_TABLES for fk in spec.foreign_keys]
        return [(spec, fk.column) for spec, fk in references if fk.parent == self]


def archive_of(spec: TableSpec) -> TableSpec:
    """Return the archive table spec for a star schema table's expired rows."""
    return replace(spec, name=f"archived_{spec.name}", foreign_keys=())


CALL_COLUMNS = {
    "stop_code": TEXT,
    "stop_point_name": TEXT,
    "destination_name": TEXT,
    "destination_short_name": TEXT,
    "via": TEXT,
    DEPARTURE: TIME,
    ARRIVAL: TIME,
    "is_real_time": FLAG,
    "is_check_out": FLAG,
    "line_ref": TEXT,
    "direction_ref": TEXT,
    POLL: TIME,
}
LINE_COLUMNS = {
    "line_ref": TEXT,
    "line_name": TEXT,
    "route_type": TEXT,
    "route_color": TEXT,
    "route_text_color": TEXT,
    "line_hidden": FLAG,
    POLL: TIME,
}
STOP_COLUMNS = {
    "stop_point_ref": TEXT,
    "stop_name": TEXT,
    "longitude": REAL,
    "latitude": REAL,
    "stop_code": TEXT,
    "logical_stop_code": TEXT,
    "is_flexhop_stop": FLAG,
    POLL: TIME,
}

CALL_KEY = tuple(name for name in CALL_COLUMNS if name not in ("via", POLL))
ROUTE = ("line_ref", "direction_ref", "destination_name")
COLORS = ("route_color", "route_text_color")
LINE_ATTRIBUTES = ("line_name", "route_type", *COLORS, "line_hidden")
STOP_ATTRIBUTES = (
    "logical_stop_code",
    "stop_name",
    "stop_point_ref",
    "longitude",
    "latitude",
    "is_flexhop_stop",
)

BRONZE_CALLS = TableSpec(
    "bronze_calls",
    "bronze",
    {"id": WHOLE, **CALL_COLUMNS},
    key=CALL_KEY,
    dates={POLL_DATE: POLL, "departure_date": DEPARTURE},
    locator="departure_date",
    alike=("line_ref", "direction_ref"),
)
BRONZE_LINES = TableSpec(
    "bronze_lines",
    "bronze",
    {"id": WHOLE, **LINE_COLUMNS},
    key=("line_ref", *LINE_ATTRIBUTES),
)
BRONZE_STOPS = TableSpec(
    "bronze_stops",
    "bronze",
    {"id": WHOLE, **STOP_COLUMNS},
    key=tuple(STOP_COLUMNS),
    dates={POLL_DATE: POLL},
    locator=POLL_DATE,
)

SILVER_CALLS = replace(
    BRONZE_CALLS, name="silver_calls", layer="silver", checked=True, optional=("via",)
)
SILVER_LINES = TableSpec(
    "silver_lines",
    "silver",
    LINE_COLUMNS,
    key=("line_ref",),
    checked=True,
    optional=COLORS,
)
SILVER_STOPS = TableSpec(
    "silver_stops", "silver", STOP_COLUMNS, key=("stop_code",), checked=True
)

DIM_LINES = replace(SILVER_LINES, name="dim_lines", layer="gold")
DIM_STOPS = TableSpec(
    "dim_stops",
    "gold",
    {name: STOP_COLUMNS[name] for name in ("stop_code", *STOP_ATTRIBUTES, POLL)},
    key=("stop_code",),
    checked=True,
)
DIM_DIRECTIONS = TableSpec(
    "dim_directions",
    "gold",
    {
        "id": TEXT,
        "direction_ref": TEXT,
        "destination_name": TEXT,
        "destination_short_name": TEXT,
        "via": TEXT,
        POLL: TIME,
    },
    key=("id",),
    checked=True,
    optional=("via",),
)
FACTS = TableSpec(
    "facts",
    "gold",
    {
        "id": TEXT,
        "stop_code": TEXT,
        "line_ref": TEXT,
        "direction_id": TEXT,
        DEPARTURE: TIME,
        ARRIVAL: TIME,
    },
    key=("id",),
    checked=True,
    optional=(ARRIVAL,),
    foreign_keys=(
        ForeignKey("stop", "stop_code", DIM_STOPS),
        ForeignKey("line", "line_ref", DIM_LINES),
        ForeignKey("direction", "direction_id", DIM_DIRECTIONS),
    ),
    dates={"departure_date": DEPARTURE},
    locator="id",
    block_bits=24,
)

LAYER_TABLES = (
    BRONZE_CALLS,
    BRONZE_LINES,
    BRONZE_STOPS,
    SILVER_CALLS,
    SILVER_LINES,
    SILVER_STOPS,
    DIM_LINES,
    DIM_STOPS,
    DIM_DIRECTIONS,
    FACTS,
)

RESPONSE_COLUMNS = {"response_id": WHOLE, "received_at": TIME, "body": TEXT}
RESPONSES = TableSpec("responses", "landing", RESPONSE_COLUMNS, key=("response_id",))
QUARANTINE = TableSpec(
    "quarantine",
    "bronze",
    {"feed": TEXT, **RESPONSE_COLUMNS, "problem": TEXT},
    key=("feed", "response_id"),
    locator="response_id",
)
RECEIPTS = TableSpec(
    "receipts",
    "bronze",
    {"response_id": WHOLE, "digest": WHOLE},
    key=("response_id", "digest"),
    locator="response_id",
)
