"""Record paths and field-to-column mappings for the three SIRI feeds."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from headsign.model.tables import (
    ARRIVAL,
    BRONZE_CALLS,
    BRONZE_LINES,
    BRONZE_STOPS,
    DEPARTURE,
    POLL,
    QUARANTINE,
    RECEIPTS,
    TEXT,
    TIME,
    TableSpec,
)


@dataclass(frozen=True)
class Level:
    """One nesting level of a record path. Records inherit its ``fields`` as the mapped columns."""

    name: str
    is_list: bool
    fields: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Feed:
    """A feed's schema definition. ``fields`` maps dotted record field paths to bronze columns."""

    name: str
    landing_name: str
    bronze: TableSpec
    levels: tuple[Level, ...]
    fields: Mapping[str, str]

    @property
    def record_path(self) -> tuple[str, ...]:
        return tuple(level.name for level in self.levels)

    @property
    def outer_list(self) -> str:
        """The dotted path of the outermost array, which is present in every valid response."""
        depth = next(index for index, level in enumerate(self.levels) if level.is_list)
        return ".".join(self.record_path[: depth + 1])

    @property
    def inherited_paths(self) -> list[tuple[str, ...]]:
        """The full paths of the ancestor fields that records inherit."""
        return [
            (*self.record_path[: depth + 1], name)
            for depth, level in enumerate(self.levels)
            for name in level.fields
        ]

    @property
    def column_names(self) -> dict[str, str]:
        """The mapping from each field to its bronze column, including inherited fields."""
        inherited = {
            name: column
            for level in self.levels
            for name, column in level.fields.items()
        }
        return {**self.fields, **inherited}

    @property
    def declared_paths(self) -> list[str]:
        """All field paths allowed in a record, including nested objects."""
        return sorted({*self.fields, *[path.partition(".")[0] for path in self.fields]})

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table for this feed's invalid responses."""
        return replace(QUARANTINE, name=f"quarantine_{self.name}")

    @property
    def receipts(self) -> TableSpec:
        """The table that tracks which of this feed's responses have been ingested into bronze."""
        return replace(RECEIPTS, name=f"receipts_{self.name}")

    def record_type(self, columns: Collection[str] | None = None) -> StructType:
        """Build the JSON record schema, pruned to the source fields of ``columns`` if given."""
        schema = StructType()
        for path, column in self.fields.items():
            if columns is not None and column not in columns:
                continue
            parent, _, name = path.rpartition(".")
            if parent and parent not in schema.names:
                schema.add(parent, StructType())
            dtype = self.bronze.columns[column]
            parent_struct = schema[parent].dataType if parent else schema
            parent_struct.add(name, TEXT if dtype == TIME else dtype)
        return schema

    def schema(self, record_type: DataType | None = None) -> StructType:
        """Build the full JSON response schema. Timestamps are read as strings and parsed later."""
        inner = self.record_type() if record_type is None else record_type
        for level in reversed(self.levels):
            if level.fields:
                inner = StructType(
                    [*[StructField(name, TEXT) for name in level.fields], *inner]
                )
            inner = StructType().add(
                level.name, ArrayType(inner) if level.is_list else inner
            )
        return inner


# Level and field names match the SIRI 2.0 JSON feeds and are listed in payload order.
TIMETABLE = Feed(
    "timetable",
    "timetable_responses",
    BRONZE_CALLS,
    levels=(
        Level("ServiceDelivery", is_list=False),
        Level(
            "EstimatedTimetableDelivery",
            is_list=True,
            fields={"ResponseTimestamp": POLL},
        ),
        Level("EstimatedJourneyVersionFrame", is_list=True),
        Level(
            "EstimatedVehicleJourney",
            is_list=True,
            fields={"LineRef": "line_ref", "DirectionRef": "direction_ref"},
        ),
        Level("EstimatedCalls", is_list=True),
    ),
    fields={
        "StopPointRef": "stop_code",
        "StopPointName": "stop_point_name",
        "DestinationName": "destination_name",
        "DestinationShortName": "destination_short_name",
        "Via": "via",
        "ExpectedDepartureTime": DEPARTURE,
        "ExpectedArrivalTime": ARRIVAL,
        "Extension.IsRealTime": "is_real_time",
        "Extension.IsCheckOut": "is_check_out",
    },
)
LINES = Feed(
    "lines",
    "line_responses",
    BRONZE_LINES,
    levels=(
        Level("LinesDelivery", is_list=False, fields={"ResponseTimestamp": POLL}),
        Level("AnnotatedLineRef", is_list=True),
    ),
    fields={
        "LineRef": "line_ref",
        "LineName": "line_name",
        "Extension.RouteType": "route_type",
        "Extension.RouteColor": "route_color",
        "Extension.RouteTextColor": "route_text_color",
        "Extension.LineHidden": "line_hidden",
    },
)
STOPS = Feed(
    "stops",
    "stop_responses",
    BRONZE_STOPS,
    levels=(
        Level("StopPointsDelivery", is_list=False, fields={"ResponseTimestamp": POLL}),
        Level("AnnotatedStopPointRef", is_list=True),
    ),
    fields={
        "StopPointRef": "stop_point_ref",
        "StopName": "stop_name",
        "Location.Longitude": "longitude",
        "Location.Latitude": "latitude",
        "Extension.StopCode": "stop_code",
        "Extension.LogicalStopCode": "logical_stop_code",
        "Extension.IsFlexhopStop": "is_flexhop_stop",
    },
)
FEEDS = (TIMETABLE, LINES, STOPS)
