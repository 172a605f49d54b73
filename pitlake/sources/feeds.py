"""Definitions of the eight raw feeds: file names, formats and schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

# Fact table keys. An entry is one driver in one race.
ENTRY_KEY = ["race_id", "driver_id"]
LAP_KEY = [*ENTRY_KEY, "lap"]
STOP_KEY = [*ENTRY_KEY, "stop"]


class Format(Enum):
    CSV = "CSV"
    JSON_LINES = "one JSON object per line"
    JSON_DOCUMENT = "one JSON object or array per file"


def snake_case(field: str) -> str:
    """Convert a camelCase field name to a snake_case column name."""
    return re.sub("(?=[A-Z])", "_", field).lower()


@dataclass(frozen=True)
class Feed:
    """A raw feed definition. ``fields`` maps source field names, in order, to SQL types.

    Types are explicit because schema inference needs an extra scan and lets one bad value change
    a table's schema. A CSV file with ``quoted_line_breaks`` is not splittable across tasks.
    """

    name: str
    file_name: str
    format: Format
    fields: Mapping[str, str]
    header: bool = False
    quoted_line_breaks: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field} {sql_type}" for field, sql_type in self.fields.items()
        )

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of snake_case column names to SQL types."""
        return {snake_case(field): sql_type for field, sql_type in self.fields.items()}

    def with_types(self, **sql_types: str) -> Feed:
        """Return a copy of this feed with the given field types overridden."""
        return replace(self, fields={**self.fields, **sql_types})


# File names, field names and field order match the source system.
CIRCUITS = Feed(
    "circuits",
    "circuits.csv",
    Format.CSV,
    {
        "circuitId": "bigint",
        "circuitRef": "string",
        "name": "string",
        "location": "string",
        "lat": "double",
        "lng": "double",
        "alt": "int",
        "url": "string",
    },
    header=True,
    quoted_line_breaks=True,
)

RACES = Feed(
    "races",
    "races.csv",
    Format.CSV,
    {
        "raceId": "bigint",
        "year": "int",
        "round": "int",
        "circuitId": "bigint",
        "name": "string",
        "date": "date",
        "time": "string",
        "url": "string",
    },
    header=True,
    quoted_line_breaks=True,
)

CONSTRUCTORS = Feed(
    "constructors",
    "constructors.json",
    Format.JSON_LINES,
    {
        "constructorId": "bigint",
        "constructorRef": "string",
        "name": "string",
        "nationality": "string",
        "url": "string",
    },
)

DRIVERS = Feed(
    "drivers",
    "drivers.json",
    Format.JSON_LINES,
    {
        "driverId": "bigint",
        "driverRef": "string",
        "number": "int",
        "code": "string",
        "name": "struct<forename:string,surname:string>",
        "dob": "date",
        "nationality": "string",
        "url": "string",
    },
)

RESULTS = Feed(
    "results",
    "results.json",
    Format.JSON_LINES,
    {
        "resultId": "bigint",
        "raceId": "bigint",
        "driverId": "bigint",
        "constructorId": "bigint",
        "number": "int",
        "grid": "int",
        "position": "int",
        "positionText": "string",
        "positionOrder": "int",
        "points": "int",
        "time": "string",
        "milliseconds": "int",
        "rank": "int",
        "fastestLapTime": "string",
        "fastestLapSpeed": "float",
        "statusId": "int",
    },
)

PIT_STOPS = Feed(
    "pit_stops",
    "pit_stops.json",
    Format.JSON_DOCUMENT,
    {
        "raceId": "bigint",
        "driverId": "bigint",
        "stop": "string",
        "lap": "int",
        "time": "string",
        "duration": "string",
        "milliseconds": "int",
    },
)

LAP_TIMES = Feed(
    "lap_times",
    "lap_times",
    Format.CSV,
    {
        "raceId": "bigint",
        "driverId": "bigint",
        "lap": "int",
        "position": "int",
        "time": "string",
        "milliseconds": "int",
    },
)

QUALIFYING = Feed(
    "qualifying",
    "qualifying",
    Format.JSON_DOCUMENT,
    {
        "qualifyId": "bigint",
        "raceId": "bigint",
        "driverId": "bigint",
        "constructorId": "bigint",
        "number": "int",
        "position": "int",
        "q1": "string",
        "q2": "string",
        "q3": "string",
    },
)

FEEDS = {
    feed.name: feed
    for feed in (
        CIRCUITS,
        RACES,
        CONSTRUCTORS,
        DRIVERS,
        RESULTS,
        PIT_STOPS,
        LAP_TIMES,
        QUALIFYING,
    )
}
