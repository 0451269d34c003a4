"""Poll intervals and field definitions for the three polled feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from feedmart.functions.json_values import FieldType


@dataclass(frozen=True)
class Field:
    """A typed column and its case-sensitive JSON path. A path segment of 0 selects an array's first element."""

    name: str
    path: str
    kind: FieldType

    @property
    def json_path(self) -> str:
        return "$" + "".join(
            "[0]" if segment == "0" else f".{segment}"
            for segment in self.path.split(".")
        )


@dataclass(frozen=True)
class Feed:
    """A feed definition with document-level fields and, for station feeds, fields for each data.stations entry."""

    name: str
    poll_interval: timedelta
    document_fields: tuple[Field, ...]
    entry_fields: tuple[Field, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    def field(self, name: str) -> Field:
        return {
            field.name: field for field in self.document_fields + self.entry_fields
        }[name]


WEATHER = Feed(
    "weather",
    poll_interval=timedelta(hours=1),
    document_fields=(
        Field("observed_at", "dt", FieldType.TIME),
        Field("city_name", "name", FieldType.TEXT),
        Field("weather_main", "weather.0.main", FieldType.TEXT),
        Field("weather_description", "weather.0.description", FieldType.TEXT),
        Field("temp_c", "main.temp", FieldType.FLOAT),
        Field("feels_like_c", "main.feels_like", FieldType.FLOAT),
        Field("temp_min_c", "main.temp_min", FieldType.FLOAT),
        Field("temp_max_c", "main.temp_max", FieldType.FLOAT),
        Field("humidity_pct", "main.humidity", FieldType.WHOLE),
        Field("pressure_hpa", "main.pressure", FieldType.WHOLE),
        Field("wind_speed_ms", "wind.speed", FieldType.FLOAT),
        Field("wind_deg", "wind.deg", FieldType.WHOLE),
        Field("cloudiness_pct", "clouds.all", FieldType.WHOLE),
        Field("visibility_m", "visibility", FieldType.WHOLE),
        Field("utc_offset_s", "timezone", FieldType.WHOLE),
    ),
)

STATUS = Feed(
    "station_status",
    poll_interval=timedelta(minutes=15),
    document_fields=(Field("feed_last_updated_at", "last_updated", FieldType.TIME),),
    entry_fields=(
        Field("station_id", "station_id", FieldType.TEXT),
        Field("num_bikes_available", "num_bikes_available", FieldType.WHOLE),
        Field("num_ebikes_available", "num_ebikes_available", FieldType.WHOLE),
        Field("num_docks_available", "num_docks_available", FieldType.WHOLE),
        Field("is_renting", "is_renting", FieldType.FLAG),
        Field("is_returning", "is_returning", FieldType.FLAG),
        Field("last_reported_at", "last_reported", FieldType.TIME),
    ),
)

INFORMATION = Feed(
    "station_information",
    poll_interval=timedelta(days=1),
    document_fields=(Field("feed_last_updated_at", "last_updated", FieldType.TIME),),
    entry_fields=(
        Field("station_id", "station_id", FieldType.TEXT),
        Field("station_name", "name", FieldType.TEXT),
        Field("short_name", "short_name", FieldType.TEXT),
        Field("latitude", "lat", FieldType.FLOAT),
        Field("longitude", "lon", FieldType.FLOAT),
        Field("capacity", "capacity", FieldType.WHOLE),
        Field("region_id", "region_id", FieldType.TEXT),
    ),
)

FEEDS = (WEATHER, STATUS, INFORMATION)

# Station ids are only unique within a bike-share system.
STATION_KEYS = ["system_id", "station_id"]
