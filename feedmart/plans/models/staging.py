"""Staging views that parse raw documents into typed rows. Nothing is persisted, cleaned or deduplicated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmart.feeds import INFORMATION, STATUS, WEATHER, Feed
from feedmart.operators.data_tests import DataTest, not_null, unique
from feedmart.operators.ranking import greatest_per_key, get_top_rows_per_key
from feedmart.sources.documents import as_text, read_documents, read_entries
from feedmart.sources.inputs import RAW_COLUMNS, Inputs

# Sort key for selecting the latest document (descending, nulls first).
DOCUMENT_ORDER_COLUMNS = ["loaded_at", "raw_json"]


def newest_documents(raw: DataFrame) -> DataFrame:
    """Return the latest raw row per system. The JSON text is compared only to break ties on loaded_at."""
    latest_loads = get_top_rows_per_key(raw, ["system_id"], ["loaded_at"])
    return greatest_per_key(
        as_text(latest_loads),
        ["system_id"],
        DOCUMENT_ORDER_COLUMNS,
        carry=["logical_date"],
    )


def read_newest_entries(
    raw: DataFrame, feed: Feed, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Read the entries of each system's latest document.

    The document is selected before parsing, so older documents are never parsed, even if the latest is empty.
    """
    return read_entries(newest_documents(raw), feed, names, strict)


@dataclass(frozen=True)
class StagingModel:
    name: str
    feed: Feed
    read: Callable[[DataFrame, Feed, Sequence[str], bool], DataFrame]
    columns: tuple[str, ...]
    tests: tuple[DataTest, ...]

    def stage(self, raw: DataFrame, strict: bool = True) -> DataFrame:
        """Parse raw rows into the model's columns. If strict, a cast error fails the job that reads the result."""
        fields = [name for name in self.columns if name not in RAW_COLUMNS]
        return self.read(raw, self.feed, fields, strict).select(*self.columns)

    def publish(self, inputs: Inputs, strict: bool = True) -> DataFrame:
        """Register the model as a temp view and return its DataFrame."""
        df = self.stage(inputs.raw(self.feed), strict)
        df.createOrReplaceTempView(self.name)
        return df


STG_WEATHER = StagingModel(
    "stg_weather",
    WEATHER,
    read_documents,
    columns=(
        "system_id",
        "logical_date",
        "loaded_at",
        "observed_at",
        "city_name",
        "weather_main",
        "weather_description",
        "temp_c",
        "feels_like_c",
        "temp_min_c",
        "temp_max_c",
        "humidity_pct",
        "pressure_hpa",
        "wind_speed_ms",
        "wind_deg",
        "cloudiness_pct",
        "visibility_m",
    ),
    tests=(not_null("observed_at"), not_null("loaded_at")),
)

STG_STATUS = StagingModel(
    "stg_station_status",
    STATUS,
    read_entries,
    columns=(
        "system_id",
        "logical_date",
        "loaded_at",
        "feed_last_updated_at",
        "station_id",
        "num_bikes_available",
        "num_ebikes_available",
        "num_docks_available",
        "is_renting",
        "is_returning",
        "last_reported_at",
    ),
    tests=(not_null("station_id"),),
)

STG_INFORMATION = StagingModel(
    "stg_station_information",
    INFORMATION,
    read_newest_entries,
    columns=(
        "system_id",
        "feed_last_updated_at",
        "loaded_at",
        "station_id",
        "station_name",
        "short_name",
        "latitude",
        "longitude",
        "capacity",
        "region_id",
    ),
    tests=(not_null("station_id"), unique("station_id"), not_null("station_name")),
)

STAGING_MODELS = (STG_WEATHER, STG_STATUS, STG_INFORMATION)


def stg_weather(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Publish the view with one typed observation per raw weather document."""
    return STG_WEATHER.publish(Inputs(spark, data_dir), strict)


def stg_station_status(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Publish the view with one typed row per station in every status document."""
    return STG_STATUS.publish(Inputs(spark, data_dir), strict)


def stg_station_information(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Publish the view with one typed row per station in each system's latest station list."""
    return STG_INFORMATION.publish(Inputs(spark, data_dir), strict)
