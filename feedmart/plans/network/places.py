"""Listed stations with valid coordinates and their latest bike counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.geo import has_valid_coordinates
from feedmart.operators.ranking import greatest_per_key
from feedmart.plans.stations.listing import get_listed_stations
from feedmart.sources.inputs import Inputs

# Any number of stations may share a location. Distances are only computed between locations.
LOCATION_KEY = ["system_id", "place"]


def get_geolocated_stations(inputs: Inputs, *fields: str) -> DataFrame:
    """Return listed stations with valid coordinates, stored in the `place` struct."""
    stations = get_listed_stations(inputs, "latitude", "longitude", *fields).filter(
        has_valid_coordinates()
    )
    return stations.select(
        *STATION_KEYS, F.struct("latitude", "longitude").alias("place"), *fields
    )


def get_stations_with_bike_counts(inputs: Inputs, *fields: str) -> DataFrame:
    """Return geolocated stations with `bikes` from their latest status, or null if unknown."""
    order_cols = ["loaded_at", "last_reported_at", "num_bikes_available"]
    latest_status = greatest_per_key(
        inputs.status("station_id", *order_cols[1:]), STATION_KEYS, order_cols
    )
    bike_counts = latest_status.select(
        *STATION_KEYS, F.col("num_bikes_available").alias("bikes")
    )
    return get_geolocated_stations(inputs, *fields).join(
        bike_counts, STATION_KEYS, "left"
    )
