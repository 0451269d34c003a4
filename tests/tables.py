"""Test helpers for building small input tables and inspecting results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2026, 6, 1)
# One microsecond, expressed in minutes.
MICROSECOND_IN_MINUTES = 1 / 60e6
_TIME = pa.timestamp("us")
_ID = pa.int64()
_TEXT = pa.string()
_RAW_SCHEMA = pa.schema(
    {"system_id": _ID, "logical_date": _TIME, "loaded_at": _TIME, "raw_json": _TEXT}
)
_RESPONSES_SCHEMA = pa.schema(
    {
        "response_id": _ID,
        "system_id": _ID,
        "feed": _TEXT,
        "logical_date": _TEXT,
        "try_number": pa.int32(),
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "body": _TEXT,
    }
)
_RUNS_SCHEMA = pa.schema(
    {"run_id": _ID, "system_id": _ID, "started_at": _TIME, "run_state": _TEXT}
)
_TABLES = {
    "weather": ("weather_raw", _RAW_SCHEMA),
    "status": ("station_status_raw", _RAW_SCHEMA),
    "information": ("station_information_raw", _RAW_SCHEMA),
    "responses": ("feed_responses", _RESPONSES_SCHEMA),
    "runs": ("transform_runs", _RUNS_SCHEMA),
}


def write_tables(data_dir: str | Path, **tables: Sequence[tuple]) -> str:
    """Append a Parquet file to each input table in `data_dir`. Tables with no rows given get an empty file."""
    for alias, (table_name, schema) in _TABLES.items():
        path = Path(data_dir, f"{table_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(
            _to_arrow_table(tables.pop(alias, ()), schema), path / ".incoming"
        )
        (path / ".incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def create_df(
    spark: SparkSession, records: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(records) -> list[tuple]:
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def files(root_dir: str | Path) -> set[str]:
    """Return the relative paths of the Parquet part files under `root_dir`. A rewritten file gets a new name."""
    return {
        str(path.relative_to(root_dir))
        for path in Path(root_dir).rglob("part-*.parquet")
    }


def at(days: float = 0, hours: float = 0, minutes: float = 0) -> datetime:
    return START + timedelta(days=days, hours=hours, minutes=minutes)


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def raw(loaded_at: datetime | None, document: dict | None, system_id: int = 1) -> tuple:
    """Build a raw table row whose `logical_date` equals `loaded_at`."""
    return (
        system_id,
        loaded_at,
        loaded_at,
        None if document is None else json.dumps(document),
    )


def make_station_list(*entries: object) -> dict:
    return {
        "last_updated": to_epoch_seconds(START),
        "data": {"stations": list(entries)},
    }


def status(station_id: object, bikes: object, **other: object) -> dict:
    defaults = {
        "num_docks_available": 10,
        "is_renting": 1,
        "is_returning": 1,
        "last_reported": to_epoch_seconds(START),
    }
    return {"station_id": station_id, "num_bikes_available": bikes, **defaults, **other}


def readings(
    station_id: str, bikes_by_minute: dict[float, int | None], **other: object
) -> list[tuple]:
    """Build one raw status row for each of a station's bike counts."""
    entries = (
        (minutes, status(station_id, bikes, **other))
        for minutes, bikes in bikes_by_minute.items()
    )
    return [
        raw(at(minutes=minutes), make_station_list(entry)) for minutes, entry in entries
    ]


def listing(station_id: object, capacity: object = 20, **other: object) -> dict:
    return {
        "station_id": station_id,
        "name": f"Stop {station_id}",
        "lat": 10,
        "lon": 20,
        "capacity": capacity,
        **other,
    }


def make_observation(
    observed_at: datetime | None,
    temp: object = 15,
    condition: str = "Clear",
    **main: object,
) -> dict:
    dt_field = {} if observed_at is None else {"dt": to_epoch_seconds(observed_at)}
    return {
        **dt_field,
        "name": "Testville",
        "weather": [{"main": condition}],
        "main": {"temp": temp, **main},
    }


def make_response(
    response_id: int,
    feed: str,
    body: dict | str | None,
    due: str | None = "2026-06-01 00:00:00+00:00",
    http_status: int | None = 200,
    fetched_at: datetime = START,
) -> tuple:
    """Build a feed response row for the first attempt of a poll of system 1."""
    return (
        response_id,
        1,
        feed,
        due,
        1,
        fetched_at,
        http_status,
        json.dumps(body) if isinstance(body, dict) else body,
    )


def _to_arrow_table(records: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
