"""Test station lists, history and maps against hand-computed results."""

import math

from feedmart.functions.geo import EARTH_RADIUS_M
from feedmart.plans.network.neighbours import neighbour_station_correlation
from feedmart.plans.network.supply import (
    availability_map_grid,
    nearest_stations_with_bikes,
)
from feedmart.plans.stations.history import (
    station_history_versions,
    station_identity_chains,
    station_list_changes,
)
from feedmart.plans.stations.listing import (
    newest_snapshot_overall,
    region_availability_rollup,
    station_reconciliation,
)
from tests.tables import (
    at,
    listing,
    raw,
    readings,
    rows,
    make_station_list,
    status,
    write_tables,
)

SNAPSHOTS = [
    raw(at(0), make_station_list(listing("a", 20, region_id=5.0))),
    raw(
        at(1),
        make_station_list(
            listing("a", 99),
            listing("a", "20", region_id=5.0, note="unread"),
            listing(None),
        ),
    ),
    raw(at(2), make_station_list(listing("a", None, name="stop a", region_id=5.0))),
    raw(at(3), make_station_list(listing("a"))),
    raw(at(3), None),
    raw(at(4), make_station_list(listing("a"))),
    raw(None, make_station_list(listing("b"))),
]


def make_listing_north_of_origin(station_id: str, distance_m: float) -> dict:
    return listing(station_id, lat=math.degrees(distance_m / EARTH_RADIUS_M))


def write_fleet(data: str, listings: list[dict], **bikes: int | None) -> str:
    status_payload = make_station_list(*(status(*pair) for pair in bikes.items()))
    return write_tables(
        data,
        information=[raw(at(), make_station_list(*listings))],
        status=[raw(at(), status_payload)],
    )


def test_latest_snapshot_prefers_null_timestamp_then_highest_system_id(spark, data):
    payload = make_station_list(listing("a"), listing(None, name=None), listing("a"))
    null_timestamp_rows = [raw(None, payload, system_id) for system_id in (1, 2, 2)]
    write_tables(
        data,
        information=[raw(at(9), make_station_list(listing("z"))), *null_timestamp_rows],
    )
    expected = [
        (0, 2, None, "a", "Stop a", 20),
        (1, 2, None, None, None, 20),
        (2, 2, None, "a", "Stop a", 20),
    ]
    assert rows(newest_snapshot_overall(spark, data)) == expected


def test_reconciliation_pairs_unmatched_ids_ignoring_spaces_and_ascii_case(spark, data):
    write_fleet(data, list(map(listing, ["a", "a", " B ", "É"])), a=1, b=1, B=1, é=1)
    assert [row[1:] for row in rows(station_reconciliation(spark, data))] == [
        (" B ", "listed_only", 1, 0, "B"),
        ("B", "status_only", 0, 1, " B "),
        ("a", "both", 2, 1, None),
        ("b", "status_only", 0, 1, " B "),
        ("É", "listed_only", 1, 0, None),
        ("é", "status_only", 0, 1, None),
    ]


def test_version_closes_when_typed_value_changes_or_station_is_missing(spark, data):
    versions_df = station_history_versions(
        spark, write_tables(data, information=SNAPSHOTS)
    )
    expected = [(1, at(0), at(2), 20), (2, at(2), at(3), None), (3, at(4), None, 20)]
    assert (
        rows(versions_df, "version_number", "valid_from", "valid_to", "capacity")
        == expected
    )


def test_list_changes_report_changed_fields(spark, data):
    assert [
        row[2:]
        for row in rows(
            station_list_changes(spark, write_tables(data, information=SNAPSHOTS))
        )
    ] == [
        (at(0), "added", None),
        (at(2), "changed", "capacity,station_name"),
        (at(3), "removed", None),
        (at(4), "added", None),
    ]


def test_identity_chains_match_on_short_name_or_location_ignoring_placeholders(
    spark, data
):
    placeholders = (
        listing(station_id, lat=0, lon=0, short_name="") for station_id in "pq"
    )
    snapshots = [
        raw(
            at(0), make_station_list(listing("z", lat=1, short_name="7"), *placeholders)
        ),
        raw(at(1), make_station_list(listing("m", lat=2, short_name="7"))),
        raw(None, make_station_list(listing("a", lat=2))),
    ]
    assert [
        row[1:]
        for row in rows(
            station_identity_chains(spark, write_tables(data, information=snapshots))
        )
    ] == [
        ("a", None, "z", 3),
        ("m", at(1), "z", 3),
        ("p", at(0), "p", 1),
        ("q", at(0), "q", 1),
        ("z", at(0), "z", 3),
    ]


def test_rollup_distinguishes_null_region_from_subtotal(spark, data):
    write_fleet(
        data,
        [listing("a", 16, region_id=1), listing("b", None), listing("c", 0)],
        a=1,
        b=2,
        unlisted=9,
    )
    assert rows(region_availability_rollup(spark, data)) == [
        ("all", None, None, 3, 16, 3, 20, 18.8),
        ("region", 1, "1", 1, 16, 1, 10, 6.3),
        ("region", 1, None, 2, 0, 2, 10, None),
        ("system", 1, None, 3, 16, 3, 20, 18.8),
    ]


def test_nearest_stations_rank_by_rounded_distance_then_id(spark, data):
    offsets_m = {"empty": 0, "d": 1.6, "c": 2, "b": 2.2, "a": -2.4, "unknown": 1}
    offsets_m |= {"far": 9000, "in": 10_000.4, "out": 7999.4}
    bikes = dict.fromkeys(offsets_m, 1) | {"empty": 0, "far": -1, "unknown": None}
    write_fleet(
        data,
        [make_listing_north_of_origin(*pair) for pair in offsets_m.items()],
        **bikes,
    )
    expected = [
        ("empty", 1, "a", 2),
        ("empty", 2, "b", 2),
        ("empty", 3, "c", 2),
        ("far", 1, "in", 1000),
    ]
    assert [
        row[1:5] for row in rows(nearest_stations_with_bikes(spark, data))
    ] == expected


def test_map_grid_rounds_to_microdegrees_before_flooring_to_cells(spark, data):
    listings = [
        listing("a", lat=0.0099996, lon=-0.001),
        listing("b", None, lat=0.009, lon=-0.01),
        listing("c", lat=91),
    ]
    assert rows(
        availability_map_grid(spark, write_fleet(data, listings, a=0, c=5))
    ) == [
        (10_000, 0, -1, 1, 0, 0, 0),
        (10_000, 1, -1, 1, 20, 0, 1),
        (100_000, 0, -1, 2, 20, 0, 1),
        (1_000_000, 0, -1, 2, 20, 0, 1),
    ]


def test_neighbour_correlation_requires_six_overlapping_hours_and_nonzero_variance(
    spark, data
):
    offsets_m = {
        "a": 0,
        "opposite": 499.9,
        "constant": -100,
        "brief": 1,
        "beyond": 1000,
    }
    series = {
        "a": range(6),
        "opposite": range(6, 0, -1),
        "constant": [3] * 6,
        "brief": range(5),
        "beyond": range(6),
    }
    history = [
        row
        for name, counts in series.items()
        for row in readings(name, dict(zip(range(0, 360, 60), counts)))
    ]
    write_tables(
        write_fleet(
            data, [make_listing_north_of_origin(*pair) for pair in offsets_m.items()]
        ),
        status=history,
    )
    expected = [(1, "a", "constant", 6, None), (1, "a", "opposite", 6, -1)]
    assert rows(neighbour_station_correlation(spark, data)) == expected
