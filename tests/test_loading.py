import json
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, INFORMATION, WEATHER
from feedmart.plans.loading.archive import archive_raw_history
from feedmart.plans.loading.loads import (
    create_raw_tables,
    load_weather_raw,
)
from feedmart.plans.loading.quarantine import (
    lenient_status_staging,
    quarantine_responses,
)
from feedmart.plans.loading.upkeep import compact_raw_status, first_copies, upsert_polls
from feedmart.plans.models.marts import mart_station_availability
from feedmart.sources.inputs import Inputs
from feedmart.sources.raw_tables import RawTable
from feedmart.sources.responses import select_accepted_responses, validate_responses
from feedmart.sources.warehouse import Table, Warehouse
from feedmart.streaming.ingest import load_landed_json_files, load_landing_folder
from tests.tables import (
    at,
    files,
    listing,
    make_observation,
    raw,
    make_response,
    rows,
    make_station_list,
    status,
    write_tables,
)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def test_loads_append_to_history_and_are_idempotent(spark, data, warehouse):
    document = {"unread": [1, {"x": None}]}
    write_tables(
        data,
        weather=[raw(at(), document)] * 2,
        responses=[make_response(1, "weather", document)],
    )
    initial_counts = rows(create_raw_tables(spark, data, warehouse))
    files_before = files(warehouse)
    assert (
        rows(create_raw_tables(spark, data, warehouse)) == initial_counts
        and files(warehouse) == files_before
    )

    for load_id in ("monday", "tuesday", "tuesday"):
        assert load_weather_raw(spark, data, warehouse, load_id).count() == 1
    table = RawTable(Warehouse(spark, warehouse), WEATHER)
    assert [
        json.loads(text) for (text,) in rows(table.read().select(F.to_json("raw_json")))
    ] == [document] * 4
    assert rows(table.signals(), "load_id", "documents") == [
        ("history", 2),
        ("monday", 1),
        ("tuesday", 1),
    ]


def test_raw_table_is_recovered_when_missing_from_catalog(spark, data, warehouse):
    create_raw_tables(
        spark, write_tables(data, weather=[raw(at(), {}), raw(None, None)]), warehouse
    )
    spark.sql(f"DROP TABLE {RawTable(Warehouse(spark, warehouse), WEATHER).name}")
    assert rows(RawTable(Warehouse(spark, warehouse), WEATHER).read(), "loaded_at") == [
        (at(),),
        (None,),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_only_weather_table_defaults_loaded_at_to_current_time(spark, warehouse, feed):
    table = RawTable(Warehouse(spark, warehouse), feed)
    started_at = now()
    spark.sql(
        f"INSERT INTO {table.name} (system_id, raw_json, load_id) SELECT 1, parse_json('[]'), 'manual'"
    )
    [(loaded_at,)] = rows(table.read(), "loaded_at")
    assert (started_at <= loaded_at <= now()) if feed is WEATHER else loaded_at is None


def test_failed_load_writes_no_rows_or_signals(spark, data, warehouse):
    write_tables(data, responses=[make_response(1, "weather", make_observation(at()))])
    documents_df = select_accepted_responses(
        validate_responses(Inputs(spark, data).responses())
    )
    table = RawTable(Warehouse(spark, warehouse), WEATHER)
    with pytest.raises(Exception, match="disk full"):
        table.load(
            documents_df.withColumn(
                "system_id", F.raise_error("disk full").cast("bigint")
            ),
            "monday",
        )
    assert table.read().isEmpty() and table.signals().isEmpty()
    table.load(documents_df, "monday")
    assert table.read().count() == table.signals().count() == 1


def test_every_response_is_accepted_or_quarantined_unmodified(spark, data):
    # The bodies are corrupted on purpose for this test.
    responses = [
        make_response(1, "weather", "<html> ", due="None", http_status=None),
        make_response(2, "weather", "<html> ", due="None"),
        make_response(3, "weather", '{"a": 1}\n{"a": 2}'),
        make_response(4, "weather", " \n", http_status=399),
        make_response(5, "station_status", "[1]"),
    ]
    quarantine_responses(spark, write_tables(data, responses=responses))
    assert rows(
        spark.table("quarantined_responses"), "response_id", "reason", "body"
    ) == [
        (1, "fetch_failed", "<html> "),
        (2, "bad_logical_date", "<html> "),
        (3, "malformed_json", '{"a": 1}\n{"a": 2}'),
    ]
    assert rows(spark.table("accepted_responses"), "response_id") == [(4,), (5,)]


def test_quarantine_does_not_cache_response_bodies(spark, data, write_plans):
    write_tables(
        data,
        responses=[
            make_response(1, "weather", {}),
            make_response(2, "weather", {}, http_status=500),
        ],
    )
    assert rows(quarantine_responses(spark, data), "response_id") == [(2,)]
    assert len(write_plans) == 2 and not any(
        "InMemoryRelation" in plan for plan in write_plans
    )


def test_lenient_staging_keeps_invalid_entries_and_quarantines_their_json(spark, data):
    valid = status("a", "7", is_renting=None)
    invalid = status("b", "12,5", is_renting=[1], note="unread")
    write_tables(
        data,
        responses=[
            make_response(1, "station_status", make_station_list(valid, invalid))
        ],
    )
    assert rows(
        lenient_status_staging(spark, data),
        "num_bikes_available",
        "num_docks_available",
        "bad_fields",
    ) == [
        (7, 10, ""),
        (None, 10, "is_renting,num_bikes_available"),
    ]
    assert [
        json.loads(text)
        for (text,) in rows(spark.table("quarantined_status_entries"), "entry_json")
    ] == [invalid]


def test_landed_files_preserve_exact_body_and_are_loaded_once(spark, data, warehouse):
    body = (
        json.dumps(
            make_station_list(listing("a", name="Straße")), indent=1, ensure_ascii=False
        )
        + "\r\n"
    )
    write_tables(data, responses=[make_response(1, "station_information", body)])
    load_landed_json_files(spark, data, warehouse)
    landing_dir = Path(warehouse, "landing", "station_information")
    assert (landing_dir / "system-1" / "response-1.json").read_bytes() == body.encode()

    (landing_dir / "system-1" / "response-2.json").write_text(body[:20])
    assert rows(load_landing_folder(Warehouse(spark, warehouse), str(landing_dir))) == [
        (1, 1, len(body.encode()), True, 1, "Straße"),
        (2, 1, 20, False, None, None),
    ]
    assert RawTable(Warehouse(spark, warehouse), INFORMATION).read().count() == 1


def test_upsert_updates_polls_only_from_newer_responses_and_is_idempotent(
    spark, data, warehouse
):
    history = [raw(at(day), {"v": "stored"}) for day in (0, 1, 5)]
    responses = [
        make_response(
            day, "weather", {"v": "new"}, f"{at(day)}+00:00", fetched_at=at(1)
        )
        for day in (0, 1, 2)
    ]
    write_tables(data, weather=history, responses=responses)
    unaffected_partition_files = []
    for _ in range(2):
        upsert_polls(spark, data, warehouse)
        assert rows(
            spark.sql(
                "SELECT logical_date, get_json_object(raw_json, '$.v'), merge_action FROM polls"
            )
        ) == [
            (at(0), "new", "updated"),
            (at(1), "stored", "kept"),
            (at(2), "new", "inserted"),
            (at(5), "stored", "kept"),
        ]
        unaffected_partition_files.append(
            files(Path(warehouse, "polls", "due_date=2026-06-06"))
        )
    assert unaffected_partition_files[0] == unaffected_partition_files[1] != set()


def test_compaction_keeps_first_duplicate_and_can_rewrite_one_partition(
    spark, data, warehouse
):
    loads = [
        (at(0), "{}"),
        (at(1), "{}"),
        (None, "{}"),
        (at(1), "{ }"),
        (at(2), None),
        (at(2), None),
    ]
    write_tables(data, status=[(1, None, *load) for load in loads])
    expected = [(at(0), "{}"), (at(1), "{ }"), (at(2), None)]
    compact_raw_status(spark, data, warehouse)
    assert (
        rows(
            first_copies(spark.table("station_status_compacted")),
            "loaded_at",
            "raw_json",
        )
        == expected
    )

    files_before = files(warehouse)
    compact_raw_status(spark, data, warehouse, dates=[date(2026, 6, 2)])
    assert (
        rows(spark.table("station_status_compacted"), "loaded_at", "raw_json")
        == expected
    )
    assert {Path(name).parent.name for name in files(warehouse) ^ files_before} == {
        "load_date=2026-06-02"
    }


def test_archiving_preserves_availability_and_is_restartable_and_idempotent(
    spark, data, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    superseded = [
        raw(at(0), make_station_list(status("a", 1), status("gone", 1))),
        raw(at(1), make_station_list(status("a", 2), {})),
    ]
    pinned = [raw(at(1), make_station_list(status("gone", 2)))] * 2
    statuses = [*superseded, *pinned, raw(at(2), make_station_list(status("a", 3)))]
    information = [
        raw(at(0), None),
        raw(at(0), None),
        raw(at(1), make_station_list(listing("a"), listing("gone"))),
    ]
    write_tables(data, status=statuses, information=information)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "replace", simulate_crash)
        archive_raw_history(spark, data, warehouse)

    archived_bytes = sum(len(row[3]) for row in superseded)
    expected = [
        ("station_information", 1, 0, 1, 2, 0),
        ("station_status", 1, 1, 2, 2, archived_bytes),
    ]
    for input_dir in (data, f"{warehouse}/live"):
        assert rows(archive_raw_history(spark, input_dir, warehouse)) == expected
    assert rows(mart_station_availability(spark, f"{warehouse}/live")) == rows(
        mart_station_availability(spark, data)
    )
