import inspect
from datetime import date
from pathlib import Path

import pytest

from feedmart.__main__ import JOB_OPTIONS, main
from feedmart.jobs import discover_jobs
from tests.tables import (
    at,
    listing,
    make_observation,
    raw,
    rows,
    make_station_list,
    status,
    write_tables,
)


def test_job_accepts_options_and_writes_output(spark, data, warehouse, tmp_path):
    write_tables(
        data,
        information=[raw(at(day), make_station_list(listing("a"))) for day in range(3)],
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "availability_daily_backfill",
            "--data",
            data,
            "--warehouse",
            warehouse,
            "--dates",
            "2026-06-02",
        ]
    )
    main(
        [
            "availability_daily_backfill",
            "--data",
            data,
            "--warehouse",
            warehouse,
            "--dates",
            "2026-06-03",
        ]
    )
    query = f"SELECT as_of_date FROM parquet.`{warehouse}/availability_daily`"
    main(["sql", query, "--data", data, "--output", output_path])
    assert rows(spark.read.parquet(output_path)) == [
        (date(2026, 6, 2),),
        (date(2026, 6, 3),),
    ]


def test_sql_reads_materialized_marts_or_computes_them_on_demand(
    spark, data, warehouse, capsys
):
    def query_bike_count(*options: str) -> str:
        capsys.readouterr()
        main(
            [
                "sql",
                "SELECT num_bikes_available FROM mart_station_availability",
                "--data",
                data,
                *options,
            ]
        )
        return capsys.readouterr().out.splitlines()[3].strip("| ")

    write_tables(data, information=[raw(at(), make_station_list(listing("a")))])
    write_tables(data, status=[raw(at(0), make_station_list(status("a", 3)))])
    main(["mart_station_availability", "--data", data, "--warehouse", warehouse])
    write_tables(data, status=[raw(at(1), make_station_list(status("a", 4)))])
    assert (query_bike_count("--warehouse", warehouse), query_bike_count()) == (
        "3",
        "4",
    )


def test_invalid_raw_value_fails_transform_unless_lenient(
    spark, data, warehouse, capsys
):
    no_stations = [raw(at(), make_station_list())]
    write_tables(
        data,
        weather=[raw(at(), make_observation(at(), "n/a"))],
        status=no_stations,
        information=no_stations,
    )
    main(["create_raw_tables", "--data", data, "--warehouse", warehouse])
    transform_args = [
        "triggered_transform_run",
        "--data",
        warehouse,
        "--warehouse",
        warehouse,
    ]
    with pytest.raises(Exception, match="Cannot read temp_c"):
        main(transform_args)
    main(["unconvertible_values", "--data", warehouse])
    assert "|temp_c    |n/a" in capsys.readouterr().out
    main([*transform_args, "--lenient"])
    assert "success" in capsys.readouterr().out


def test_every_job_parameter_has_cli_option():
    parameters = {
        name
        for job in discover_jobs().values()
        for name in inspect.signature(job).parameters
    }
    assert parameters == {"spark", "data_dir", *JOB_OPTIONS}


def test_every_job_is_listed_in_readme():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
