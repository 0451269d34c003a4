"""Tests that JSON values are parsed into typed columns by the same rules for string and VARIANT documents."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedmart.feeds import STATUS, WEATHER
from feedmart.functions.json_values import is_blank, is_single_json_value
from feedmart.sources.documents import (
    as_text,
    as_variant,
    entry_count,
    read_documents,
    read_entries,
    filter_suspect_documents,
)
from tests.tables import create_df, rows

# JSON text and its expected float, integer and boolean values.
NUMERIC_CASES = [
    ("1", 1.0, 1, True),
    ("2", 2.0, 2, False),
    ("7.5", 7.5, 8, False),
    ("-5.5", -5.5, -6, False),
    ("0.5", 0.5, 1, True),
    ("1.49", 1.49, 1, True),
    ("1e2", 100.0, 100, False),
    ('"7"', 7.0, 7, False),
    ('"-2.5"', -2.5, -3, False),
    ("true", 1.0, 1, True),
    ("false", 0.0, 0, False),
    ("9007199254740993", 9007199254740992.0, 9007199254740993, False),
    ("null", None, None, None),
]
INVALID_NUMERIC_VALUES = [
    '"n/a"',
    '"12,5"',
    '""',
    '" 7"',
    '"7\\n"',
    '"7d"',
    '"NaN"',
    '"Infinity"',
    '"true"',
    "[7]",
    "{}",
    "1e999",
]


@pytest.fixture(params=[as_text, as_variant])
def documents(spark, request):
    return lambda *texts: request.param(
        create_df(spark, list(enumerate(texts)), "id int, raw_json string")
    )


def weather_with(value: str) -> str:
    return f'{{"name": "kept", "main": {{"temp": {value}, "humidity": {value}}}}}'


def stations(entries: str) -> str:
    return f'{{"data": {{"stations": {entries}}}}}'


@pytest.mark.parametrize("strict", [False, True])
def test_numeric_fields_accept_quoted_fractional_and_boolean_values(documents, strict):
    weather_df = documents(*(weather_with(text) for text, *_ in NUMERIC_CASES))
    status_df = documents(
        *(stations(f'[{{"is_renting": {text}}}]') for text, *_ in NUMERIC_CASES)
    )
    parsed_df = read_documents(
        weather_df, WEATHER, ["temp_c", "humidity_pct"], strict
    ).join(
        read_entries(status_df, STATUS, ["is_renting"], strict).drop("entry_position"),
        "id",
    )
    assert rows(parsed_df) == [
        (index, *values) for index, (_, *values) in enumerate(NUMERIC_CASES)
    ]


def test_unconvertible_value_becomes_null_without_affecting_other_fields(documents):
    parsed_df = read_documents(
        documents(*map(weather_with, INVALID_NUMERIC_VALUES)),
        WEATHER,
        ["city_name", "temp_c", "humidity_pct"],
    )
    assert rows(parsed_df.drop("id")) == [("kept", None, None)] * len(
        INVALID_NUMERIC_VALUES
    )


@pytest.mark.parametrize(
    "document, field",
    [
        ('{"main": {"temp": "n/a"}}', "temp_c"),
        ('{"main": {"temp": 1e999}}', "temp_c"),
        ('{"visibility": [7]}', "visibility_m"),
        ('{"visibility": 9223372036854775808}', "visibility_m"),
        ('{"dt": 1780000000000000}', "observed_at"),
    ],
)
def test_strict_mode_raises_with_field_name(documents, document, field):
    with pytest.raises(SparkRuntimeException, match=f"Cannot read {field}"):
        read_documents(documents(document), WEATHER, [field], strict=True).collect()
    with pytest.raises(SparkRuntimeException, match=f"Cannot read {field}"):
        read_documents(documents(document), WEATHER, [field], strict=True).drop(
            field
        ).collect()
    assert rows(
        filter_suspect_documents(documents(document, '{"dt": 1780272000}'), WEATHER),
        "id",
    ) == [(0,)]


def test_timestamps_are_parsed_as_utc_epoch_seconds(documents):
    texts = ['{"dt": 1780272000}', '{"dt": "0"}', '{"dt": -0.5}', '{"dt": 1e18}']
    expected = [
        datetime(2026, 6, 1),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    assert rows(read_documents(documents(*texts), WEATHER, ["observed_at"])) == list(
        enumerate(expected)
    )


def test_string_fields_preserve_strings_and_serialize_other_values_as_json(documents):
    cases = {
        '" A\\u00e9 "': " Aé ",
        '""': "",
        "72": "72",
        "true": "true",
        '{"a": [1]}': '{"a":[1]}',
        "null": None,
    }
    parsed_df = read_documents(
        documents(*(f'{{"name": {value}}}' for value in cases)), WEATHER, ["city_name"]
    )
    assert rows(parsed_df) == list(enumerate(cases.values()))


def test_number_formatting_is_independent_of_other_fields(documents):
    cases = {
        "5.0": "5.0",
        "-5.00": "-5.0",
        "5": "5",
        "1e2": "100.0",
        "5.50": "5.5",
        "0.00001": "1.0E-5",
    }
    cases |= {
        '"5.0"': "5.0",
        '"a \\" 5.0, 6.0]"': 'a " 5.0, 6.0]',
        "[1.0,2.0]": "[1.0,2.0]",
    }
    texts = [
        f'{{"name": {value}, "visibility": {visibility}}}'
        for value in cases
        for visibility in ("7", '"7"', "7.0")
    ]
    for raw_df in (documents(*texts), as_text(documents(*texts))):
        parsed_rows = rows(
            read_documents(raw_df, WEATHER, ["city_name", "visibility_m"])
        )
        assert [row[1:] for row in parsed_rows] == [
            (text, 7) for text in cases.values() for _ in range(3)
        ]


def test_missing_or_mismatched_path_is_null_even_in_strict_mode(documents):
    texts = [
        None,
        "null",
        "7",
        '[{"main": {"temp": 1}}]',
        '{"Main": {"temp": 1}}',
        '{"main": 1, "weather": []}',
    ]
    texts += [
        '{"weather": {"main": "Rain"}}',
        '{"weather": [null, {"main": "Rain"}]}',
        '{"main": {"temp": 1',
    ]
    parsed_df = read_documents(
        documents(*texts), WEATHER, ["temp_c", "weather_main"], strict=True
    )
    assert rows(parsed_df.drop("id")) == [(None, None)] * len(texts)


def test_read_entries_explodes_arrays_and_skips_non_arrays(documents):
    station_lists = [
        '[{"station_id": "a"}, {}, null, 7, {"station_id": "a"}]',
        "[]",
        "null",
        '{"station_id": "a"}',
    ]
    raw_df = documents(*map(stations, station_lists), "{}", None)
    entries = [(0, 0, "a"), (0, 1, None), (0, 2, None), (0, 3, None), (0, 4, "a")]
    assert rows(read_entries(raw_df, STATUS, ["station_id"], strict=True)) == entries
    assert rows(as_variant(raw_df).select("id", entry_count())) == list(
        enumerate([5, 0, 0, 0, 0, 0])
    )


def test_body_must_be_exactly_one_json_value(spark):
    valid = [
        '{"a": 1}',
        ' {\n"a"\t: [1, 2] }\r\n',
        "7",
        '"text"',
        "null",
        '{"a": 1, "A": 2}',
    ]
    # Deliberately malformed for this test.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "1] [2",
        "{'a': 1}",
        '[{"a": 1, "a": 2}]',
        "<p>",
        "NaN",
        "",
    ]
    bodies_df = create_df(spark, [(text,) for text in valid + invalid], "body string")
    assert rows(bodies_df.filter(is_single_json_value(F.col("body")))) == [
        (text,) for text in sorted(valid)
    ]


def test_only_spaces_tabs_and_line_breaks_are_blank(spark):
    bodies_df = create_df(
        spark,
        [(None,), ("",), (" \t\r\n",), ("\f",), ("\u00a0",), (" x",)],
        "body string",
    )
    assert rows(bodies_df.filter(is_blank(F.col("body")))) == [
        ("",),
        (" \t\r\n",),
        (None,),
    ]
