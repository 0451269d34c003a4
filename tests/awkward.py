"""Small synthetic tables with a high rate of edge cases.

Timestamps are coarse-grained, so ties and gaps exactly equal to a threshold are frequent. Any value may be
missing, null or loosely typed, and the malformed response bodies are corrupted on purpose for the tests.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

from tests.tables import START, at, to_epoch_seconds

STATION_IDS = ["a", "A", " a ", "b", "c", "", 72, "é", "￮", "\U0001f6b2"]
# One system spans the antimeridian, one is near the north pole and one is centred on (0, 0).
SYSTEM_CENTRES = {
    1: (48.0, 11.0),
    2: (-17.0, 180.0),
    -3: (89.996, 40.0),
    700: (0.0, 0.0),
}
# These systems pass the data tests, so that marts are built for them.
CLEAN_SYSTEM_IDS = {2, 700}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table."""
    rng = random.Random(seed)
    tables = {
        "weather": [],
        "status": [],
        "information": [],
        "responses": [],
        "runs": [],
    }
    for system_id in SYSTEM_CENTRES:
        generator = _SystemDataGenerator(system_id, rng)
        tables["weather"] += generator.history(
            generator.weather, [0, 30, 60, 60, 60, 60, 120, 180, 360, 365]
        )
        tables["status"] += generator.history(
            generator.status, [0, 5, *[15] * 14, 20, 20, 30, 35, 400]
        )
        tables["information"] += generator.history(
            generator.information, [0, 5, 180, 360, 720, 1440]
        )
        tables["responses"] += generator.responses()
        tables["runs"] += [
            (system_id, at(hours=rng.randrange(40)), state)
            for state in ("success", "failed")
        ]
    tables["weather"].append((5, None, None, None))
    tables["runs"] += [
        (1, None, "queued"),
        (2, at(9), "running"),
        (6, at(1), "success"),
    ]
    for name in ("responses", "runs"):
        tables[name] = [
            (row_id, *row)
            for row_id, row in enumerate(rng.sample(tables[name], len(tables[name])))
        ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


class _SystemDataGenerator:
    def __init__(self, system_id: int, rng: random.Random):
        self.system_id = system_id
        self.dice = rng
        self.tidy = system_id in CLEAN_SYSTEM_IDS
        self.unconvertible = []
        self.bikes = dict.fromkeys([*STATION_IDS, "unlisted", "d"], 5)
        self.listed = {
            station_id: self.attributes()
            for station_id in [*STATION_IDS, "silent", "D "]
        }
        self.updated = START

    def history(
        self, make_payload: Callable[[datetime], object], interval_minutes: list[int]
    ) -> Iterator[tuple]:
        due = START
        while (due := due + timedelta(minutes=self.dice.choice(interval_minutes))) < at(
            3
        ):
            loaded_at = due + timedelta(
                seconds=self.rarely(0, -1.5, 0.000001, 300, 301, 30 * 3600, chance=0.1)
            )
            text = self.text(make_payload(due))
            if not self.tidy:
                text = self.rarely(text, None, "[]", '{"error": "down"}')
            if self.system_id == -3:
                loaded_at = self.rarely(loaded_at, None)
            row = self.system_id, self.rarely(due, None), loaded_at, text
            yield from self.rarely(
                [row],
                [row, row],
                [row, (*row[:2], due + timedelta(minutes=5), text)],
                chance=0.1,
            )

    def responses(self) -> Iterator[tuple]:
        self.unconvertible = ["n/a", "12,5", " 7", "", {"value": 3}, [3], 1e30]
        feeds = {
            "weather": self.weather,
            "station_status": self.status,
            "station_information": self.information,
        }
        for feed, make_payload in feeds.items():
            for due in [
                at(hours=1),
                at(hours=6),
                *(at(3, hours=hour) for hour in range(6)),
            ]:
                tz = timezone(
                    timedelta(minutes=self.dice.choice([0, 0, -240, -30, 330]))
                )
                due_text = str(due.replace(tzinfo=timezone.utc).astimezone(tz))
                due_text = self.rarely(
                    due_text,
                    None,
                    "None",
                    str(due),
                    "2026-02-30 00:00:00+00:00",
                    chance=0.15,
                )
                for try_number in range(1, self.dice.randint(2, 4)):
                    text = self.text(make_payload(due))
                    invalid = [
                        None,
                        "",
                        " \t\r\n",
                        text[:-9],
                        f"{text} x",
                        text * 2,
                        "<html>",
                        '{"a":[{"b":1,"b":2}]}',
                    ]
                    fetched_at = due + timedelta(minutes=self.dice.choice([0, 5, 10]))
                    http_status = self.rarely(
                        200, None, 199, 304, 399, 400, 503, chance=0.2
                    )
                    body = self.rarely(text, *invalid, chance=0.25)
                    yield self.system_id, feed, due_text, try_number, fetched_at, http_status, body

    def weather(self, due: datetime) -> dict:
        observed_at = to_epoch_seconds(
            due - timedelta(minutes=self.dice.choice([0, 0, 0, 7, 60, 2880]))
        )
        conditions = self.dice.choices(
            ["Clear", "Rain", "RAIN", "snow", " Mist", None], k=self.dice.randrange(4)
        )
        temp = self.rarely(
            self.dice.choice([10.1, 10.2, 12.25, 20.1]), -0.05, 285.4, -25, chance=0.15
        )
        main = {
            "temp": temp,
            "temp_min": temp - 1,
            "temp_max": temp + 1,
            "humidity": self.dice.randrange(60, 64),
        }
        return {
            "dt": observed_at if self.tidy else self.rarely(observed_at, None),
            "name": "Testville",
            "timezone": 1800 * (self.system_id % 7 - 3),
            "weather": [
                {"main": condition, "description": "made up"}
                for condition in conditions
            ],
            "main": self.loosely(
                {
                    **main,
                    "feels_like": temp,
                    "pressure": self.dice.randrange(1000, 1003),
                }
            ),
            "wind": self.rarely(
                self.loosely({"speed": self.dice.randrange(90) / 10, "deg": 200}),
                None,
                "calm",
            ),
        }

    def status(self, due: datetime) -> dict:
        self.updated = due if self.dice.random() < 0.5 else self.updated
        entries = []
        for station_id, bikes in self.bikes.items():
            if station_id == "c" and due > at(2):
                continue
            self.bikes[station_id] = bikes = self.rarely(
                bikes, 0, 0, -1, 1, 2, 3, 8, 10, 16, 24, chance=0.3
            )
            reported_at = to_epoch_seconds(due) + {
                "b": -7200,
                "é": 600,
                "": -to_epoch_seconds(due),
            }.get(station_id, 0)
            counts = {
                "num_bikes_available": bikes,
                "num_ebikes_available": 1,
                "num_docks_available": 16 - bikes,
            }
            flags = {"is_renting": self.rarely(1, 0, 2, True, False), "is_returning": 1}
            entries.append(
                {
                    "station_id": station_id,
                    **self.loosely({**counts, "last_reported": reported_at}),
                    **flags,
                }
            )
        entries += self.rarely(
            [],
            [{**entries[0], "num_bikes_available": 3, "last_reported": None}],
            chance=0.1,
        )
        return {
            "last_updated": to_epoch_seconds(self.updated),
            "data": {"stations": self.untidily(entries)},
        }

    def information(self, due: datetime) -> dict:
        for attributes in self.listed.values():
            attributes.update(
                (name, value)
                for name, value in self.attributes().items()
                if self.dice.random() < 0.05
            )
        entries = [
            {"station_id": station_id, **attributes}
            for station_id, attributes in self.listed.items()
        ]
        if not self.tidy:
            entries += self.rarely(
                [], [{"station_id": "a", **self.attributes(), "name": None}], chance=0.5
            )
        return {
            "last_updated": to_epoch_seconds(due),
            "data": {"stations": self.untidily(entries)},
        }

    def attributes(self) -> dict:
        centre = SYSTEM_CENTRES[self.system_id]
        latitude, longitude = (
            round(degrees + 0.002 * self.dice.randint(-3, 3), 6) for degrees in centre
        )
        coordinates = {
            "lat": latitude,
            "lon": longitude if longitude <= 180 else round(longitude - 360, 6),
        }
        return {
            "name": self.dice.choice(["Main St", "main st ", "Straße", ""]),
            "short_name": self.rarely(
                str(self.dice.randrange(60)), None, "", chance=0.3
            ),
            "region_id": self.dice.choice(["1", 2, None]),
            **self.loosely(
                {**coordinates, "capacity": self.dice.choice([0, 7, 16, 16, 40])}
            ),
        }

    def untidily(self, entries: list[dict]) -> object:
        sampled = [entry for entry in entries if self.dice.random() > 0.05]
        if self.tidy:
            return sampled
        return self.rarely(
            sampled,
            [],
            None,
            {},
            [{}, *sampled, None, 7, {"STATION_ID": "a"}],
            chance=0.08,
        )

    def loosely(self, numeric_fields: dict) -> dict:
        sampled = (item for item in numeric_fields.items() if self.dice.random() > 0.01)
        return {
            name: self.rarely(value, None, str(value), value + 0.5, *self.unconvertible)
            for name, value in sampled
        }

    def text(self, payload: object) -> str:
        return json.dumps(
            payload, indent=self.rarely(None, 2), ensure_ascii=self.dice.random() < 0.5
        )

    def rarely(self, default, *alternatives, chance: float = 0.04):
        return (
            self.dice.choice(alternatives) if self.dice.random() < chance else default
        )
