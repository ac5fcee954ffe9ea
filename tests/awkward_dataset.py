"""A small synthetic dataset with frequent ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from haulmetry.schemas import MEASURE_FIELDS, SENSOR_FIELDS, TABLE_SCHEMAS
from tests.builders import DAY, INF, NAN, START_TIME, make_arrow_table, timestamp_at

TRUCK_IDS = [0, 0, 0, 0, -5, -5, 7, 11, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMESTAMPS = [
    "",
    ' x,"y\n',
    "2024-02-30 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59.999999",
]
EXTRA_DUMP_LINES = [
    "Accelerometer Sensor:",
    " a Gyroscope Sensor: b",
    "\tOrientation Sensor:",
    "",
    "max: 3",
]
DUMP_TOKENS = [
    "1.5",
    "-3",
    "9.",
    "+1.2e-3",
    ".5",
    "1e999",
    "NaN",
    "",
    "1 x",
    "0",
    "2\r",
]


class EdgeCaseDataset:
    """Generates the rows of every table from a single random seed."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.offsets: Counter[int] = Counter()

    def write(self, folder: Path) -> None:
        """Write each table, in random row order, as a directory of three Parquet files."""
        history = [
            (row_id, self.truck(), self.second(), *self.measures())
            for row_id in self.ids(1500)
        ]
        updates = [
            self.update(update_id, self.pick(*history)) for update_id in self.ids(300)
        ]
        steps = [self.step(step_id) for step_id in self.ids(1500)]
        messages = [self.message(self.pick(*history)) for _ in range(1500)]
        dumps = [
            (self.maybe(self.pick(1, 1, 2, -3)), self.second(), self.maybe(self.dump()))
            for _ in range(800)
        ]
        samples = [self.orientation(sample_no) for sample_no in self.ids(600)]
        tables = {
            "truck_history": history,
            "reading_updates": updates + updates[:40] + updates[:1] * 150,
            "trip_steps": steps + steps[:99] + steps[:1] * 800,
            "truck_messages": messages
            + [(*self.log_position(), *retried[2:]) for retried in messages[:400]],
            "phone_messages": [
                self.phone_message(self.pick(*messages)[3]) for _ in range(500)
            ],
            "sensor_dumps": dumps + dumps[:99],
            "orientation_log": samples + samples[:50],
            "labelled_readings": [
                (*row, self.maybe(self.pick(0.0, 1.0, 2.0, NAN))) for row in history
            ],
        }
        for name, rows in tables.items():
            self.chance.shuffle(rows)
            (folder / f"{name}.parquet").mkdir()
            for part in range(3):
                pq.write_table(
                    make_arrow_table(TABLE_SCHEMAS[name], rows[part::3]),
                    folder / f"{name}.parquet/{part}.parquet",
                )

    def pick(self, *choices):
        return self.chance.choice(choices)

    def maybe(self, value):
        return None if self.chance.random() < 0.04 else value

    def ids(self, count: int) -> list[int]:
        return self.chance.sample(range(-(10**6), 10**6), count)

    def truck(self) -> int | None:
        return self.maybe(self.pick(*TRUCK_IDS, self.chance.randrange(20, 60)))

    def second(self) -> datetime | None:
        """Return a random whole-second timestamp, or occasionally None.

        Values are often exactly a minute, half an hour or an hour apart, and some are near the Unix epoch.
        """
        base = self.pick(*[0] * 9, -START_TIME.timestamp())
        interval = self.pick(60, 900, 1800, 1801, 3600)
        return self.maybe(
            timestamp_at(
                base
                + interval * self.chance.randrange(-20, 60)
                + self.pick(0, 0, 0, 1, 59)
            )
        )

    def measures(self) -> list[float | None]:
        distance, fuel = (
            self.pick(0.0, 1.0, 2.0, 2.1, round(self.chance.uniform(0, 500), 2))
            for _ in range(2)
        )
        speed = self.pick(
            0.0,
            -1.0,
            80.0,
            80.0,
            80.01,
            90.0,
            90.0,
            90.0,
            200.0,
            round(self.chance.uniform(0, 130), 2),
        )
        return [self.maybe(value) for value in (distance, speed, fuel)]

    def update(self, update_id: int, stored: tuple) -> tuple:
        return (
            update_id,
            *self.pick(stored[1:3], (self.truck(), self.second())),
            *self.measures(),
        )

    def step(self, step_id: int) -> tuple:
        speed = self.pick(0.0, 80.0, NAN, INF, -1.0, *[self.chance.uniform(0, 260)] * 5)
        seconds = self.pick(
            0.0,
            -1.0,
            INF,
            *(self.chance.expovariate(1 / mean) for mean in (30, 3_000, 40_000)),
        )
        recorded_ts = timestamp_at(
            self.chance.randrange(6 * DAY) + self.pick(0, 0.000001, 0.5)
        )
        return (
            step_id,
            self.truck(),
            recorded_ts,
            self.maybe(speed),
            self.maybe(seconds),
        )

    def log_position(self) -> tuple[int, int]:
        partition = self.chance.randrange(3)
        self.offsets[partition] += self.pick(*[1] * 20, 2, 9)
        return 2**40 * partition + self.offsets[partition], partition

    def message(self, stored: tuple) -> tuple:
        """Return a message with an event time at or near a boundary, or one that duplicates the ``stored`` reading."""
        day = self.pick(0, 0, 0, 1, 2, 5)
        broker_ts = timestamp_at(
            day * DAY
            + self.pick(5, 300, 1800) * self.chance.randrange(12)
            + self.pick(0, 0, 0.000001, 0.5)
        )
        clock_skew = timedelta(
            0,
            self.pick(0, 0, 5, 600, -600, 601, -601, -7 * DAY),
            self.pick(0, 0, 0, 1, -1),
        )
        truck_id = self.truck()
        event_ts = broker_ts + clock_skew
        measures = [
            self.pick(*[value] * 20, "1.5", NAN, INF, True, 81)
            for value in self.measures()
        ]
        if stored[2] and self.chance.random() < 0.2:
            truck_id, event_ts, *measures = stored[1:]
        timestamp_str = self.maybe(
            self.pick(*[str(event_ts.replace(tzinfo=None))] * 30, *EDGE_CASE_TIMESTAMPS)
        )
        json_str = json.dumps(
            {"timestamp": timestamp_str, **dict(zip(MEASURE_FIELDS, measures))}
        )
        payload = self.pick(*[json_str] * 25, "", " ", json_str[:40], json_str + "x")
        return (
            *self.log_position(),
            "truck-readings",
            broker_ts,
            truck_id,
            self.maybe(payload.encode()),
        )

    def phone_message(self, broker_ts: datetime) -> tuple:
        values = {
            name: self.maybe(self.pick(0, 9, self.chance.uniform(-20, 360), NAN, "3"))
            for name in SENSOR_FIELDS
        }
        device_id = self.maybe(self.pick(1, 1, -2, 3))
        payload = self.maybe(json.dumps(values).encode())
        return (
            *self.log_position(),
            "phone-sensors",
            broker_ts,
            device_id,
            self.truck(),
            payload,
        )

    def dump(self) -> str:
        def generate_line() -> str:
            label = self.pick("", " ", "\t") + self.pick(
                "x", "y", "z", "azimuth", "pitch", "roll"
            )
            value = (
                self.pick(" ", " ", "", "\t", " a = ")
                + self.pick(*DUMP_TOKENS)
                + self.pick("", " ", "\t")
            )
            return self.pick(*EXTRA_DUMP_LINES, *[f"{label}:{value}"] * 9)

        return (
            "".join(
                generate_line() + self.pick("\n", "\n", "\r\n")
                for _ in range(self.chance.randrange(14))
            )
            + generate_line()
        )

    def orientation(self, sample_no: int) -> tuple:
        components = [self.chance.gauss(0, 1) for _ in range(4)]
        scale = self.pick(1, 1, 1, 1.005, 1.02) / math.hypot(*components)
        random_quaternion = [self.maybe(component * scale) for component in components]
        quaternion = self.pick(
            *[random_quaternion] * 5,
            [0.0, 0.0, 0.0, 1.0],
            [0.0, 0.0, 0.0, -1.0],
            [0.0] * 4,
            [NAN] * 4,
        )
        seconds = self.maybe(self.pick(1.0, NAN, *[self.chance.uniform(0, 99)] * 3))
        yaw = self.maybe(
            self.pick(math.pi, 0.0, -math.pi, self.chance.uniform(-3.14, 3.14), NAN)
        )
        recording_id = self.pick(1, 1, 1, -2, self.chance.randrange(50))
        return (
            recording_id,
            sample_no,
            self.maybe(1),
            self.second(),
            seconds,
            *quaternion,
            self.maybe(0.1),
            0.2,
            yaw,
        )
