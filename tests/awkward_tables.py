"""Small synthetic test tables that combine many data quality problems and edge cases.

The data is skewed: one window of one series holds a third of the counts and passages, and one
area holds a third of the weather. The malformed lines and invalid networks are intentional.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowcast.schemas import WIND_SENTINEL, TABLE_SCHEMAS

TRAINING_START = datetime(2025, 3, 27)
TEST_START = datetime(2025, 3, 31)
DAYS = 5
AREAS = [1, 1, 2, 3, -4]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

INVALID_FIELDS = [
    "",
    "NA",
    "NaN",
    "inf",
    "1e999",
    "1.5d",
    "0x1F",
    "-3",
    "1234567890",
    "٣",
    "1 2",
]
EDGE_CASE_FIELDS = [" 2\t", "002", "1", "2\x0b"]
INVALID_TIMESTAMPS = [
    "2025-02-30 08:00:00",
    "2025-03-28 24:00:00",
    "2025-03-28 07:59:60",
    "2025-3-28 07:20:00",
    "2025-03-28T07:20:00",
    "0000-03-28 07:20:00",
    "28/03/2025 07:20",
    "\xa02025-03-28 07:20:00",
]


class _TestDataGenerator(random.Random):
    def spoil(self, value, replacements=(None,), probability=0.04):
        return self.choice(replacements) if self.random() < probability else value

    def window(self, start):
        """Return a window start between 23:20 and 04:00, so that slots repeat across days."""
        minutes = 20 * self.choice([*range(12), 70, 71])
        return start + timedelta(days=self.randrange(DAYS), minutes=minutes)

    def place(self, start):
        if self.random() < 1 / 3:
            return 1, 1, 0, start + timedelta(days=3, hours=2, minutes=20)
        tollgate = self.spoil(self.choice([1, 2]))
        direction = self.spoil(self.choice([0, 1]), (None, 9))
        return self.choice([*AREAS, 5]), tollgate, direction, self.window(start)

    def passage(self):
        area, tollgate, direction, window = self.place(TRAINING_START)
        pass_time = window + timedelta(
            seconds=self.choice([0, 1199, self.randrange(1200)])
        )
        received_at = window + timedelta(
            minutes=self.choice([-5, 25, 25, 39, 40, 1500, 4000])
        )
        return area, self.spoil(pass_time), tollgate, direction, 1, None, received_at

    def count(self, start):
        area, tollgate, direction, window = self.place(start)
        window = self.spoil(window, (None, window + timedelta(seconds=90.5)))
        volume = self.spoil(self.randrange(60), (None, 0, -2, 900), 0.1)
        return area, tollgate, window, direction, volume

    def observation(self, start):
        day = self.spoil((start + timedelta(days=self.randrange(DAYS))).date())
        hour = self.spoil(self.choice([0, 0, 1, 3, 3, 21, 23]))
        measures = [
            round(self.gauss(mean, 5), 1) for mean in (990, 1010, 180, 9, 12, 60)
        ]
        measures[2] = self.spoil(measures[2], (WIND_SENTINEL,), 0.3)
        measures.append(self.choice([0.0, 0.0, -0.0, 1.2]))
        area = self.choice([*AREAS, 6])
        if area == 3:
            measures[2] = WIND_SENTINEL
        return (
            area,
            day,
            hour,
            *(self.spoil(value, NON_FINITE_VALUES, 0.02) for value in measures),
        )

    def example(self):
        inputs = [float(self.choice([1, 2, 3])), *(self.random() for _ in range(9))]
        label = self.spoil(
            0.5 * inputs[-2] + 0.3 * inputs[-1] + 0.05 * self.random(), (0.0,)
        )
        return [
            self.spoil(value, NON_FINITE_VALUES, 0.01) for value in [*inputs, label]
        ]

    def line(self, values):
        fields = [
            self.spoil(str(value), INVALID_FIELDS + EDGE_CASE_FIELDS, 0.015)
            for value in values
        ]
        quote = '"' if self.random() < 0.5 else ""
        text = ",".join(f"{quote}{field}{quote}" for field in fields)
        malformed_lines = (
            "",
            text[: self.randrange(len(text))],
            text + ',"ворота, 車線"',
            text + "\r",
        )
        return self.spoil(text, malformed_lines, 0.1)

    def passage_line(self):
        area, pass_time, tollgate, direction, *_ = self.passage()
        file_name = self.choice(["a.csv", "A.csv"])
        return (area, file_name), self.line(
            [self.spoil(pass_time, INVALID_TIMESTAMPS), tollgate, direction, 1, 2]
        )

    def volume_line(self, is_test):
        start = TEST_START if is_test else TRAINING_START
        area, tollgate, window, direction, volume = self.count(start)
        window_label = self.choice(["{}||end", "[{}||end)", " [{}"]).format(
            self.spoil(window, INVALID_TIMESTAMPS)
        )
        return (area, f"{is_test}.csv", is_test), self.line(
            [tollgate, window_label, direction, volume]
        )

    def weather_line(self, is_test):
        area, day, hour, *measures = self.observation(
            TEST_START if is_test else TRAINING_START
        )
        values = [
            self.spoil(day, ("2025-02-30",)),
            self.spoil(hour, (24, "03", "003")),
            *measures,
        ]
        return (area, f"{is_test}.csv", is_test), self.line(values)

    def layers(self, *sizes):
        return [
            [
                [self.uniform(-1, 1) for _ in range(n_inputs + 1)]
                for _ in range(n_neurons)
            ]
            for n_inputs, n_neurons in pairwise(sizes)
        ]

    def networks(self):
        return [
            ("tanh_2x3", "tanh", self.layers(10, 3, 3, 1)),
            ("deep", "logistic", self.layers(10, 4, 2, 2, 3, 2, 1)),
            ("one neuron's", "logistic", [[[2.0] + [0.1] * 10]]),
            ("saturated", "logistic", [[[-900.0] * 11], [[0.1, 0.2]]]),
            ("unknown activation", "Tanh", self.layers(10, 1)),
            ("nine inputs", "tanh", self.layers(9, 1)),
            ("two outputs", "tanh", self.layers(10, 2)),
            ("no layers", "tanh", []),
            ("empty layer", "tanh", [[], [[0.5]]]),
            ("not finite", "tanh", [[[math.nan] * 11]]),
            ("null weight", "tanh", [[[None] + [0.1] * 10]]),
        ]

    def numbered(self, rows):
        """Prefix the rows with increasing, non-contiguous sequence IDs and shuffle them."""
        rows_with_ids = [(7 * index - 100, *row) for index, row in enumerate(rows)]
        self.shuffle(rows_with_ids)
        return rows_with_ids

    def files(self, lines):
        line_counts = {}
        rows = []
        for file_key, line in lines:
            line_counts[file_key] = line_counts.get(file_key, 0) + 1
            rows.append((*file_key, line_counts[file_key], line))
        return self.numbered(rows)


def build(seed=1):
    gen = _TestDataGenerator(seed)
    test_flags = [False, True]
    return {
        "passages": [gen.passage() for _ in range(1500)],
        "volumes": gen.numbered(gen.count(TRAINING_START) for _ in range(900)),
        "test_volumes": gen.numbered(gen.count(TEST_START) for _ in range(600)),
        "weather": gen.numbered(gen.observation(TRAINING_START) for _ in range(200)),
        "test_weather": gen.numbered(gen.observation(TEST_START) for _ in range(150)),
        "feature_rows": gen.numbered(gen.example() for _ in range(400)),
        "passage_lines": gen.files(gen.passage_line() for _ in range(1200)),
        "volume_lines": gen.files(
            gen.volume_line(is_test) for is_test in test_flags * 500
        ),
        "weather_lines": gen.files(
            gen.weather_line(is_test) for is_test in test_flags * 200
        ),
        "feature_lines": gen.files(
            ((gen.choice("ab"),), gen.line(gen.example())) for _ in range(300)
        ),
        "networks": gen.networks(),
    }


def write(folder, tables):
    """Write each table to ``folder`` as Parquet. Tables not in ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
