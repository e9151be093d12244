"""Small synthetic tables with frequent ties, nulls, duplicates, infinities and skewed keys.

Numbers are exactly representable in binary, so sums are order-independent and ties compare equal.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from stakemap.schemas import (
    ATTRIBUTE_COLUMNS,
    CSV_HEADERS,
    HOLDING_COLUMNS,
    LOCATION_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.support import make_arrow_table, make_timestamp, make_geocoder_response

PLACES = [
    ("Hub", "KV", "Veldoria"),
    ("hub", "KV", "Veldoria"),
    (" Hub", "KV", "Veldoria\xa0"),
    ("Hub", None, "Ostrelle"),
    ("Hub", "NA", "Ostrelle"),
    ("Two, Part", "X", "Zanthe"),
    ("Two", "Part, X", "Zanthe"),
    (None, None, None),
    (None, "KV", None),
    ("Ørn", None, "All Countries"),
    ("🌿", None, "North Zanthe"),
    ("Ｚ", None, "North Zanthe"),
    *[
        (f"Town {n}", [None, "KV", "QL"][n % 3], ["Veldoria", "Zanthe"][n % 2])
        for n in range(200)
    ],
]
SYMBOLS = ["NA", None, "", "abc", "ABC", "ABC ", *[f"S{n}" for n in range(150)]]
NAMES = [None, "--", "Acme, Inc.", "ACME inc", *[f"Co {n}" for n in range(400)]]
SECTORS = [
    "Digital Systems",
    "digital systems",
    "Fuels",
    "Fuels ",
    "All Sectors",
    "N/A",
    None,
]
SUMMARIES = [
    None,
    "null",
    " ",
    "?!",
    'Sells "oat milk", oat  milk\nand OAT\tMILK in North Zanthe\\',
    "Sells oat milk in Zanthe, North-Zanthe and Veldoria.",
    "Brews dark ale. Dark ale sells well",
    "#1 in café culture",
]
READINGS = ["61.5", "-3", "1e1", "null", '"7"', "true"]
RESPONSE_BODIES = [
    None,
    "",
    "{}",
    '{"results": []}',
    '{"results": [{}]}',
    '{"results": [',
    "[]",
    "7",
]
PLACE_RESPONSE_BODIES = [
    *['{"result": {"name": "Hub", "formatted_address": "1 Hub", "utc_offset": -90}}']
    * 3,
    '{"result": {"name": 7, "formatted_address": null, "utc_offset": "60"}}',
    '{"result": [{"name": "Hub"}]}',
    '{"result": {"name": "Hub"}',
    "{}",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 0, size: int = 600) -> None:
    """Generate all input tables and write them to ``folder`` as Parquet."""
    for name, rows in _RowGenerator(seed, size).tables().items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )


def label(location: tuple) -> str:
    """Return the lookup label for a location."""
    return ", ".join("" if part in (None, "NA") else part for part in location).strip()


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.ids = range(1, size + 1)
        self.few_ids = range(1, size // 8 + 1)

    def tables(self) -> dict[str, list]:
        choice = self.random.choice
        return {
            "holdings": [
                {"row_id": 3 * n, **self.holding()} for n in reversed(self.ids)
            ],
            "holding_files": [
                (n, f"{n}.csv", make_timestamp(n), self.file()) for n in self.few_ids
            ],
            "holding_updates": self.with_copies([self.update(n) for n in self.ids]),
            "location_cache": self.with_copies(
                [self.cache_row() for _ in self.few_ids]
            ),
            "geocode_responses": [self.geocode_response(n) for n in self.ids],
            "weather_responses": [self.weather_response(n) for n in self.ids],
            "portfolio_positions": self.with_copies(
                [self.position(n) for n in self.ids]
            ),
            "summary_labels": [
                (n, choice(["positive", "negative", "GOOD", None])) for n in self.ids
            ],
            "summary_entities": [
                (n, choice([None, [("product", "oat milk")]])) for n in self.ids
            ],
            "place_ids": [
                (choice(self.few_ids), label(choice(PLACES[:60]))) for _ in self.few_ids
            ],
            "place_responses": [
                (
                    n,
                    choice(self.few_ids),
                    self.moment(),
                    choice([200, 200, 404]),
                    choice(PLACE_RESPONSE_BODIES),
                )
                for n in self.ids[::4]
            ],
        }

    def hot(self, hot_key, candidates: list):
        return (
            hot_key if self.random.random() < 1 / 3 else self.random.choice(candidates)
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.random.sample(rows, len(rows) // 10)

    def number(self, unit: float, inf_rate: float = 0.0) -> str | None:
        if self.random.random() < inf_rate:
            return self.random.choice(["inf", " -Infinity", "1e999"])
        if self.random.random() < 0.2:
            return self.random.choice(
                [None, "", "NaN", "1,5", "2d", " ", "0", "-0", "+.5", "2.\t"]
            )
        return repr(self.random.randint(-2, 12) * unit)

    def moment(self):
        choice = self.random.choice
        return make_timestamp(
            choice([1, 2, 31, 32, 60, 61, 91]), choice([0, 12, 23.99])
        )

    def holding(self) -> dict:
        choice = self.random.choice
        is_outlier = self.random.random() < 0.03
        inf_rate = 0.4 if is_outlier else 0.0
        return {
            "symbol": self.hot("ZQABX", SYMBOLS),
            "longname": choice(NAMES),
            "sector": choice(["Wild", "Wilder"] if is_outlier else SECTORS),
            "industry": choice([None, "Chips", "Coal"]),
            **dict(
                zip(
                    LOCATION_COLUMNS,
                    choice(PLACES[9:12]) if is_outlier else self.hot(PLACES[0], PLACES),
                )
            ),
            "currentprice": self.number(0.25, inf_rate),
            "marketcap": self.number(1.125e9, inf_rate),
            "ebitda": self.number(1024.0, inf_rate),
            "revenuegrowth": self.number(
                choice([1 / 32, 1 / 32, 1 / 32, 1.0]), inf_rate
            ),
            "fulltimeemployees": self.number(16.0, inf_rate),
            "weight": self.number(0.125, inf_rate),
            "longbusinesssummary": choice(SUMMARIES),
            "exchange_code": choice(["VTQ", "n/a"]),
        }

    def file(self) -> str:
        columns = self.random.sample(HOLDING_COLUMNS, self.random.choice([13, 14, 14]))
        records = [self.holding() for _ in range(self.random.randint(0, 5))]
        quoted_rows = [
            ['"{}"'.format((record[name] or "").replace('"', '""')) for name in columns]
            for record in records
        ]
        csv_text = "\n".join(
            map(",".join, [[CSV_HEADERS[name] for name in columns], *quoted_rows])
        )
        return csv_text[: self.random.choice([None, None, -1, -20])]

    def update(self, update_id: int) -> dict:
        row = self.holding()
        return {
            "update_id": update_id,
            "op": self.random.choice(
                ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
            ),
            "changed_at": self.moment(),
            "received_at": self.moment(),
            **{name: row[name] for name in ("symbol", *ATTRIBUTE_COLUMNS)},
        }

    def point(self) -> tuple[float, float]:
        lat, lon = self.random.choice(
            [(10, 179.75), (10, -180), (89.75, 0), (-90, 45), (40, -70)]
        )
        return lat + self.random.randint(0, 3) / 8, lon + self.random.randint(0, 3) / 8

    def cache_row(self) -> tuple:
        location = self.random.choice(PLACES[3:60])
        point = self.random.choice(
            [self.point()] * 6 + [(None, 1.0), (float("nan"), None)]
        )
        return (
            *location,
            self.random.choice([label(location)] * 4 + [None, f"{label(location)} "]),
            *point,
        )

    def geocode_response(self, response_id: int) -> tuple:
        full_location = label(self.hot(PLACES[0], PLACES))
        body = self.random.choice(
            [make_geocoder_response(*self.point())] * 16 + RESPONSE_BODIES
        )
        return (
            response_id,
            full_location,
            self.moment(),
            self.random.choice([200] * 9 + [400]),
            body,
        )

    def weather_response(self, reading_id: int) -> tuple:
        values = [self.random.choice(READINGS) for _ in range(2)]
        body = '{{"current": {{"temperature": {}, "wind_speed": {}}}}}'.format(*values)
        status = self.random.choice([200, 200, 399, 500])
        return (
            reading_id,
            *self.point(),
            self.moment(),
            status,
            self.hot(body[:-1], [body]),
        )

    def position(self, position_id: int) -> dict:
        choice = self.random.choice
        portfolio_id = self.hot(1, range(2, 30))
        symbol = self.hot(
            "ZQABX", [None, "UNKNOWN", *SYMBOLS[: 90 if portfolio_id == 1 else 12]]
        )
        return {
            "position_id": position_id,
            "portfolio_id": portfolio_id,
            "as_of": choice([date(2024, 1, 31), date(2024, 2, 29), date(2024, 4, 30)]),
            "symbol": symbol,
            "fund_id": choice(
                [None, self.random.randint(1, 32), self.random.randint(1, 32)]
            ),
            "weight": self.number(choice([0.125, 0.125, 2.0])),
            "received_at": self.moment(),
        }
