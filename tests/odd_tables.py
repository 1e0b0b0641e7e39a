"""Small synthetic raw tables in which nearly every row covers an edge case.

Measures are multiples of 1/8, so floating-point sums are order-independent and ties are exact.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from tests.builders import INF, NAN
from tilth.settings import DAILY_MEASURES, PRECIPITATION, SCENARIO_LABELS

HOT_DEPARTMENT = "Grande_Plaine"
SHARED_NAMES = [
    "Ain",
    " Ain",
    "Cote_d_Or",
    "Saint_Denis\u00a0",
    "",
    "Haute_Loire",
    "Zed",
    "ain",
]
CLIMATE_NAMES = [*SHARED_NAMES, "Loire", "Indre_et_Loire", "Sainte_Foy", "_"]
HARVEST_NAMES = [
    *SHARED_NAMES,
    "\tZed ",
    "Côte-d’Or",
    "HAUTE-LOIRE",
    "Loiret",
    "Foy",
    " ",
    'A;"b\nc',
]
MANY_NAMES = [f"Canton_{number:02d}" for number in range(80)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows per raw table. Most are skewed, with about a third in one department."""
    rng = _RandomDataGenerator(seed)
    coverage_rows = [
        ("historical", n, "39", datetime(2012, 4, 1), 2012, None, 1.0)
        for n in MANY_NAMES
    ]
    return {
        "climate_readings": rng.with_copies([_random_reading(rng) for _ in range(9000)])
        + coverage_rows,
        "climate_late": [
            (rng.randint(1, 3), *_random_reading(rng)) for _ in range(400)
        ],
        "harvests": _with_random_ids(
            rng.with_copies([_random_harvest(rng) for _ in range(1200)]), rng
        ),
        "forecasts": rng.with_copies([_random_forecast(rng) for _ in range(2500)])
        + [
            ("no values", "Ain", 2045, NAN),
            ("", None, None, None),
            ("a/b=c", "Ain", 2045, 0.0),
        ],
        "model_panel": _with_random_ids(
            rng.with_copies([_random_panel_row(rng) for _ in range(300)]), rng
        ),
        "boundaries": list(enumerate(_random_geojson_features(rng))),
        "name_fixes": [
            ("app", "loiret", "loire"),
            ("app", "loire", "never applied twice"),
            ("map", "cote d or", "cote d'or"),
            ("map", "unused", "ain"),
        ],
    }


class _RandomDataGenerator(Random):
    def or_null(self, value):
        return None if self.random() < 0.03 else value

    def name(self, names: list[str]) -> str | None:
        return self.or_null(
            HOT_DEPARTMENT if self.random() < 1 / 3 else self.choice(names)
        )

    def measure(self, low: int, high: int, *edge_values: float) -> float | None:
        if self.random() < 0.15:
            return self.choice([None, NAN, *edge_values])
        return self.randint(8 * low, 8 * high) / 8

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10)


def _with_random_ids(rows: list[tuple], rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(10**6), len(rows)), rows)
    ]


def _random_reading(rng: _RandomDataGenerator) -> tuple:
    scenario = rng.choice(["historical"] * 6 + [*SCENARIO_LABELS, "", "Historical"])
    year = rng.choice([1981, 2010, 2011, 2012, 2014])
    month = rng.choice([1, 2, 3, 7, 8, 9, 10, 12])
    hour = rng.choice([12] * 9 + [0])
    time = datetime(year, month, rng.randint(1, 4), hour)
    metric = rng.choice(
        [*DAILY_MEASURES] * 2 + [PRECIPITATION] * 12 + ["soil_temperature", "wind"]
    )
    if metric == PRECIPITATION:
        value = rng.choice([0.0] * 5 + [-0.5, rng.measure(0, 30, 20.0)])
    else:
        value = (
            rng.measure(-5, 5, INF, -INF) if metric == "wind" else rng.measure(265, 310)
        )
    reported_year = year + (rng.random() < 0.02)
    key = (
        scenario,
        rng.name(CLIMATE_NAMES),
        rng.choice(["07"] * 8 + ["40", "2D", "007"]),
    )
    return (*map(rng.or_null, (*key, time, reported_year, metric)), value)


def _random_harvest(rng: _RandomDataGenerator) -> tuple:
    name = rng.name(rng.choice([HARVEST_NAMES, MANY_NAMES]))
    year = rng.or_null(rng.choice([1990, 2010, 2011, 2012, 2014, 2016, 2018]))
    area = rng.choice([None, NAN, 0.0, -4.0, 64.0] + [128.0, 256.0, 512.0] * 4)
    return (name, year, rng.measure(4, 7, 0.0, 40.0), area, rng.measure(500, 2000, 0.0))


def _random_forecast(rng: _RandomDataGenerator) -> tuple:
    name = rng.name(rng.choice([HARVEST_NAMES, MANY_NAMES, MANY_NAMES]))
    year = rng.or_null(rng.choice([2016, 2018, 2039, 2040, 2050]))
    return (
        rng.choice(list(SCENARIO_LABELS.values())),
        name,
        year,
        rng.measure(3, 8, 0.0),
    )


def _random_panel_row(rng: _RandomDataGenerator) -> tuple:
    year = rng.choice([2000, 2012, 2013, 2016, 2017])
    soil = rng.choice(["loam", "Loam", "éboulis", None] + ["peat"] * (year > 2012))
    irrigated = None if year <= 2012 else rng.measure(0, 9)
    return (
        rng.name(HARVEST_NAMES + MANY_NAMES[:9]),
        rng.or_null(year),
        rng.choice(["historical"] * 9 + ["Historical", None]),
        rng.measure(4, 7),
        soil,
        rng.choice(["winter", "spring", None]),
        rng.measure(80, 200),
        irrigated,
        rng.measure(8, 14),
        rng.measure(100, 300),
    )


def _random_geojson_features(rng: _RandomDataGenerator) -> list[str | None]:
    names = [
        "Ain",
        "AIN",
        "Côte-d’Or",
        "Haute-Loire",
        "St Denis",
        "Loire",
        "-",
        7,
        None,
        ["Ain"],
    ]
    name_variants = rng.choices(names, k=30) + rng.choices(
        ["Grande-Plaine", "Grande Plaine"], k=15
    )
    features = [
        json.dumps(
            {
                "geometry": {"coordinates": [[0, 1.5]]},
                "properties": {"code": "01", "nom": name},
            }
        )
        for name in name_variants
    ]
    return [
        None,
        '{"properties": null}',
        '{"properties": {"name": "cut',
        *features,
        "{}",
    ]
