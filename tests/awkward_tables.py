"""Generators for small synthetic landing tables with a high density of edge cases.

Values are drawn from short lists, so ties and duplicates are frequent. Timestamps cluster around DST transitions,
holidays, year ends and the boundaries of every range filter that a job applies.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from loadcast.settings import MEASURE_COLUMNS, RAW_VARIABLES
from loadcast.sources.schemas import GRID_ALIASES, PUBLISHED_FEATURES
from loadcast.sources.weather_csv import HEADER
from tests.helpers import Landing

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
MISSING_VALUES = (None, None, float("nan"), float("inf"), float("-inf"))

TYPICAL_VALUES = {
    "u10": (-5.0, -0.0, 0.0, 3.0),
    "v10": (-5.0, 0.0, 0.0, 4.0),
    "dewpoint_k": (270.0, 280.5, 301.0),
    "temp_k": (268.0, 283.25, 291.0, 300.5),
    "surface_pressure_pa": (98_000.0, 101_325.0),
}

# Midnights before the DST transitions in Rome and New York, and around the boundaries of the market history.
EDGE_CASE_DAYS = tuple(
    map(
        datetime.fromisoformat,
        (
            "2020-12-31",
            "2023-12-25",
            "2024-03-10",
            "2024-03-31",
            "2024-10-20",
            "2024-10-24",
        ),
    )
) + tuple(
    map(
        datetime.fromisoformat,
        ("2024-10-27", "2024-11-03", "2024-12-23", "2024-12-24", "2025-04-13"),
    )
)

SITE_CSV_VALUES = (
    "Plain",
    '"With, comma"',
    '"Say ""hi"""',
    " spaced é ",
    '""',
    "",
    '"open',
    'in"side',
    '"a"b',
    "x" * 30_000,
)
TIMESTAMP_CSV_VALUES = (
    *(
        "2024-03-10 02:30:00",
        "2024-03-31",
        "2024-10-27 02:00:00",
        "2024-10-27 02:00:30",
        "2024-10-27 00:00:09",
    )
    * 4,
    *("2024-10-27 02:15:00", "2024-02-29", "2024-12-24 01:45:00") * 4,
    *(
        "2023-02-29",
        "2024-10-27 24:00:00",
        "2024-10-27 02:00:60",
        "2024-10-27T02:00:00",
        "2024-10-27 02:00",
        "",
    ),
    *(
        " 2024-10-27",
        "2024-10-27\n",
        "2024-1-2",
        "0000-01-01",
        "２０２４-10-27",
        "soon",
    ),
)
NUMERIC_CSV_VALUES = (
    *("1.5", "-2", "+.5", "7.", "1e3", "2.5E-2", '"3"', "", "NaN") * 8,
    "nan",
    "inf",
    "1e999",
    "1d",
    " 1",
    "0x1",
    ".",
)


def _assign_ids(rows: list[dict], id_column: str, random: Random) -> list[dict]:
    random.shuffle(rows)
    rows_with_ids = [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]
    random.shuffle(rows_with_ids)
    return rows_with_ids


def _add_duplicates(rows: list[dict], random: Random) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5)


def _random_value(random: Random, choices, missing_rate: float = 0.15):
    return random.choice(MISSING_VALUES if random.random() < missing_rate else choices)


def _random_edge_case_time(random: Random) -> datetime:
    offset = random.choice(
        [*range(0, 240, 15), 7, 300, 360, 719, 720, 1365, 1380, 1395]
    )
    return random.choice(EDGE_CASE_DAYS) + timedelta(minutes=offset)


def market_feed(random: Random) -> list[dict]:
    kinds = [("actual_load", None)] * 3 + [
        ("actual_load", "B16"),
        ("load_forecast", None),
        ("Actual_Load", None),
    ]
    kinds += product(("generation", "generation_forecast"), ("B19", "B16", "B18", None))
    rows = []
    for kind, psr_type in random.choices(kinds, k=6000):
        ts = _random_edge_case_time(random).replace(tzinfo=UTC)
        fetched_at = random.choice(
            [ts + 72 * HOUR, ts + 73 * HOUR, datetime(2025, 4, 6, tzinfo=UTC)]
        )
        zone = random.choice((1, 1, 2, 3))
        mw = _random_value(random, (0.0,) if zone == 3 else (-10.0, 0.0, 100.0, 250.5))
        rows.append(
            {
                "zone_id": zone,
                "kind": kind,
                "psr_type": psr_type,
                "ts": ts,
                "mw": mw,
                "fetched_at": fetched_at,
            }
        )
    return _add_duplicates(_assign_ids(rows, "msg_id", random), random)


def make_sites() -> list[dict]:
    locations = [
        (1, 1, 0.0, 0.125),
        (1, 1, 0.125, 0.1875),
        (1, 3, -0.25, -0.5),
        (1, 9, 0.3, 0.3),
        (2, 2, 0.75, 1.0),
        (7, 1, 50.0, 179.9),
    ]
    return [
        {
            "site_id": site_id,
            "zone_id": zone,
            "slot": slot,
            "site": f'Sité_{site_id}, "old"',
            "lat": lat,
            "lon": lon,
        }
        for site_id, (zone, slot, lat, lon) in enumerate(locations, 1)
    ]


def weather_slices(random: Random) -> list[dict]:
    rows = []
    for _ in range(60):
        first_day = random.choice(
            [
                date(2024, 10, 22),
                date(2024, 10, 24),
                date(2024, 11, 2),
                date(2023, 1, 4),
                date(2025, 4, 9),
            ]
        )
        rows.append(
            {
                "site_id": random.choice((1, 2, 3, 4, 6, 99)),
                "first_day": first_day,
                "last_day": first_day + random.choice((3, 3, 0, -1, 40)) * DAY,
                "status": random.choice(("ok", "ok", "failed", "failed", "OK")),
                "landed_at": datetime(2025, 4, random.choice((7, 8)), tzinfo=UTC),
                "error_text": random.choice(
                    (None, "timed out\nafter 3 tries", 'bad "area", retry')
                ),
            }
        )
    return _assign_ids(rows, "slice_id", random)


def weather_grid(random: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(4000):
        slice_id = random.choice([*range(1, 25), 999])
        run_time = datetime(
            2024, 10, random.choice((24, 25, 26)), random.choice((0, 0, 0, 12))
        )
        step = random.choice((23, 24, 25, 26, 48, 49, 50, 119, 120))
        cell = 0.25 * random.randint(-1, slice_id % 3), 0.375 * random.randint(
            -1, slice_id % 4 - 1
        )
        key_fields = dict(
            zip(
                ("slice_id", "run_time", "step_hours", "latitude", "longitude"),
                (slice_id, run_time, step, *cell),
            )
        )
        values = {
            alias: _random_value(random, TYPICAL_VALUES[name], 0.4)
            for name, aliases in GRID_ALIASES.items()
            for alias in aliases
        }
        rows_by_key[tuple(key_fields.values())] = {
            **key_fields,
            "valid_time": random.choice((None, run_time + (step // 2 * 2) * HOUR)),
            **values,
        }
    return _add_duplicates(list(rows_by_key.values()), random)


def weather_runs(random: Random) -> list[dict]:
    rows = []
    for site in [*random.choices((1, 2, 3, 4, 99), k=900), 5, 5, 5]:
        run_time = (
            datetime(2024, 10, 10)
            + random.choice((0, 1, 13, 14, 15, 16, 16.5, 22)) * DAY
        )
        lead_time = (
            random.choice(
                [*range(22, 30), 24.25, 25.1, 47, 48, 49, 50, 72, 73, 74, 119, 119.25]
            )
            * HOUR
        )
        values = {
            name: _random_value(
                random,
                TYPICAL_VALUES[name],
                1 if (site, name) == (4, "dewpoint_k") else 0.15,
            )
            for name in RAW_VARIABLES
        }
        rows.append(
            {
                "site_id": site,
                "valid_time": run_time + lead_time,
                "run_time": run_time,
                **values,
            }
        )
    return _assign_ids(rows, "row_id", random)


def weather_lines(random: Random) -> list[dict]:
    lines = ["", HEADER, HEADER + " ", " ", ",,,,,,,"]
    for _ in range(1500):
        site = random.choices(SITE_CSV_VALUES, [30] * (len(SITE_CSV_VALUES) - 1) + [1])
        line = ",".join(
            site
            + random.choices(TIMESTAMP_CSV_VALUES, k=2)
            + random.choices(NUMERIC_CSV_VALUES, k=5)
        )
        lines.append(
            random.choice(
                [line] * 8
                + [
                    line[: random.randrange(len(line))],
                    line + random.choice(lines),
                    line + ",",
                ]
            )
        )
    return _assign_ids(
        [{"file_name": "made_up.csv", "line_text": line} for line in lines],
        "line_id",
        random,
    )


def load_dataset(random: Random) -> list[dict]:
    # Per zone: the start dates of the periods with data, and the forecast origin (first timestamp with missing load).
    zones = {
        1: (["2023-12-15", "2024-12-15"], "2025-01-07 06:00"),
        2: (["2021-12-20", "2022-12-20"], "2023-01-10 00:00"),
        3: (["2020-12-20"], "2021-01-03 12:00"),
        4: (["2024-02-20"], "2024-03-15 02:30"),
        5: (["2024-04-10"], "2030-01-01 00:00"),
        6: (["2024-04-10"], "2024-04-17 06:00"),
        7: (["2024-12-15"], "2025-01-05 12:00"),
        8: (["2024-12-15"], "2024-12-15 00:00"),
    }
    rows = []
    for zone, (starts, origin) in zones.items():
        origin = datetime.fromisoformat(origin)
        for start, day, hour in product(starts, range(28), (0, 2.5, 6, 12)):
            ts = datetime.fromisoformat(start) + day * DAY + hour * HOUR
            for _ in range(
                1 if ts == origin else random.choice((0, 1, 1, 1, 1, 1, 1, 2))
            ):
                row = {
                    name: _random_value(
                        random,
                        TYPICAL_VALUES.get(name[:-2], (0.0, 0.1, 1e-7, 12_345.678)),
                    )
                    for name in MEASURE_COLUMNS
                }
                row |= {
                    name: None for name in MEASURE_COLUMNS if name.endswith("_8")
                } | {"u10_2": 0.1, "temp_k_7": None}
                loads = (
                    (0.0,)
                    if zone == 7
                    else [100 + 10 * hour + noise for noise in (0.0, 5.0, 40.25)]
                )
                missing_rate = (
                    1
                    if ts == origin
                    else 0.5 if ts > origin else 0.2 if ts.year < 2021 else 0
                )
                rows.append(
                    {
                        "zone_id": zone,
                        "ts": ts,
                        **row,
                        "actual_load": _random_value(random, loads, missing_rate),
                    }
                )
    return _assign_ids(rows, "row_id", random)


def make_random_tree(
    random: Random,
    depth: int,
    features=("hour", "weekday", "month", "temp_k_1", "u10_1", "temp_k_8"),
) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index, node = len(nodes), {}
        nodes.append(node)
        if not remaining_depth or random.random() < 0.15:
            node |= {
                "leaf_mw": random.choice((0.0, 25.0, 100.0, 160.0, 225.125)),
                "cover": random.choice((1, 7, 5000)),
            }
            return node_index
        feature = random.choice(features)
        if feature in ("hour", "weekday", "month") and random.random() < 0.7:
            node["categories"] = random.sample(range(13), random.randint(0, 6))
        else:
            node["threshold"] = random.choice(
                TYPICAL_VALUES.get(feature[:-2], (2.0, 6.0))
            )
        left = build_subtree(remaining_depth - 1)
        right = build_subtree(random.randrange(remaining_depth))
        cover = nodes[left]["cover"] + nodes[right]["cover"]
        gain = random.choice((0.0, 0.0, 1.0, 2.5))
        node |= {
            "feature": feature,
            "missing_left": random.random() < 0.5,
            "left_child": left,
            "right_child": right,
        }
        node |= {"cover": cover, "gain": gain}
        return node_index

    build_subtree(depth)
    return nodes


def model_trees(random: Random) -> list[dict]:
    tree_counts = {
        (zone, model): random.choice((1, 3, 6))
        for zone, model in product(
            (1, 2, 3, 4, 7, 99), ("median_gbt", "squared_gbt", "forest")
        )
    }
    tree_counts |= {
        (2, "forest"): 0,
        (4, "squared_gbt"): 0,
        (6, "median_gbt"): 140,
        (6, "forest"): 135,
    }
    rows = [
        {
            "zone_id": zone,
            "model": model,
            "tree_no": tree_index + 1,
            "nodes": make_random_tree(
                random, random.choice((0, 1, 2 if n_trees > 9 else 12))
            ),
        }
        for (zone, model), n_trees in tree_counts.items()
        for tree_index in range(n_trees)
    ]
    return _assign_ids(rows, "tree_id", random)


def model_predictions(random: Random) -> list[dict]:
    actuals_by_zone = {
        1: (90.0, 100.0, 130.5),
        2: (0.0,),
        3: (-100.0, 20.0),
        4: (90.0, 100.0),
        5: (500.0,),
    }
    rows = []
    for zone in random.choices(list(actuals_by_zone), k=900):
        row = {
            name: _random_value(random, (80.0, 100.0, 104.5, 140.0), 0.04)
            for name in (
                "median_gbt",
                "squared_gbt",
                "forest",
                "load_forecast",
                "lag_364",
            )
        }
        if zone == 4:
            row["forest"] = row["median_gbt"] = row["squared_gbt"]
        ts = (
            random.choice(EDGE_CASE_DAYS)
            + random.choice((2.5, 9.75, 10, 13.75, 14)) * HOUR
        )
        rows.append(
            {
                "zone_id": zone,
                "ts": ts,
                "y_true": _random_value(random, actuals_by_zone[zone], 0.04),
                **row,
            }
        )
    return _assign_ids(rows, "row_id", random)


def explained_forecasts(random: Random) -> list[dict]:
    rows = []
    for zone in random.choices((1, 2, 3, 4), k=1200):
        ts = _random_edge_case_time(random)
        missing_rate = {1: 0.1, 2: 0.8, 3: 1, 4: 0.1}[zone]
        shap = {
            f"{name}_shap": _random_value(
                random,
                (0.0,) if zone == 4 else (-8.0, -0.0, 0.0, 0.5, 8.0),
                missing_rate,
            )
            for name in PUBLISHED_FEATURES
        }
        forecast = _random_value(
            random, (-1234.5, 0.125, 0.375, 1_234_567.0), missing_rate
        )
        rows.append(
            {
                "zone_id": zone,
                "origin": ts - random.choice((-1, 0, 0.25, 24, 24.25)) * HOUR,
                "ts": ts,
                "forecast": forecast,
                **shap,
            }
        )
    return _assign_ids(rows, "row_id", random)


def explain_requests(random: Random) -> list[dict]:
    rows = [
        {
            "zone_id": random.choice((1, 1, 2, 3, 4, 5)),
            "asked_at": random.choice(EDGE_CASE_DAYS).replace(tzinfo=UTC),
            "at_text": random.choice((*TIMESTAMP_CSV_VALUES, None)),
            "grain": random.choice(
                ("quarter_hour", "hourly", "daily") * 4 + ("Daily", None)
            ),
            "top_n": random.choice((None, -1, 0, 1, 3, 5, 12, 13)),
        }
        for _ in range(900)
    ]
    return _add_duplicates(_assign_ids(rows, "request_id", random), random)


def make_holidays() -> list[dict]:
    days = (
        "2023-12-25",
        "2023-12-26",
        "2024-04-25",
        "2024-04-25",
        "2024-12-25",
        "2024-12-26",
        "2024-12-31",
        "2021-01-05",
    )
    return [{"holiday_date": date.fromisoformat(day)} for day in days]


def write_edge_case_tables(landing: Landing, seed: int = 1) -> str:
    random = Random(seed)
    landing.add("sites", make_sites())
    landing.add("holidays", make_holidays())
    for generate_rows in (
        market_feed,
        weather_slices,
        weather_grid,
        weather_runs,
        weather_lines,
        load_dataset,
        model_trees,
        model_predictions,
        explained_forecasts,
        explain_requests,
    ):
        rows = generate_rows(random)
        landing.add(generate_rows.__name__, rows[::2])
        landing.add(generate_rows.__name__, rows[1::2])
    return landing.path
