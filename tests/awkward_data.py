"""Small synthetic datasets that cover the boundary conditions of every query.

Timestamps fall on the hour or one millisecond off, and gaps and delays match the library's
thresholds exactly. The malformed strings are intentional.
"""

import datetime
import json
import math
import random
from pathlib import Path

from tests.support import (
    DAY_MS,
    HOUR_MS,
    JUNE_1_MS,
    timestamp_at,
    day,
    epoch_ms_at,
    write_datasets,
)

# The last two sort differently by code point than by UTF-16 code unit.
COINS = ["quorlin", "alpha", "Alpha", "alpha ", "", "pegged", "ｚ", "\U0001f600"]
DATE_STRINGS = [
    "2024-06-03",
    "2024-6-4",
    "2024-06-05",
    "2024-06-09",
    "2024-06-10",
    "2024-07-01",
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "2024-02-30",
    "20240603",
    " 2024-06-03",
    "2024-06-03\n",
    "2022-1-1",
]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    '{"prices":[[1,',
    '{"prices":[[1,"2"]]}',
    '{"Prices":[]}',
    "[]",
]


def write_awkward_datasets(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    requests = _generate_requests(rng)
    bronze_rows = _generate_dated_prices(rng, range(-30, 60))
    return write_datasets(
        folder,
        price_points=_generate_price_points(rng),
        price_responses=_generate_responses(rng, runs, requests),
        load_runs=runs,
        backfill_requests=requests,
        bronze_prices=bronze_rows,
        landing_prices=_generate_dated_prices(rng, range(60, 70)),
        warehouse_prices=_generate_dated_prices(rng, [*range(1, 4), *range(40, 65)]),
        catalog_pages=_generate_pages(rng),
        coin_catalog=[
            (coin, *_generate_symbol_and_name(rng))
            for coin in [*COINS[:-2], "c1", "c2", "c3", "gone"]
        ],
        known_prices=[
            (row_id, rng.choice([coin, coin, coin, None, "other"]), date, known_price)
            for row_id, (date, price, coin) in enumerate(rng.sample(bronze_rows, 150))
            for known_price in [
                rng.choice([price, price, 1.0, 0.0, -1.0, None, math.inf, math.nan])
            ]
        ],
    )


def _generate_price_points(rng: random.Random) -> list[tuple]:
    rows = [
        ("old", epoch_ms, 2.0, timestamp_at(0))
        for epoch_ms in (-DAY_MS - 1, -DAY_MS, -1, 0, 1)
    ]
    rows += [
        ("single", epoch_ms_at(24), 3.0, timestamp_at(24)),
        ("void", None, 1.0, timestamp_at(5)),
        ("void", 5, None, timestamp_at(5)),
    ]
    for coin in COINS:
        hour, price = 0, 100.0
        for _ in range(700 if coin == "quorlin" else 130):
            hour += rng.choices(
                [1, 2, 3, 4, 24, 48, 49, 120], [300, 20, 20, 10, 8, 2, 2, 1]
            )[0]
            hour += 0 if coin == "quorlin" else rng.choice([0, 0, 0, 23])
            if rng.random() < (0.04 if coin == "pegged" else 0.8):
                price = round(price * rng.uniform(0.97, 1.03), 1)
            epoch_ms = epoch_ms_at(hour) + rng.choice([0, 0, 0, 0, 1, -1])
            for _ in range(rng.choice([1, 1, 2, 3])):
                anomalous_prices = [
                    None,
                    0.0,
                    -1.0,
                    price * 2,
                    price * 9,
                    price / 9,
                    price + 1,
                ]
                is_anomaly = rng.random() < (0.01 if coin == "pegged" else 0.15)
                fetch_offset = datetime.timedelta(
                    hours=rng.choices([0, 1, 30, 96, 300], [3, 12, 2, 2, 1])[0],
                    milliseconds=epoch_ms - JUNE_1_MS,
                    microseconds=rng.choice([0, 0, 0, 1, -1]),
                )
                row = (
                    coin,
                    epoch_ms,
                    rng.choice(anomalous_prices) if is_anomaly else price,
                    timestamp_at(0) + fetch_offset,
                )
                rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_dated_prices(rng: random.Random, days: range | list[int]) -> list[tuple]:
    rows = [
        (None, 1.0, "undated"),
        (None, None, "alpha"),
        (day(days[0]), 5.0, "single"),
    ]
    rows += [(day(days[2]), 100.0, "quorlin")] * 200 + [(None, 2.0, "quorlin")] * 3
    for coin_index, coin in enumerate(COINS):
        for day_number in days:
            base_price = 100 + 20 * math.sin(day_number / (2 + coin_index // 2))
            price = (
                0.1
                if coin == "pegged"
                else round(base_price * rng.choice([1, 1.004, 1.008]), 2)
            )
            for _ in range(rng.choices([0, 1, 2, 4], [1, 30, 4, 1])[0]):
                anomalous_price = rng.choice([None, 0.0, -3.0, price * 1.01])
                rows.append(
                    (
                        day(day_number),
                        anomalous_price if rng.random() < 0.03 else price,
                        coin,
                    )
                )
    rng.shuffle(rows)
    return rows


def _generate_date_string(rng: random.Random) -> str | None:
    return rng.choice(EDGE_CASE_DATE_STRINGS if rng.random() < 0.15 else DATE_STRINGS)


def _generate_runs(rng: random.Random) -> list[tuple]:
    def generate_coin_list() -> str | None:
        coin_ids = rng.choices([*COINS, "ALPHA", "unknown"], k=rng.randint(1, 9))
        edge_case_lists = [
            None,
            "",
            "[]",
            " [ ] ",
            "[,]",
            "[alpha]",
            "['alpha'",
            "['a' 'b']",
            "['a\\n']",
        ]
        valid_lists = [
            str(coin_ids),
            json.dumps(coin_ids, ensure_ascii=False),
            f"{str(coin_ids)[:-1]} ,\n]",
        ]
        return rng.choice(edge_case_lists if rng.random() < 0.2 else valid_lists)

    start_hours = [48, 49, 49, 50, 53, 72, 97, 220]
    return [
        (
            n,
            n % 4,
            timestamp_at(rng.choice(start_hours)),
            _generate_date_string(rng),
            generate_coin_list(),
        )
        for n in range(40)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    coins = [*COINS, "unknown"]
    return [
        (
            n,
            rng.choice(coins),
            _generate_date_string(rng),
            _generate_date_string(rng),
            timestamp_at(800),
        )
        for n in range(40)
    ]


def _generate_responses(
    rng: random.Random, runs: list[tuple], requests: list[tuple]
) -> list[tuple]:
    def generate_body() -> str | None:
        pairs = [
            [epoch_ms_at(rng.randrange(0, 260, 12)) + rng.choice([0, 0, 1, -1]), price]
            for price in rng.choices(
                [None, 0, 7, 7.5, 3e-07, 100.0], k=rng.randint(0, 14)
            )
        ]
        valid_body = json.dumps(
            {"prices": pairs, "x": {"prices": 1}}, indent=rng.choice([None, 1])
        )
        return rng.choice(INVALID_BODIES) if rng.random() < 0.35 else valid_body

    api_calls = [
        (run[0], None, coin, run[2]) for run in runs for coin in rng.choices(COINS, k=8)
    ]
    api_calls += [
        (None, request[0], request[1], timestamp_at(800))
        for request in rng.choices(requests, k=80)
    ]
    time_ranges = [
        (1_717_200_000, 1_727_740_800),
        (epoch_ms_at(0) // 1000, epoch_ms_at(72) // 1000),
    ]
    time_ranges += [
        (start, start + 72 * HOUR_MS // 1000)
        for start in (epoch_ms_at(24) // 1000, epoch_ms_at(144) // 1000)
    ]
    return [
        (
            response_id,
            run_id,
            request_id,
            coin,
            *rng.choices(time_ranges, [20, 20, 1, 1])[0],
            started_at
            + datetime.timedelta(seconds=rng.choice([-1e-6, 0, 60, 3600, 3600.000001])),
            rng.choice([200, 404, 429, 500, None]),
            generate_body(),
        )
        for response_id, (run_id, request_id, coin, started_at) in enumerate(api_calls)
    ]


def _generate_symbol_and_name(rng: random.Random) -> tuple[str | None, str | None]:
    names = ["Quorlin", "quorlin", " Quorlin", "Quоrlin", "É", "é", " ", "", None]
    return rng.choice(["q", "r", "s", "", None]), rng.choice(names)


def _generate_pages(rng: random.Random) -> list[tuple]:
    coin_metadata = {
        coin: _generate_symbol_and_name(rng)
        for coin in [*COINS, *(f"c{i}" for i in range(20))]
    }
    invalid_items = [
        5,
        None,
        "c1",
        [{"id": "nested"}],
        {"id": 7},
        {"id": None},
        {"x": {"id": "deep"}},
    ]
    pages = []
    for snapshot_day in (1, 8, 22, 29):
        for _ in range(6):
            coin_metadata[rng.choice(list(coin_metadata))] = _generate_symbol_and_name(
                rng
            )
            items = [
                dict(zip(("id", "symbol", "name"), (coin, *coin_metadata[coin])))
                for coin in rng.choices(list(coin_metadata), k=8)
            ]
            items += rng.sample(invalid_items, rng.choice([0, 0, 2]))
            pages.append(
                (day(snapshot_day), json.dumps(items, ensure_ascii=rng.random() < 0.5))
            )
    duplicate_name_items = [
        {"id": coin, "name": "Quorlin"}
        for coin in ("quorlin", "alpha ", "alpha ", "c1")
    ]
    pages.append((day(29), json.dumps(duplicate_name_items)))
    for snapshot_day in (8, 15, 36):
        pages += [
            (day(snapshot_day), body)
            for body in (None, "[]", '[{"id":"cut"},{', '{"id":"c1"}')
        ]
    return [(page_id, *page) for page_id, page in enumerate(pages)]
