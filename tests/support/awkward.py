"""Small random tables with edge cases: nulls, duplicates, ties, hot keys and boundary timestamps.

All values, including the credentials, are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Callable, Sequence

CLIENT_IDS = [1, -7, 0, 2**40, *range(2, 26)]
TOKEN_IDS = [100, -1, 2**41, *range(101, 130)]
LISTING_IDS = list(range(500, 620))
PRODUCT_IDS = list(range(1, 40))
PHRASE_IDS = list(range(1, 16))
PLANS = [
    "Gold",
    "Gold ",
    "gold",
    "Basic_Free",
    "Free",
    "free_trial",
    "Freedom",
    "",
    "Äddon",
    "😀",
]
REGIONS = ["NA", "NA", "EU", "EU", "FE", "na", "EU ", "XX", ""]
ASINS = [
    "B000000001",
    "b000000001",
    " B000000001 ",
    "B000000002\n",
    "",
    "  ",
    "é",
    "x" * 300,
]
ASINS += [f"B0000000{number}" for number in range(10, 24)]
COSTS = [
    "0.00",
    "0.00",
    "0.01",
    "-3.00",
    "1.00",
    "2.00",
    "2.50",
    "3.00",
    "30.00",
    "900.00",
]
CREDENTIALS = [
    "",
    "made-up-a",
    "made-up-A",
    "made-up-a ",
    *[f"made-up-{n}" for n in range(90)],
]
TEXTS = [
    "Red Mug",
    "red  mug",
    " RED\xa0MUG\t",
    "réd mug",
    "",
    " ",
    "кружка",
    "КРУЖКА",
    "lid",
]
MONTHS = [
    "2023-01-01",
    "2023-02-01",
    "2023-02-15",
    "2023-03-01",
    "2023-06-01",
    "2023-12-01",
]
MONTHS += ["2024-01-01", "2024-01-31", "2024-02-01", "2024-02-01", "2024-02-01"]

# Midnight in UTC and in Los Angeles, plus the Los Angeles daylight saving time gap.
FEED_BASE_TIMESTAMPS = [
    "2024-03-01 08:00",
    "2024-03-07 02:30",
    "2024-03-10 02:30",
    "2024-03-11 07:00",
]
FEED_BASE_TIMESTAMPS += ["2024-03-12 00:00", "2024-03-16 00:00"]
HISTORY_BASE_TIMESTAMPS = [
    "2022-12-01",
    "2023-01-01",
    "2023-02-02",
    "2023-03-12 02:30",
    "2023-11-05 01:30",
]
TIMESTAMP_OFFSETS = [
    dt.timedelta(microseconds=micros) for micros in (0, 0, 0, 0, -1, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every declared table except the CSV exports."""
    rng = random.Random(seed)

    def skewed_sampler(values: Sequence) -> Callable:
        return lambda: values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def uniform_sampler(values: Sequence) -> Callable:
        return lambda: rng.choice(values)

    def timestamp_sampler(
        base_timestamps: Sequence[str], hour_offsets: Sequence[float]
    ) -> Callable:
        return lambda: (
            dt.datetime.fromisoformat(rng.choice(base_timestamps))
            + dt.timedelta(hours=rng.choice(hour_offsets))
            + rng.choice(TIMESTAMP_OFFSETS)
        )

    def generate_row(*samplers: Callable) -> tuple:
        return tuple(None if rng.random() < 0.08 else sampler() for sampler in samplers)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    def generate_table(count: int, *samplers: Callable) -> list[tuple]:
        return add_duplicates([generate_row(*samplers) for _ in range(count)])

    def generate_change_feed(
        count: int, key_sampler: Callable, *samplers: Callable
    ) -> list[tuple]:
        changes = []
        for change_id in rng.sample(range(10 * count), count):
            op = rng.choice(
                ["insert", "insert", "update", "update", "update", "delete", "DELETE"]
            )
            values = generate_row(*samplers)
            if op == "delete" and rng.random() < 0.7:
                values = (None,) * len(samplers)
            changed_at = feed_time()
            received_at = changed_at + dt.timedelta(hours=rng.choice([0, 0, 1, 2, 150]))
            changes.append(
                (change_id, op, key_sampler(), *values, changed_at, received_at)
            )
        return add_duplicates(changes)

    client_id = skewed_sampler(CLIENT_IDS)
    token_id = skewed_sampler(TOKEN_IDS)
    asin = skewed_sampler(ASINS)
    cost = uniform_sampler(COSTS)
    flag = uniform_sampler([True, False])
    mostly_true = uniform_sampler([True, True, True, False])
    history_time = timestamp_sampler(
        HISTORY_BASE_TIMESTAMPS, [0, 0, 5, 24, 30 * 24, 90 * 24]
    )
    feed_time = timestamp_sampler(
        FEED_BASE_TIMESTAMPS, [0, 0, 0.5, 1, 1.25, 24, 48, 72]
    )
    setting = uniform_sampler([0, 0, 0, 0, 1, -1, 2**31 - 1])
    amount = uniform_sampler(["0.00", "-40.00", "10.00", "10.00", "25.50", "999.99"])
    token_samplers = (
        client_id,
        uniform_sampler(CREDENTIALS),
        uniform_sampler(REGIONS),
        flag,
    )
    listing_samplers = (token_id, asin, cost, cost, mostly_true)
    overlapping_keywords = [
        (product_id, phrase_id, history_time())
        for product_id in range(50, 62)
        for phrase_id in rng.sample(range(1, 11), rng.choice([8, 9, 10, 10]))
    ]
    tables = {
        "client_account": generate_table(
            30, uniform_sampler(CLIENT_IDS), flag, history_time
        ),
        "plan_subscription": generate_table(
            90, client_id, uniform_sampler(PLANS), history_time, history_time
        ),
        "auth_token": generate_table(
            60, uniform_sampler(TOKEN_IDS[:-4]), *token_samplers, history_time
        ),
        "report_settings": generate_table(
            25, uniform_sampler(CLIENT_IDS), setting, setting, setting
        ),
        "monthly_sales": generate_table(
            260, client_id, uniform_sampler(MONTHS), amount, history_time
        ),
        "listing": generate_table(
            250, uniform_sampler(LISTING_IDS), *listing_samplers, history_time
        ),
        "tracked_product": generate_table(
            60, uniform_sampler(PRODUCT_IDS), client_id, asin, history_time
        ),
        "tracked_keyword": generate_table(
            260, skewed_sampler(PRODUCT_IDS), skewed_sampler(PHRASE_IDS), history_time
        )
        + overlapping_keywords,
        "search_phrase": generate_table(
            22, uniform_sampler(PHRASE_IDS), uniform_sampler(TEXTS)
        ),
        "token_change": generate_change_feed(160, token_id, *token_samplers),
        "listing_change": generate_change_feed(
            220, skewed_sampler([*LISTING_IDS[:25], 900, 901]), *listing_samplers
        ),
        "events": generate_table(
            200,
            uniform_sampler(range(150)),
            feed_time,
            client_id,
            uniform_sampler(["view", "View", ""]),
        ),
    }
    tables["auth_token"] += generate_table(
        40, uniform_sampler(range(200, 230)), *token_samplers, history_time
    )
    for name, samplers in (
        ("auth_token", token_samplers),
        ("listing", listing_samplers),
    ):
        retained_rows = rng.sample(tables[name], len(tables[name]) * 4 // 5)
        updated_rows = [
            (*row[:3], samplers[2](), *row[4:]) for row in retained_rows[:15]
        ]
        inserted_rows = generate_table(
            5, uniform_sampler(range(700, 710)), *samplers, history_time
        )
        tables[f"{name}_later"] = (
            add_duplicates(updated_rows + retained_rows[15:]) + inserted_rows
        )
    return tables


def generate_skewed_tables(
    seed: int, rows_per_hot_key: int = 150
) -> dict[str, list[tuple]]:
    """Generate edge-case tables with a few hot keys duplicated on both sides of their joins."""
    tables = generate_edge_case_tables(seed)
    for i in range(rows_per_hot_key):
        asin = f"B0000000{i:02}"
        tables["monthly_sales"].append((i, MONTHS[-1], 1))
        tables["plan_subscription"].append((i, "Gold"))
        tables["search_phrase"] += [(PHRASE_IDS[0], f"mug {i}"), (i, f"mug {i % 140}")]
        for key_index in (0, 1):
            shifted_id = i + 10 * key_index
            tables["auth_token"].append((TOKEN_IDS[key_index], shifted_id))
            tables["listing"].append(
                (None, TOKEN_IDS[key_index], asin, None, key_index or None, True)
            )
            added_at = [None, *HISTORY_BASE_TIMESTAMPS][(i + key_index) % 6]
            tables["tracked_product"].append(
                (PRODUCT_IDS[key_index], shifted_id, asin, added_at)
            )
            tables["tracked_product"].append(
                (PRODUCT_IDS[key_index], shifted_id, ASINS[0], added_at)
            )
            tables["tracked_keyword"].append(
                (PRODUCT_IDS[key_index], shifted_id, added_at)
            )
    return tables
