"""A small retail dataset with dirty data and skewed keys. All names, emails and texts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

HUGE_ID = 2**62 + 1
CUSTOMER_IDS = [-5, *range(1, 40), HUGE_ID]
ORDER_IDS = [*range(1, 120), 2**33, HUGE_ID]
PRODUCT_IDS = [0, *range(1, 16), HUGE_ID]
ITEM_IDS = [*range(1, 700), HUGE_ID]
MISSING_ID = 9999

LONG_NAMES = ["🌿" * 255, "x" * 256]
NAMES = [
    None,
    "",
    "  ",
    "Ann Lee",
    "\tANN LEE \r\n",
    "Ann  Lee",
    "\xa0Bo\xa0",
    "ÉLAN\f",
    "ΟΔΟΣ",
    "İL",
    *LONG_NAMES,
]
EMAILS = [
    None,
    "",
    "a@b.c",
    "a@b.cd",
    "🌿🌿🌿",
    " a@b  ",
    " " * 7,
    "Shared@Shop.test",
    " shared@shop.test\t",
]
MONEY_AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0.00",
            "-4.50",
            "0.01",
            "0.02",
            "19.99",
            "19.99",
            "250.00",
            "7.35",
            "99999999.99",
        ],
    ),
]
QUANTITIES = [None, 0, -2, 1, 1, 2, 3, 5, 10, 2**31 - 1]
DESCRIPTIONS = [
    None,
    "",
    'soft, "warm"\nwool',
    "steel pan",
    "STEEL pan ",
    "long " * 9000,
]
CATEGORIES = [None, "", " ", "Kitchen", " kitchen\t", "TOYS", "Ärt"]

# Query cutoffs, adjacent timestamps, and daylight saving transitions in some time zones.
ONE_MICROSECOND = timedelta(microseconds=1)
LOAD_TIMESTAMPS = [
    datetime(2024, 3, 1, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 11, 2, 1, 30),
    datetime(2024, 11, 4, 1, 30),
    datetime(2024, 11, 4, 1, 30) + ONE_MICROSECOND,
    datetime(2025, 1, 1) - ONE_MICROSECOND,
    datetime(2025, 1, 1),
    datetime(2025, 5, 1),
    datetime(2025, 5, 12),
    datetime(2025, 6, 1, 2),
]
DAYS = (-200, -90, 0, 1, 17, 62, 63, 106, 107, 167, 168, 196, 197, 199)
DATES = [
    None,
    date(1970, 1, 1),
    date(2042, 3, 15),
    *(date(2024, 11, 14) + timedelta(days) for days in DAYS),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_timestamp() -> datetime | None:
        offsets = [
            timedelta(0),
            ONE_MICROSECOND,
            -ONE_MICROSECOND,
            timedelta(days=-7),
            timedelta(days=30),
            timedelta(days=31),
        ]
        return (
            None
            if rng.random() < 0.1
            else rng.choice(LOAD_TIMESTAMPS) + rng.choice(offsets)
        )

    def generate_foreign_key(ids: list[int]) -> int | None:
        return rng.choices(
            [ids[1], None, MISSING_ID, rng.choice(ids)], weights=[7, 1, 1, 12]
        )[0]

    def generate_email() -> str | None:
        return (
            rng.choice(EMAILS)
            if rng.random() < 0.4
            else f"Person{rng.randrange(90)}@shop.test"
        )

    table_specs = {
        "customers": (CUSTOMER_IDS, lambda: (rng.choice(NAMES), generate_email())),
        "orders": (
            ORDER_IDS,
            lambda: (
                generate_foreign_key(CUSTOMER_IDS),
                rng.choice(DATES),
                rng.choice(MONEY_AMOUNTS),
            ),
        ),
        "products": (
            PRODUCT_IDS,
            lambda: (
                rng.choice(NAMES),
                rng.choice(DESCRIPTIONS),
                rng.choice(MONEY_AMOUNTS),
            ),
        ),
        "order_items": (
            ITEM_IDS,
            lambda: (
                generate_foreign_key(ORDER_IDS),
                generate_foreign_key(PRODUCT_IDS),
                rng.choice(QUANTITIES),
            ),
        ),
    }
    tables = {}
    for name, (ids, generate_values) in table_specs.items():
        source_rows, bronze_rows = [], []
        for key in ids:
            current_row = (
                key,
                *generate_values(),
                generate_timestamp(),
                generate_timestamp(),
            )
            load_timestamps = rng.sample(
                LOAD_TIMESTAMPS, rng.choice([0, 1, 1, 2, 3, 4])
            )
            if key == ids[2]:
                # Hot key: this ID accounts for about a third of the rows.
                load_timestamps = [
                    load_ts + timedelta(minutes=-n)
                    for load_ts in LOAD_TIMESTAMPS
                    for n in range(1 + len(ids) // len(LOAD_TIMESTAMPS))
                ]
            for load_ts in sorted(load_timestamps):
                bronze_rows += [(*current_row, load_ts)] * rng.choice([1, 1, 1, 2])
                updated_row = (
                    key,
                    *generate_values(),
                    current_row[-2],
                    generate_timestamp(),
                )
                current_row = tuple(
                    rng.choice([old, old, new])
                    for old, new in zip(current_row, updated_row)
                )
            if rng.random() < 0.9:
                source_rows.append(current_row)
        rng.shuffle(bronze_rows)
        tables |= {f"src_{name}": source_rows, f"bronze_{name}": bronze_rows}

    id_formats = [
        "{}",
        "{}",
        "{}",
        " {} ",
        "000000000000000000000{}",
        "{}\n",
        "+{}",
        "{}.0",
        "SKU-{}",
        "{}" + "9" * 20,
    ]
    listing_ids = [
        None,
        *(rng.choice(id_formats).format(key) for key in PRODUCT_IDS * 3),
    ]
    listings = [
        (
            key,
            rng.choice(NAMES),
            rng.choice(CATEGORIES),
            rng.choice(MONEY_AMOUNTS),
            rng.choice([None, True, False]),
        )
        for key in listing_ids
    ]
    return tables | {"product_listings": listings + listings[:5]}
