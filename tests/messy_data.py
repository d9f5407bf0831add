"""Generate a small restaurant dataset with nulls, ties, duplicates and boundary values throughout.

All names and malformed CSV lines are synthetic. Values are drawn from short lists so that key
collisions and tied totals occur far more often than they would in real data.
"""

import datetime as dt
from decimal import Decimal
from random import Random

from tests.building import build_delivery_rows
from tillhouse.etl.price_history import RELEASE_DELIVERY
from tillhouse.schemas import (
    INCOMING_LINES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_REQUESTS,
    PRODUCT_TYPES,
    PRODUCTS,
    Table,
)
from tillhouse.sources.deliveries import delivery_table

NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "Écho",
    "Zulu",
    'The "Big", One',
    "Cook’s",
    "Kilo",
    None,
]
CATEGORIES = ["Field", "field", "Sea", "Yard", "Étang", None]
INGREDIENTS = [
    "Green Olives",
    " green olives ",
    "OLIVES",
    "Olive Oil",
    "Olivés",
    "Ham",
    "Egg",
    "",
]
SIZES = ["small", "Small", "large", None]
PRICES = ["9.99", "9.99", "12.50", "20.00", "0.00", "-2.10", "7.25", "9999999.99", None]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 0, -1, -4, 50, None]
RECIPE_IDS = [f"r{number}" for number in range(14)] + ["R1", "ré"]
PRODUCT_IDS = [f"p{number}" for number in range(24)] + ["P1", "pé"]
INVALID_PRODUCT_IDS = ["p1 ", " P2", "", "ghost", "new1", "new2", None]
ORDER_IDS = [*range(-3, 330), 5_000_000_000, 5_000_000_007, 9_000_000_000]
DAYS = [
    *(
        "2014-01-31",
        "2014-02-01",
        "2014-06-15",
        "2014-12-31",
        "2015-01-01",
        "2015-01-02",
    ),
    *(
        "2015-01-03",
        "2015-01-31",
        "2015-02-01",
        "2015-03-01",
        "2015-06-30",
        "2015-07-01",
    ),
    *("2015-09-30", "2015-10-01", "2015-11-30", "2015-12-01", None),
]
TIMES = [
    *(
        "09:59:59",
        "10:00:00",
        "10:0:0",
        "11:00:00",
        "12:00:00",
        " 12:0:30 ",
        "12:01:00\r",
    ),
    *(
        "12:01:01",
        "14:59:59",
        "15:00:00",
        "\t18:00:00",
        "20:59:59",
        "23:00:00",
        "23:00:01",
    ),
    *("0:0:0", "24:00:00", "12:60:00", "12:30", "12:00:00.5", "noon", "", None),
]

# The second date has a daylight saving gap (a skipped hour) in North American time zones.
FEED_DAYS = ["2016-02-29", "2016-03-13"]
FEED_TIMES = [
    *("02:30:00", "09:59:59.999", "10:00:00", "10:10:00", "10:20:00.001", "10:15:00"),
    *("22:55:00", "23:00:00.999", "23:00:01", "23:59:59"),
]


def generate_messy_dataset(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for all input tables."""
    rng = Random(seed)
    headers = _generate_headers(rng, rng.sample(ORDER_IDS, 260))
    lines = _generate_lines(rng, range(1, 900))
    return {
        PRODUCT_TYPES: _generate_recipes(rng, rng.sample(RECIPE_IDS, 14)),
        PRODUCTS: _generate_products(rng, PRODUCT_IDS),
        ORDER_HEADERS: headers + _generate_duplicate_order_headers(rng),
        ORDER_LINES: lines + _generate_duplicate_order_lines(rng),
        INCOMING_LINES: _generate_incoming_lines(rng),
        ORDER_REQUESTS: _generate_requests(rng),
        **_generate_deliveries(rng, headers, lines),
        RELEASE_DELIVERY: _generate_releases(rng),
    }


def _generate_recipes(rng: Random, ids: list) -> list[tuple]:
    def random_ingredients() -> str | None:
        return rng.choice(
            [None, *[",".join(rng.choices(INGREDIENTS, k=rng.randrange(6)))] * 7]
        )

    return [
        (key, rng.choice(NAMES), rng.choice(CATEGORIES), random_ingredients())
        for key in ids
    ]


def _generate_products(rng: Random, ids: list) -> list[tuple]:
    prices = [price and Decimal(price) for price in PRICES]
    recipe_ids = [*RECIPE_IDS, "lost", None]
    return [
        (key, rng.choice(recipe_ids), rng.choice(SIZES), rng.choice(prices))
        for key in ids
    ]


def _generate_headers(rng: Random, ids: list) -> list[tuple]:
    days = [day and dt.date.fromisoformat(day) for day in DAYS]
    return [(key, rng.choice(days), rng.choice(TIMES)) for key in ids]


def _random_item(rng: Random) -> tuple:
    product_ids = rng.choice(
        [PRODUCT_IDS[:3], PRODUCT_IDS, PRODUCT_IDS, PRODUCT_IDS, INVALID_PRODUCT_IDS]
    )
    return rng.choice(product_ids), rng.choice(QUANTITIES)


def _generate_lines(rng: Random, ids: range | list) -> list[tuple]:
    order_ids = [None, *ORDER_IDS, *ORDER_IDS[:20] * 10]
    return [(key, rng.choice(order_ids), *_random_item(rng)) for key in ids]


def _generate_duplicate_order_headers(rng: Random) -> list[tuple]:
    return [
        (key, dt.date(2015, 1, 2), rng.choice(TIMES[4:8])) for key in range(1000, 1030)
    ]


def _generate_duplicate_order_lines(rng: Random) -> list[tuple]:
    items = [("p1", 1), ("p1", None), (None, 1)]
    order_ids = [key for key in range(1000, 1030) for _ in range(rng.randint(1, 2))]
    return [
        (3_000_000_000 + n, order_id, *rng.choice(items))
        for n, order_id in enumerate(order_ids)
    ]


def _random_timestamp(rng: Random) -> dt.datetime:
    return dt.datetime.fromisoformat(
        f"{rng.choice(FEED_DAYS)} {rng.choice(FEED_TIMES)}"
    )


def _generate_incoming_lines(rng: Random) -> list[tuple]:
    line_ids = [None, *range(860, 1150)]
    order_ids = [None, *ORDER_IDS[:30], *range(2000, 2025)]
    return [
        (
            arrival_id,
            rng.choice(line_ids),
            rng.choice(order_ids),
            *_random_item(rng),
            _random_timestamp(rng),
        )
        for arrival_id in rng.sample(range(-50, 5000), 400)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    unique_requests = [
        (key, *_random_item(rng), _random_timestamp(rng))
        for key in rng.sample(range(1000), 80)
    ]
    return unique_requests + rng.choices(unique_requests, k=40)


def _generate_deliveries(
    rng: Random, headers: list[tuple], lines: list[tuple]
) -> dict[Table, list[tuple]]:
    product_ids = rng.choices([*PRODUCT_IDS, None], k=30) + ["new1", "new2"]
    rows_by_table = {
        PRODUCTS: _generate_products(rng, product_ids)
        + [("p3", "r3", "small", "11.345"), ("new3", "r1")],
        ORDER_HEADERS: _generate_headers(rng, rng.choices(range(280, 400), k=150))
        + headers[:20],
        ORDER_LINES: _generate_lines(rng, rng.choices(range(850, 1300), k=500))
        + lines[:30],
    }
    deliveries = {
        delivery_table(t): _generate_csv_delivery(rng, rows, _render_unquoted_field)
        for t, rows in rows_by_table.items()
    }
    recipes = _generate_csv_delivery(
        rng,
        _generate_recipes(rng, rng.choices([*RECIPE_IDS, None], k=24)),
        _render_quoted_field,
    )
    encoded_recipes = [
        (file_name, line_no, text.encode("cp1252"))
        for file_name, line_no, text in recipes
    ]
    return {**deliveries, delivery_table(PRODUCT_TYPES): encoded_recipes}


def _generate_releases(rng: Random) -> list[tuple]:
    days = [day and dt.date.fromisoformat(day) for day in DAYS[2::2]]
    products = _generate_products(rng, rng.choices([*PRODUCT_IDS, None], k=150))
    return [
        (*line, rng.choice(days))
        for line in _generate_csv_delivery(rng, products, _render_unquoted_field)
    ]


def _render_unquoted_field(rng: Random, value: object) -> str:
    if value is None:
        return rng.choice(["", r"\N"])
    corrupted_values = [
        f"+{value}",
        f"0{value}",
        f" {value}",
        f"{value}.5",
        "9" * 25,
        "2015-02-30",
        '"x"',
    ]
    return rng.choice(corrupted_values) if rng.random() < 0.05 else str(value)


def _render_quoted_field(rng: Random, value: str | None) -> str:
    text = rng.choice(["", r"\N"]) if value is None else value
    must_quote = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.3
        else text
    )


def _generate_csv_delivery(rng: Random, rows: list[tuple], render_field) -> list[tuple]:
    files = {name: ["id,a,b,c"] for name in ("B.csv", "a 1+%.csv", "a=2.csv", "é.csv")}
    for row in rows:
        line = ",".join(render_field(rng, value) for value in row)
        suffix = rng.choice(["", "", "", "\r", "\r", ",extra"])
        empty_lines = ["", "\r"] if rng.random() < 0.1 else []
        rng.choice(list(files.values())).extend([line + suffix, *empty_lines])
    return build_delivery_rows({**files, "header_only.csv": ["id,a,b,c"]})
