"""A synthetic restaurant dataset, small enough to verify every result by hand."""

import datetime as dt
from decimal import Decimal

from tillhouse.schemas import (
    INCOMING_LINES,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_TYPES,
    PRODUCTS,
)

NOON = dt.datetime(2016, 1, 2, 12, 0, 0)
NIGHT = dt.datetime(2016, 1, 2, 3, 0, 0)

SMALL_DATASET = {
    # The keyword as "Olives" and "olives", a near match ("Olive Oil") and a null ingredient list.
    PRODUCT_TYPES: [
        ("t1", "Alpha", "Veggie", "Tomatoes, Green Olives"),
        ("t2", "Bravo", "Classic", "Ham, Cheese"),
        ("t3", "Charlie", "Veggie", "black olives, Feta"),
        ("t4", "Delta", "Supreme", "Jalapeño, Olive Oil"),
        ("t5", "Echo", "Chicken", None),
        ("t6", "Foxtrot", "Classic", 'Basil, "Hot" Honey'),
    ],
    # One recipe in two sizes, and one product whose recipe is missing.
    PRODUCTS: [
        ("t1_s", "t1", "S", Decimal("10.00")),
        ("t1_l", "t1", "L", Decimal("20.50")),
        ("t2_m", "t2", "M", Decimal("12.25")),
        ("t3_m", "t3", "M", Decimal("16.00")),
        ("t4_l", "t4", "L", Decimal("18.75")),
        ("t5_s", "t5", "S", Decimal("9.50")),
        ("t6_xl", "t6", "XL", Decimal("25.95")),
        ("t9_s", "t9", "S", Decimal("11.00")),
    ],
    # Boundary times for business hours and meal periods, nulls, and an order without lines.
    ORDER_HEADERS: [
        (1, dt.date(2015, 1, 4), "09:59:59"),
        (2, dt.date(2015, 1, 5), "10:00:00"),
        (3, dt.date(2015, 1, 5), "14:59:59"),
        (4, dt.date(2015, 3, 1), "15:00:00"),
        (5, dt.date(2015, 6, 30), "20:59:59"),
        (6, dt.date(2015, 9, 1), "21:00:00"),
        (7, dt.date(2015, 12, 31), "23:00:00"),
        (8, dt.date(2015, 12, 31), "23:00:01"),
        (9, None, None),
        (10, dt.date(2015, 2, 28), "9:5:7"),
    ],
    # A tie for fifth place, an unknown product and an orphan line with no order header.
    ORDER_LINES: [
        (1, 1, "t1_s", 1),
        (2, 2, "t1_l", 2),
        (3, 3, "t2_m", 3),
        (4, 3, "t1_s", 4),
        (5, 4, "t3_m", 2),
        (6, 5, "t4_l", 4),
        (7, 6, "t5_s", 5),
        (8, 7, "t6_xl", 3),
        (9, 8, "t2_m", 3),
        (10, 9, "t3_m", 1),
        (11, 5, "t9_s", 1),
        (12, 5, "ghost", 1),
        (13, 99, "t1_s", 1),
    ],
    # Three valid lines, then one for each rejection scenario.
    INCOMING_LINES: [
        (1, 14, 2, "t3_m", 1, NOON),
        (2, 15, 50, "t2_m", 2, NOON),
        (3, 16, 50, "t1_s", 1, NIGHT),
        (4, 17, 51, "ghost", 1, NOON),
        (5, 18, 8, "t1_s", 1, NOON),
        (6, 19, 9, "t1_s", 1, NOON),
        (7, 20, 8, "ghost", 1, NOON),
        (8, 2, 2, "t1_s", 1, NOON),
        (9, 21, None, "t1_s", 1, NOON),
    ],
}
