"""Synthetic marketplace test data with valid primary keys and random edge cases everywhere else."""

from __future__ import annotations

import math
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from random import Random

from latewatch.schemas import PICKUP
from latewatch.sources.control import INCREMENTAL, default_rules
from tests.rows import (
    at,
    customer,
    item,
    bronze_row,
    order,
    payment,
    point,
    product,
    review,
    seller,
    translation,
)

WATERMARK = "2024-09-29 01:58:41"

# Covers a mistyped year, an isolated year, calendar and ISO year boundaries, both DST transitions in New York,
# and the watermark.
BASE_TIMESTAMPS = (
    "0024-06-15",
    "2019-06-15 12:00",
    "2021-01-03 23:59:59.999999",
    "2022-12-31 23:00",
    "2023-01-01",
    "2023-03-12 02:30",
    "2023-11-05 01:30",
    "2024-02-29",
    "2024-03-10 02:30",
    "2024-09-08 01:58:41",
    WATERMARK,
    "2024-10-01",
    "2024-12-30 08:00",
)
TIME_OFFSETS = (
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=-30),
    timedelta(hours=5),
    timedelta(days=1),
    timedelta(days=3, seconds=7.25),
    timedelta(days=9),
    timedelta(days=40),
)
STATES = ("SP", "SP", "RJ", "MG", "sp", "ÁC", "", None)
STATUSES = (
    "delivered",
    "delivered",
    "shipped",
    "shipped",
    "canceled",
    "Delivered",
    "delivered ",
    "",
    None,
)
TEXTS = (
    "São Paulo",
    "SAO PAULO ",
    'a "b", c',
    "two\nlines\r\n",
    "back\\slash\\",
    "NULL",
    "～",
    "🙂",
    " ",
    "",
    None,
)
AMOUNTS = ("10.00", "10.00", "0.01", "0.00", "-3.50", "99999999.99", None)
MEASURES = (1, 30, 500, 0, -1, 2**31 - 1, None)
ZIPS = (1, 2, 3, 4, 5, 6, 7, 99_999, None)
EDGE_CASE_COORDINATES = (
    90.0,
    -90.0,
    180.0,
    90.5,
    -181.0,
    0.0,
    math.nan,
    math.inf,
    None,
)
BRONZE_BATCHES = (
    ("20240301T020000", "2024-03-01"),
    ("20240310T020000", "2024-03-10"),
    ("20240310T020000", "2024-09-30"),
    ("20240928T020000", "2024-09-28"),
    ("20240929T020000", "2024-09-29"),
    ("20240929T020000", "2024-09-30"),
)


def generate_edge_case_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate all tables, with ``size`` orders. One customer, one order and one seller are hot keys."""
    rng = Random(seed)
    customer_ids = (
        f"c{max(0, rng.randrange(-size // 4, size // 2 + 9))}" for _ in range(size)
    )
    orders = [
        _generate_order(rng, f"o{i}", customer_id)
        for i, customer_id in enumerate(customer_ids)
    ]
    order_ids = [row["order_id"] for row in orders] + ["unknown", "O1"]
    categories = ("cama", "Cama", "mesa", 'a,"b"', None)
    numeric_fields = (
        "name_lenght",
        "description_lenght",
        "photos_qty",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )
    choice = rng.choice
    return {
        "shop_orders": orders,
        "order_items": _items(rng, orders),
        "order_payments": [
            payment(
                order_id,
                position,
                value=choice(AMOUNTS),
                kind=choice(("voucher", "bank_slip", None)),
            )
            for order_id in order_ids
            for position in rng.sample(range(-1, 9), choice((0, 1, 1, 3)))
        ],
        "order_reviews": _generate_reviews(rng, order_ids),
        "customers": [
            customer(
                f"c{i}",
                choice(ZIPS),
                choice(STATES),
                city=choice(TEXTS),
                buyer=f"b{rng.randrange(size // 3)}",
            )
            for i in range(size // 2)
        ],
        "sellers": [
            seller(f"s{i}", choice(ZIPS), choice(STATES[:4]), city=choice(TEXTS))
            for i in range(1, 16)
        ],
        "products": [
            product(
                f"p{i}",
                choice(categories),
                **{name: choice(MEASURES) for name in numeric_fields},
            )
            for i in range(30)
        ],
        "geolocation": _generate_geolocations(rng),
        "category_translation": [
            *(translation(choice(categories[::2]), choice(TEXTS)) for _ in range(9)),
            translation("Cama", None),
            translation(None, None),
            translation("", ""),
        ],
        "load_control": [
            asdict(
                replace(
                    rule,
                    last_watermark=WATERMARK if rule.load_type == INCREMENTAL else None,
                )
            )
            for rule in default_rules()
        ],
        "bronze_orders": _order_copies(
            rng, [*orders[size // 10 :], _generate_order(rng, "deleted", "c1")]
        ),
        "bronze_sellers": _generate_seller_snapshots(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    return at(rng.choice(BASE_TIMESTAMPS)) + rng.choice(TIME_OFFSETS)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.15 else value


def _generate_order(rng: Random, order_id: str, customer_id: str) -> dict:
    timestamps = [_random_timestamp(rng)]
    for _ in range(3):
        timestamps.append(timestamps[-1] + rng.choice(TIME_OFFSETS))
    timestamps.append(timestamps[-1] + rng.choice(TIME_OFFSETS) * rng.choice((-1, 1)))
    purchased, approved, picked_up, delivered, due = (
        _maybe_null(rng, ts) for ts in timestamps
    )
    milestones = {
        "approved": approved,
        "picked_up": picked_up,
        "delivered": delivered,
        "due": due,
    }
    return order(
        order_id,
        purchased,
        **milestones,
        status=rng.choice(STATUSES),
        customer=customer_id,
    )


def _items(rng: Random, orders: list[dict]) -> list[dict]:
    choice, items = rng.choice, []
    for i, row in enumerate([*orders, order("unknown")]):
        for position in range(len(orders) if i == 0 else choice((0, 1, 2, 5))):
            limit = (row[PICKUP] or _random_timestamp(rng)) + choice(
                TIME_OFFSETS
            ) * choice((-1, 1))
            ids = {
                "seller": f"s{max(1, rng.randrange(-7, 20))}",
                "product": f"p{rng.randrange(33)}",
            }
            amounts = {"price": choice(AMOUNTS), "freight": choice(AMOUNTS)}
            items.append(
                item(
                    row["order_id"],
                    position,
                    limit=_maybe_null(rng, limit),
                    **ids,
                    **amounts,
                )
            )
    return rng.sample(items, len(items))


def _generate_reviews(rng: Random, order_ids: list[str]) -> list[dict]:
    choice, reviews = rng.choice, []
    for order_id in [*order_ids, None, None]:
        review_id = _maybe_null(rng, f"r{rng.randrange(len(order_ids))}")
        answered = _random_timestamp(rng)
        for _ in range(choice((0, 1, 1, 4))):
            texts = {"title": choice(TEXTS), "message": choice(TEXTS)}
            timestamps = {
                "created": _maybe_null(rng, answered + choice(TIME_OFFSETS[:2])),
                "answered": _maybe_null(rng, answered),
            }
            reviews += [
                review(
                    review_id,
                    order_id,
                    choice((1, 2, 5, 5, 0, 6, None)),
                    **texts,
                    **timestamps,
                )
            ] * choice((1, 1, 2))
    return reviews


def _generate_geolocations(rng: Random) -> list[dict]:
    points = [point(7, None, 10.0), point(7, 91.0, 10.0)]
    for i, zip_prefix in enumerate((1, 2, 3, 4, 5, 6, None)):
        for _ in range(40):
            lat = -23 + i**2 / 4 + rng.gauss(0, 0.02)
            lng = -46 + rng.gauss(0, 0.02)
            if zip_prefix in (5, 6) and rng.random() < 0.3:
                lat = rng.choice(EDGE_CASE_COORDINATES)
                lng = rng.choice(EDGE_CASE_COORDINATES)
            points += [
                point(zip_prefix, lat, lng, rng.choice(STATES), city=rng.choice(TEXTS))
            ] * (1 + i % 2)
    return points


def _order_copies(rng: Random, orders: list[dict]) -> list[dict]:
    records = []
    for row in orders:
        for batch in rng.sample(BRONZE_BATCHES, rng.choice((1, 2, 5))):
            new_values = _generate_order(rng, row["order_id"], "c2")
            changed_cols = rng.sample(sorted(new_values), rng.choice((0, 0, 1, 4)))
            records += [
                bronze_row(
                    row | {name: new_values[name] for name in changed_cols}, *batch
                )
            ] * rng.choice((1, 1, 2))
    return rng.sample(records, len(records))


def _generate_seller_snapshots(rng: Random) -> list[dict]:
    choice, records = rng.choice, []
    for batch in BRONZE_BATCHES:
        for i in rng.sample(range(40), 30):
            row = seller(
                f"s{i}",
                choice((1, 1, 1, None)),
                choice(("SP", "SP", "SP", "sp")),
                city=TEXTS[i % 11],
            )
            records += [bronze_row(row, *batch)] * choice((1, 1, 2))
    return records
