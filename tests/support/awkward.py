"""Generate a small dataset with a high density of edge cases.

All data is synthetic, including the passwords, card numbers and malformed JSON.
"""

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.plain_star import calendar_row

LARGE_INT = 2**62
BASE_TIMESTAMP = datetime(2025, 1, 1)

PRODUCT_IDS = [*range(1, 31), -5, LARGE_INT]
USER_IDS = [*range(1, 41), -7, LARGE_INT]

LABELS = [None, "", " ", "a", "A", "a ", "é", "￿", "\U0001f600", 'q"\\']
AMOUNTS = [0.0, -0.0, 1.005, -1.005, 2.675, 0.1 + 0.2, 19.99, 250.0, 1e-9, 1234567.895]
EXTREME_AMOUNTS = [None, math.nan, math.inf, -math.inf, 1e16, 9e15, -9e15, 1e300]
EMAILS = [
    None,
    "",
    "nobody",
    " Ann@x.example ",
    "ann@X.example",
    "É@x.example",
    "é@x.example",
]
PHONES = [None, "", "123456", "+1 (234) 567", "1234567", "١٢٣٤٥٦٧٨"]

# Raw JSON literals, stored as strings so that forms such as 1e2 and 4.0 reach the parser unchanged.
INTEGER_JSON = [
    "3",
    "-0",
    "4.0",
    '"4"',
    '"007"',
    '"-2.00"',
    "1e2",
    "null",
    str(2**63 - 1),
]
NUMBER_JSON = [
    *INTEGER_JSON,
    "2.5",
    '"12.50"',
    "1.005",
    "1E-3",
    "12345678.125",
    "1" + "0" * 40,
]
NOT_NUMBER_JSON = [
    '""',
    '"12,50"',
    '"1e3"',
    '" 4"',
    '"4\\n"',
    '"+4"',
    '".5"',
    "true",
    "[1]",
    "{}",
]
NOT_INTEGER_JSON = [
    *NOT_NUMBER_JSON,
    "2.5",
    '"2.5"',
    "1e-1",
    str(2**63),
    f'"{2**63}"',
    "1e19",
]
TIMESTAMPS = [
    "2025-04-30T09:41:02.053Z",
    "2025-04-30T09:41:02.053+02:00",
    "2025-01-01T00:10:00-0530",
    "2025-03-09T02:30:00",
    "2025-04-30T09:41Z",
    "2025-04-30T09:41:02.123456789",
    "2025-02-30T00:00:00Z",
    "2025-04-30T25:00:00",
    "2025-04-30",
    "now",
    "",
    None,
]
BIRTH_DATES = [
    "1996-5-30",
    "2000-02-29",
    "1999-2-29",
    "96-5-30",
    "1996-5",
    "1996-5-30T0",
    "",
    None,
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    '"{\\"id\\": 1}"',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}}',
    '{"id": 1}]',
    '{"id": 1},{"id": 2}',
    "{'id': 1}",
    '{"id": 01}',
    '{"id": 1, "x": NaN}',
    '{"id": 1, "x": "\t"}',
]
MISSING_ID_JSON = ["{}", '{"id": null}', '{"ID": 1, "age": "x"}']


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    star_tables = _generate_star_tables(rng)
    return {
        **star_tables,
        **_generate_silver_tables(rng),
        "bronze_records": _generate_bronze_records(rng),
        "api_pages": _requests(rng),
        "run_events": _generate_run_events(rng),
    }


def _generate_star_tables(rng: random.Random) -> dict[str, list[dict]]:
    days = [date(2024, 10, 20) + timedelta(days=n) for n in range(73) if n % 11 != 5]
    calendar = [calendar_row(day) for day in days]

    product_ids = [*map(str, PRODUCT_IDS[4:]), "002", "3 ", "x"]
    products = [
        {
            "product_key": 3 * index + 1,
            "product_id": product_id,
            "product_name": rng.choice(LABELS),
            "category": rng.choice(LABELS[:5]),
            "subcategory": rng.choice(LABELS),
            "brand": rng.choice(LABELS[:2]),
            "created_at": BASE_TIMESTAMP,
        }
        for index, product_id in enumerate(product_ids)
    ]

    customers = []
    surrogate_keys = iter(rng.sample(range(2**40, 2**40 + 999), 400))
    for customer_id in [*map(str, USER_IDS[4:]), "01", ""]:
        hours = sorted(
            rng.sample(
                range(0, 1700, 12), 30 if customer_id == "9" else rng.randint(1, 3)
            )
        )
        starts = [datetime(2024, 10, 22) + timedelta(hours=hour) for hour in hours]
        for start, end in itertools.zip_longest(starts, starts[1:]):
            if rng.random() < 0.15:
                end = rng.choice(
                    [None, start, start + timedelta(hours=1), BASE_TIMESTAMP]
                )
            attributes = (
                "customer_name",
                "email",
                "city",
                "country",
                "customer_segment",
            )
            customers.append(
                {name: rng.choice(LABELS[:4]) for name in attributes}
                | {"customer_key": next(surrogate_keys), "customer_id": customer_id}
                | {"state": rng.choice([*LABELS, "b", "c"]), "created_at": start}
                | {"valid_from": start, "valid_to": end}
                | {"is_current": (start == starts[-1]) != (rng.random() < 0.1)}
            )

    facts = {}
    date_keys = [row["date_key"] for row in calendar if row["day_number"] != 3] + [
        19990101
    ]
    for order_id in [*map(str, range(1, 200)), "", "01"]:
        basket = rng.sample(products[:5], rng.randint(0, 5)) + rng.sample(
            products[:-1], 1
        )
        customer_key = rng.choice([*customers, {"customer_key": 5}])["customer_key"]
        order_date_keys = rng.sample(date_keys, rng.randint(1, 2)) + [20241230] * (
            len(order_id) < 2
        )
        order_products = basket if order_id else products[:-1]
        for date_key, product in itertools.product(order_date_keys, order_products):
            gross = Decimal(rng.choice(["0", "-3", "10", "10", "25.55"]))
            discount = Decimal(rng.choice(["0", "-1", "0.99", "1", "2", "10"]))
            facts[order_id, product["product_id"], date_key] = {
                "order_id": order_id,
                "order_item_id": product["product_id"],
                "order_date_key": date_key,
                "customer_key": (
                    customer_key
                    if rng.random() < 0.95
                    else customers[0]["customer_key"]
                ),
                "product_key": product["product_key"] if rng.random() < 0.97 else -1,
                "quantity": rng.choice([0, -2, 1, 1, 3, 2**31 - 1]),
                "unit_price": gross,
                "gross_amount": gross,
                "discount_amount": discount,
                "net_amount": gross - discount,
                "order_status": rng.choice([None, "completed"]),
                "source_system": rng.choice([None, "legacy"]),
                "loaded_at": datetime(2024, 11, 20, 23, 59, 59),
            }
    fact_rows = [
        fact | {"order_key": 2**33 + n} for n, fact in enumerate(facts.values())
    ]
    fact_rows.append(
        fact_rows[0] | {"order_key": 1, "order_id": "alone", "order_item_id": "loner"}
    )
    return {
        "dim_date": calendar,
        "dim_product": products,
        "dim_customer": customers,
        "fact_orders": fact_rows,
    }


def _generate_silver_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate daily snapshots that are clean, have null measures, or also violate constraints."""
    scenarios = {
        date(2024, 11, 5): ("products users carts cart_items", "clean"),
        date(2024, 12, 29): ("products users carts cart_items", "wild"),
        date(2024, 12, 30): ("products users carts cart_items", "clean"),
        date(2025, 1, 1): ("users", "clean"),
        date(2025, 1, 2): ("products carts cart_items", "nulls"),
        date(2025, 1, 4): ("products users carts", "clean"),
    }
    silver = {
        f"silver_{name}": [] for name in ("products", "users", "carts", "cart_items")
    }
    for day, (table_names, scenario) in scenarios.items():
        snapshot = _generate_silver_snapshot(rng, scenario)
        for name in table_names.split():
            audit_columns = {"ingestion_date": day, "ingested_at": BASE_TIMESTAMP}
            silver[f"silver_{name}"] += [row | audit_columns for row in snapshot[name]]
    return silver


def _generate_silver_snapshot(
    rng: random.Random, scenario: str
) -> dict[str, list[dict]]:
    def sample_value(typical: list, extreme: list):
        return rng.choice(
            extreme if scenario == "wild" and rng.random() < 0.12 else typical
        )

    amounts = [*AMOUNTS, None] if scenario == "nulls" else AMOUNTS
    products = [
        {
            "product_id": product_id,
            "title": sample_value(
                ["a", "a", None, "\U0001f600" * 255], ["x" * 255 + " "]
            ),
            "category": rng.choice(["a", "a", "a", *LABELS[:5]]),
            "price": sample_value([1.005, 1.005, 0.0, -0.0, None], EXTREME_AMOUNTS),
            "rating": sample_value([9.994, -9.994, None], [9.995, -9.996, math.nan]),
            "stock": sample_value(
                [None, 0, -1, 1, 2**31 - 1, 2**31 - 1], [2**31, -(2**31) - 1]
            ),
            "tags": rng.choice(["", "a,b"]),
            "created_at_source": rng.choice(
                [None, datetime(2025, 3, 9, 2, 30), BASE_TIMESTAMP]
            ),
        }
        for product_id in rng.sample(PRODUCT_IDS[1:], 26)
    ]
    users = [
        {
            "user_id": user_id,
            "first_name": rng.choice([None, "", "Ann", "Ann", "Ann", "Ann"]),
            "last_name": None if user_id % 2 else "Lee",
            "email": rng.choice(EMAILS if user_id < 9 else EMAILS[:2]),
            "phone": (
                rng.choice(PHONES)
                if user_id < 15
                else f"555-{user_id + rng.randint(0, 1):04}"
            ),
            "age": sample_value(
                [[None, 24, 25, 39, 40, 54, 55, -1][user_id % 8]], [LARGE_INT]
            ),
            "birth_date": rng.choice([None, date(1500, 1, 1)]),
            "state": rng.choice([None, "", "", None, "a"]),
            "state_code": sample_value(["é" * 10], ["é" * 11]),
            "address": rng.choice(LABELS),
        }
        for user_id in rng.sample(USER_IDS[1:], 35)
    ]
    carts = [
        {
            "cart_id": cart_id,
            "user_id": rng.choice([*USER_IDS, None, None, 1, 1]),
            "total": sample_value([*AMOUNTS, None], EXTREME_AMOUNTS),
            "discounted_total": sample_value([None, None, 0.0], EXTREME_AMOUNTS),
            "total_products": sample_value([None, 0, 1], [LARGE_INT]),
            "total_quantity": sample_value([None, None, 0], [LARGE_INT]),
        }
        for cart_id in rng.sample(range(1, 31), 26)
    ]
    cart_items = [
        {
            "cart_id": cart_id,
            "product_id": product_id,
            "title": sample_value(LABELS, ["x" * 256]),
            "price": sample_value(amounts, EXTREME_AMOUNTS),
            "quantity": sample_value([0, -1, 1, 2, -(2**31)], [None, 2**31]),
            "total": sample_value(amounts, EXTREME_AMOUNTS),
            "discount_percentage": sample_value([None, 999.994], [999.995]),
            "discounted_total": sample_value(amounts, EXTREME_AMOUNTS),
        }
        for cart_id in range(1, 29)
        for product_id in {
            sample_value(PRODUCT_IDS[:12] + PRODUCT_IDS[-2:], [None]) for _ in range(5)
        }
    ]
    if scenario == "wild":
        for item in cart_items[::10]:
            item |= {"total": 9e15, "discounted_total": -9e15}
    return {
        "products": products,
        "users": users,
        "carts": carts,
        "cart_items": cart_items,
    }


def _record(rng: random.Random, entity: str, dirty: bool) -> str:
    if dirty and rng.random() < 0.3:
        return rng.choice(MALFORMED_JSON + MISSING_ID_JSON)

    def build_object(**members: str) -> str:
        sampled_members = (
            f'"{k}": {v}' for k, v in members.items() if k == "id" or rng.random() < 0.9
        )
        return "{" + ", ".join(sampled_members) + "}"

    def sample_value(valid: list[str], invalid: list[str]) -> str:
        return rng.choice(invalid if dirty and rng.random() < 0.06 else valid)

    def sample_string(choices: list = LABELS) -> str:
        return json.dumps(rng.choice(choices), ensure_ascii=rng.random() < 0.5)

    def sample_integer() -> str:
        return sample_value(
            INTEGER_JSON if dirty else INTEGER_JSON[:7], NOT_INTEGER_JSON
        )

    def sample_number() -> str:
        return sample_value(
            NUMBER_JSON if dirty else NUMBER_JSON[9:14], NOT_NUMBER_JSON
        )

    def sample_id(ids: list[int]) -> str:
        entity_id = rng.choice(ids[:12] + ids[-2:])
        return sample_value(
            [f"{entity_id}", f"{entity_id}", f'"{entity_id}"', f"{entity_id}.0"],
            NOT_INTEGER_JSON,
        )

    if entity == "products":
        dimensions = build_object(
            width=sample_number(), height=sample_number(), depth=sample_number()
        )
        return build_object(
            id=sample_id(PRODUCT_IDS),
            title=sample_string(),
            category=sample_string(),
            Price='"ignored"',
            price=sample_number(),
            stock=sample_integer(),
            dimensions=rng.choice([dimensions, dimensions, "null", '"large"', "[]"]),
            tags=rng.choice(['["a", null, "b,c"]', "[]", "null", '[""]', '"a"']),
            meta=build_object(
                createdAt=sample_string(TIMESTAMPS), updatedAt=sample_string(TIMESTAMPS)
            ),
            reviews='[{"rating": "bad", "rating": 2}]',
        )
    if entity == "users":
        return build_object(
            id=sample_id(USER_IDS),
            firstName=sample_string(),
            lastName=sample_string(),
            age=sample_integer(),
            birthDate=sample_string(BIRTH_DATES),
            address=rng.choice(
                [
                    build_object(
                        address=sample_string(),
                        city=sample_string(),
                        state=sample_string(),
                    ),
                    "null",
                ]
            ),
            company=build_object(name=sample_string(), title=sample_string()),
            password=sample_string(["made-up-secret", "", None]),
            bank=rng.choice(["{}", "null", '{"cardNumber": "made-up-card"}']),
            IP='"192.0.2.1"',
        )
    cart_items = [
        f'{{"id": {sample_id(PRODUCT_IDS)}, "title": {sample_string()}, "price": {sample_number()}, '
        f'"quantity": {sample_integer()}, "total": {sample_number()}, "discountedTotal": {sample_number()}}}'
        for _ in range(rng.randint(0, 4))
    ]
    if dirty:
        cart_items += rng.sample(
            ["{}", "null", '{"id": null, "quantity": 2}'], rng.randint(0, 2)
        )
    items_json = rng.choice([f"[{', '.join(cart_items)}]"] * 6 + ["null", "{}"])
    padding = rng.choice(["", " \n"])
    cart = build_object(
        id=sample_id([*range(1, 15)]),
        userId=sample_id(USER_IDS),
        total=sample_number(),
        products=items_json,
    )
    return padding + cart + padding


def _generate_bronze_records(rng: random.Random) -> list[dict]:
    scenarios = {
        date(2025, 1, 5): ("products users carts", False),
        date(2025, 1, 6): ("products users carts", True),
        date(2025, 1, 7): ("products users carts", False),
        date(2025, 1, 9): ("users", False),
    }
    records = [
        {"entity": entity, "ingestion_date": day, "seq": seq}
        | {"payload": _record(rng, entity, dirty)}
        for day, (entities, dirty) in scenarios.items()
        for entity in entities.split()
        for seq in rng.sample(range(-(2**40), 2**40), 150 if dirty else 25)
    ]
    coupon_payloads = {
        date(2025, 1, 5): '{"code": 1}',
        date(2025, 1, 6): "{}",
        date(2025, 1, 8): '{"": []}',
    }
    return records + [
        {"entity": "coupons", "ingestion_date": day, "seq": 0, "payload": payload}
        for day, payload in coupon_payloads.items()
    ]


def _requests(rng: random.Random) -> list[dict]:
    """Generate API request logs with one scenario per date.

    Covers complete pulls, missing pages, invalid records, a missing entity and empty pulls.
    """
    scenarios = {
        8: "whole",
        9: "lossy",
        10: "bad records",
        11: "no users",
        12: "whole",
        13: "only carts",
    }
    requests = []
    for (day, scenario), entity, shard in itertools.product(
        scenarios.items(), ("products", "users", "carts", "Carts"), (-1, 0, 7)
    ):
        if (scenario, entity) == ("no users", "users"):
            continue
        total = (
            0 if scenario == "only carts" and entity != "carts" else rng.randint(4, 9)
        )
        for offset in range(0, max(total, 1), 3):
            page = {
                "ingestion_date": date(2025, 1, day),
                "entity": entity,
                "shard": shard,
            }
            page |= {
                "page_skip": offset,
                "page_limit": 3,
                "requested_at": BASE_TIMESTAMP,
            }
            attempt_sequences = [
                [(1, 200)],
                [(1, None), (2, 200)],
                [(1, 503), (2, 200), (3, 200)],
                [(1, 200)] * 2,
            ]
            if scenario == "lossy":
                attempt_sequences += [
                    [(1, 500), (2, 429), (3, None), (4, 200), (5, 301), (9, 404)]
                ]
            for attempt, status in rng.choice(attempt_sequences):
                body = _generate_response_body(
                    rng, entity, scenario, min(3, total - offset), total
                )
                elapsed_ms = (
                    rng.choice([None, rng.randint(1, 40)])
                    if entity != "Carts"
                    else None
                )
                requests.append(
                    page
                    | {"attempt": attempt, "http_status": status, "body": body}
                    | {"elapsed_ms": elapsed_ms}
                )
    rng.shuffle(requests)
    return [
        request | {"request_id": request_id}
        for request_id, request in enumerate(requests)
    ]


def _generate_response_body(
    rng: random.Random, entity: str, scenario: str, count: int, total: int
) -> str | None:
    records = [_record(rng, entity, dirty=False) for _ in range(count)]
    if scenario == "bad records":
        records[0] = rng.choice(
            ["null", "7", '"gone"', '"{\\"id\\": 1}"', "[1.50]", "{}", "true"]
        )
    body = f'{{"{entity}": [{", ".join(records)}], "total": {total}}}'
    if scenario != "lossy":
        return body
    return rng.choice(
        [
            *[body] * 3,
            None,
            body[:-1],
            body + "}",
            f"[{body}]",
            f'{{"{entity}": [{records[0]}], "total": {total + 1}}}',
            f'{{"{entity}": [{records[0]}], "total": "{total}"}}',
            f'{{"{entity}": {records[0]}, "total": {total}.0}}',
            f'{{"items": [{records[0]}], "total": {total}}}',
        ]
    )


def _generate_run_events(rng: random.Random) -> list[dict]:
    """Generate run events spanning the end of daylight saving time in the test time zone."""
    events = []
    durations = [
        timedelta(microseconds=n) for n in (-1, 0, 1999, 3600 * 10**6, 3600 * 10**6 + 1)
    ]
    for run_id in range(1, 400):
        started_at = datetime(2024, 11, 2, 20) + timedelta(
            minutes=20 * rng.randint(0, 90)
        )
        terminal_statuses = rng.choice(
            [["success"]] * 5
            + [["failed"]] * 3
            + [["success", "failed"], [], ["FAILED"]]
        )
        run = {"run_id": run_id, "job_name": rng.choice(["load", "Load"])}
        for status in ["running"] * (rng.random() < 0.9) + terminal_statuses:
            event = run | {
                "status": status,
                "event_at": started_at
                + (timedelta() if status == "running" else rng.choice(durations)),
                "source_name": rng.choice([None, "", "big", "big", "big", "big"]),
                "extracted_rows": rng.choice(
                    [None, 0, 49, 50, 100, 100, 100, 200, 201]
                ),
                "inserted_rows": rng.choice([None, 5]),
                "error_message": rng.choice([None, f"error {run_id}"]),
            }
            events += [event] * rng.choice([1, 1, 2])
    return events
