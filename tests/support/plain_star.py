"""Row-by-row Python reference implementation of the warehouse load."""

import copy
import math
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.support.tables import read_rows
from tillhouse.schemas import SNAPSHOT_TABLES

MEASURES = ("quantity", "unit_price", "gross_amount", "net_amount", "discount_amount")

_read_rows_cached = cache(read_rows)


def key_of(day: date) -> int:
    return int(day.isoformat().replace("-", ""))


def calendar_row(day: date) -> dict:
    return {
        "date_key": key_of(day),
        "full_date": day,
        "day_number": day.day,
        "day_name": f"{day:%A}",
        "week_number": int(f"{day:%W}"),
        "month_number": day.month,
        "month_name": f"{day:%B}",
        "quarter_number": math.ceil(day.month / 3),
        "year_number": day.year,
        "is_weekend": f"{day:%a}" in ("Sat", "Sun"),
    }


def cents(value: float | Decimal | None, precision: int = 18) -> Decimal | None:
    """Round the value's shortest decimal representation to two places, with ties away from zero.

    Returns None if the value is null, is not finite or overflows ``precision``.
    """
    if value is None or not math.isfinite(value) or abs(value) > 10**precision:
        return None
    amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10 ** (precision - 2) else None


def to_int32(value: int | None) -> int | None:
    return value if value is not None and -(2**31) <= value < 2**31 else None


def find_constraint_violations(table_name: str, row: dict) -> dict[str, str]:
    """Return the violation for each column whose value does not fit its warehouse type."""
    violations = {}
    for field in SNAPSHOT_TABLES[table_name].fields:
        base_type, size = re.match(r"(\w+)\(?(\d*)", field.warehouse_type).groups()
        if (value := row[field.name]) is None:
            continue
        if base_type == "varchar" and len(value) > int(size):
            violations[field.name] = "too_long"
        if base_type == "int" and to_int32(value) is None:
            violations[field.name] = "out_of_range"
        if base_type == "decimal" and cents(value, int(size)) is None:
            violations[field.name] = "out_of_range"
    return violations


def is_valid_row(table_name: str, row: dict) -> bool:
    return not find_constraint_violations(table_name, row) and (
        table_name != "cart_items" or row["product_id"] is not None
    )


def read_silver(data_dir: str) -> dict[str, list[dict]]:
    return {name: read_rows(data_dir, f"silver_{name}") for name in SNAPSHOT_TABLES}


def read_joined_facts(data_dir: str, *dimensions: str) -> list[dict]:
    """Read the fact table and inner join it to each of the given dimensions."""
    facts = _read_rows_cached(data_dir, "fact_orders")
    for name in dimensions:
        dimension_key = name.replace("dim_", "") + "_key"
        rows_by_key = {row[dimension_key]: row for row in read_rows(data_dir, name)}
        foreign_key = "order_date_key" if name == "dim_date" else dimension_key
        facts = [
            rows_by_key[fact[foreign_key]] | fact
            for fact in facts
            if fact[foreign_key] in rows_by_key
        ]
    return facts


def get_ingestion_dates(*tables: list[dict]) -> list[date]:
    return sorted({row["ingestion_date"] for rows in tables for row in rows})


def filter_by_date(rows: list[dict], day: date) -> list[dict]:
    return [row for row in rows if row["ingestion_date"] == day]


def get_snapshot(silver: dict[str, list[dict]], day: date) -> dict[str, list[dict]]:
    return {name: filter_by_date(rows, day) for name, rows in silver.items()}


class ReferenceStarSchema:
    """In-memory star schema stored as lists of dicts, optionally initialized from a dataset."""

    def __init__(self, data_dir: str | None = None):
        self.raw = {name: [] for name in SNAPSHOT_TABLES}
        self.products, self.customers, self.facts = (
            read_rows(data_dir, name) if data_dir else []
            for name in ("dim_product", "dim_customer", "fact_orders")
        )

    def load(
        self, silver: dict, day: date, loaded_at: datetime, quarantine: bool = False
    ):
        """Load one date's snapshot and return its row counts, or None if the load is rejected."""
        staged, counts = copy.deepcopy(self), Counter()
        for name, rows in silver.items():
            valid_rows = [row for row in rows if is_valid_row(name, row)]
            staged.raw[name] = valid_rows or staged.raw[name]
            counts.update(
                {
                    f"{name}_unfit": len(rows) - len(valid_rows),
                    "raw_rows": len(valid_rows),
                }
            )
        counts.update(staged.merge_products(staged.raw["products"], loaded_at))
        counts.update(staged.merge_customers(staged.raw["users"], loaded_at))
        counts.update(
            staged.merge_facts(
                staged.raw["cart_items"], staged.raw["carts"], day, loaded_at
            )
        )
        invalid_count = counts["bad_measure"] + sum(
            counts[f"{name}_unfit"] for name in silver
        )
        if invalid_count and not quarantine:
            return None
        vars(self).update(vars(staged))
        return counts

    def merge_products(self, products: list[dict], loaded_at: datetime) -> Counter:
        counts = Counter()
        products_by_id = {row["product_id"]: row for row in self.products}
        for product in products:
            product_id = str(product["product_id"])
            if product_id not in products_by_id:
                key = _next_key(self.products, "product_key")
                products_by_id[product_id] = {
                    "product_key": key,
                    "product_id": product_id,
                }
                products_by_id[product_id] |= {
                    "subcategory": None,
                    "created_at": loaded_at,
                }
                self.products.append(products_by_id[product_id])
                counts["products_added"] += 1
            products_by_id[product_id].update(
                product_name=product["title"],
                category=product["category"],
                brand=product["brand"],
            )
        return counts

    def merge_customers(self, users: list[dict], loaded_at: datetime) -> Counter:
        counts = Counter()
        for user in users:
            incoming, is_unchanged = _get_tracked_attributes(user), False
            for version in self._current(user["user_id"]):
                if all(
                    (version[name] or "") == (value or "")
                    for name, value in incoming.items()
                ):
                    is_unchanged = True
                else:
                    version.update(valid_to=loaded_at, is_current=False)
                    counts["versions_closed"] += 1
            if not is_unchanged:
                incoming["customer_key"] = _next_key(self.customers, "customer_key")
                incoming.update(
                    customer_id=str(user["user_id"]), is_current=True, valid_to=None
                )
                self.customers.append(
                    incoming | {"valid_from": loaded_at, "created_at": loaded_at}
                )
                counts["versions_opened"] += 1
        return counts

    def merge_facts(
        self, cart_items: list[dict], carts: list[dict], day: date, loaded_at
    ) -> Counter:
        counts = Counter()
        customer_versions_by_cart = {
            cart["cart_id"]: self._current(cart["user_id"]) for cart in carts
        }
        product_keys = {row["product_id"]: row["product_key"] for row in self.products}
        existing_facts = {
            (fact["order_id"], fact["order_item_id"]): fact
            for fact in self.facts_on(day)
        }
        next_key = _next_key(self.facts, "order_key")
        for item in cart_items:
            order_id = str(item["cart_id"])
            item_id = str(item["product_id"])
            versions = customer_versions_by_cart.get(item["cart_id"])
            if (
                not versions
                or item["product_id"] is None
                or item_id not in product_keys
            ):
                counts["unmatched_lines"] += 1
                continue
            values = _compute_measures(item) | {
                "order_status": "completed",
                "loaded_at": loaded_at,
            }
            if None in values.values():
                counts["bad_measure"] += 1
            elif (order_id, item_id) in existing_facts:
                existing_facts[order_id, item_id].update(values)
                counts["facts_updated"] += 1
            else:
                values.update(
                    order_id=order_id, order_item_id=item_id, order_date_key=key_of(day)
                )
                values.update(
                    product_key=product_keys[item_id], source_system="shop_api"
                )
                values["customer_key"] = max(
                    version["customer_key"] for version in versions
                )
                self.facts.append(
                    values | {"order_key": next_key + counts["facts_inserted"]}
                )
                counts["facts_inserted"] += 1
        return counts

    def facts_on(self, *days: date) -> list[dict]:
        date_keys = set(map(key_of, days))
        return [fact for fact in self.facts if fact["order_date_key"] in date_keys]

    def described(self, facts: list[dict]) -> list[dict]:
        """Left join the facts to their customer version and product."""
        customers = {row["customer_key"]: row for row in self.customers}
        products = {row["product_key"]: row for row in self.products}
        return [
            customers.get(fact["customer_key"], {})
            | products.get(fact["product_key"], {})
            | fact
            for fact in facts
        ]

    def _current(self, user_id: int | None) -> list[dict]:
        customer_id = None if user_id is None else str(user_id)
        return [
            row
            for row in self.customers
            if row["is_current"] and row["customer_id"] == customer_id
        ]


def revenue(facts: list[dict]) -> Decimal:
    return sum((fact["net_amount"] for fact in facts), Decimal(0))


def _next_key(rows: list[dict], column: str) -> int:
    return max((row[column] for row in rows), default=0) + 1


def _get_tracked_attributes(user: dict) -> dict:
    names = (user["first_name"], user["last_name"])
    age = user["age"]
    age_bands = ["Gen Z (<25)", "Millennial (25-39)", "Gen X (40-54)", "Boomer+ (55+)"]
    segment = (
        "Unknown" if age is None else age_bands[sum(age >= n for n in (25, 40, 55))]
    )
    return {name: user[name] for name in ("email", "city", "state", "country")} | {
        "customer_name": None if None in names else " ".join(names),
        "customer_segment": segment,
    }


def _compute_measures(item: dict) -> dict:
    gross = cents(item["total"])
    net = cents(item["discounted_total"])
    discount = None if None in (gross, net) else cents(gross - net)
    values = (to_int32(item["quantity"]), cents(item["price"]), gross, net, discount)
    return dict(zip(MEASURES, values, strict=True))
