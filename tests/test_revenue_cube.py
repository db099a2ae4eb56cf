"""Test the revenue cube against brute force on edge cases, and check its scan and shuffle cost."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

from tests.support.costs import measure_job_metrics
from tests.support.tables import assert_same_rows, make_table_df
from tillhouse.reports.revenue import cube

GROUPING_BITS = {"month_start": 4, "category": 2, "customer_segment": 1}
SUM_COLUMNS = {
    "units_sold": "quantity",
    "discount_given": "discount_amount",
    "net_revenue": "net_amount",
}

# Each dimension has a null attribute and a duplicate key.
CATEGORIES = [(1, "tea"), (2, "jam"), (3, None), (3, "tea")]
SEGMENTS = [(1, "young"), (2, None), (3, "senior"), (3, "senior")]
DAYS = [(1, date(2025, 1, 6)), (2, date(2025, 2, 3)), (2, date(2025, 1, 7)), (3, None)]


def make_dimension_dfs(spark):
    return [
        make_table_df(
            spark, name, [dict(zip(columns, row, strict=True)) for row in rows]
        )
        for name, columns, rows in (
            ("dim_product", ("product_key", "category"), CATEGORIES),
            ("dim_customer", ("customer_key", "customer_segment"), SEGMENTS),
            ("dim_date", ("date_key", "full_date"), DAYS),
        )
    ]


def reference_cube(facts):
    joined_facts = [
        (fact, (day and day.replace(day=1), category, segment))
        for fact in facts
        for date_key, day in DAYS
        for product_key, category in CATEGORIES
        for customer_key, segment in SEGMENTS
        if (date_key, product_key, customer_key)
        == (fact["order_date_key"], fact["product_key"], fact["customer_key"])
    ]
    groups = defaultdict(list)
    for fact, cell in joined_facts:
        for level in range(8):
            pairs = zip(GROUPING_BITS.values(), cell, strict=True)
            groups[
                level, *(None if level & bit else value for bit, value in pairs)
            ].append(fact)

    def sum_column(lines, column):
        values = [line[column] for line in lines if line[column] is not None]
        return sum(values) if values else None

    return [
        dict(zip(["level", *GROUPING_BITS], key, strict=True))
        | {"orders": len({line["order_id"] for line in lines})}
        | {name: sum_column(lines, column) for name, column in SUM_COLUMNS.items()}
        for key, lines in groups.items()
    ]


def test_null_order_ids_count_as_one_order_and_duplicates_affect_only_sums(spark):
    rng = random.Random(4)
    keys = [None, 9, *[1, 2, 3] * 3]
    amounts = [None, Decimal("-1.25")]
    choices = {
        "order_id": [None, "", "1", "2", "3"],
        "quantity": [None, 0, 3],
        "discount_amount": amounts,
        "net_amount": [*amounts, Decimal("9999999999999999.99")],
    } | dict.fromkeys(("order_date_key", "product_key", "customer_key"), keys)
    facts = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(80)
    ]
    facts += facts[:20]
    result_df = cube(
        make_table_df(spark, "fact_orders", facts), *make_dimension_dfs(spark)
    )
    assert_same_rows(result_df, reference_cube(facts))


def test_facts_are_scanned_once_and_amounts_are_not_shuffled_per_order(spark):
    num_rows = 50_000

    def measure_cube(amount_expr):
        facts_df = spark.range(0, num_rows, 1, 2).selectExpr(
            "string(id) AS order_id",
            *(
                f"id % 2 + 1 AS {key}"
                for key in ("order_date_key", "product_key", "customer_key")
            ),
            "1 AS quantity",
            f"CAST({amount_expr} / 7 AS decimal(18,2)) AS discount_amount",
            f"CAST({amount_expr} AS decimal(18,2)) AS net_amount",
        )
        return measure_job_metrics(
            spark, cube(facts_df, *make_dimension_dfs(spark)).collect
        )

    varied_metrics = measure_cube("hash(id)")
    zero_metrics = measure_cube("0")
    assert varied_metrics.bytes_shuffled < 1.1 * zero_metrics.bytes_shuffled
    assert varied_metrics.rows_read == num_rows
