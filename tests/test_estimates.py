"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.support.plain_lake import group_rows
from tests.support.plain_star import read_joined_facts, revenue
from tests.support.tables import assert_same_rows, write_dataset
from tillhouse.reports import queries


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    """Sketches are exact on small inputs, so these tests need the large dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_from_daily_sketches_are_within_tolerance(spark, data_dir):
    facts = read_joined_facts(data_dir, "dim_product", "dim_date")
    facts_with_period = [
        fact | {"period": period}
        for fact in facts
        for period in ("all", f"{fact['full_date']:%Y-%m}")
    ]
    groups = group_rows(facts_with_period, "category", "period")
    rows = queries.approx_distinct_rollup(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group_facts = groups[row.category, row.period]
        assert row.lines == len(group_facts)
        for column, estimate_column in (
            ("order_id", "approx_orders"),
            ("customer_key", "approx_customers"),
        ):
            exact_count = len({fact[column] for fact in group_facts})
            assert row[estimate_column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantiles_are_actual_order_values_within_rank_tolerance(spark, data_dir):
    facts_by_segment = group_rows(
        read_joined_facts(data_dir, "dim_customer"), "customer_segment"
    )
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(facts_by_segment)
    for row in rows:
        orders = group_rows(
            facts_by_segment[row.customer_segment,], "order_id", "order_date_key"
        )
        values = sorted(map(revenue, orders.values()))
        assert row.orders == len(values) and row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(values) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    amounts = [
        Decimal("1234567890123456.78") + Decimal(cents) / 100 for cents in range(100)
    ]
    facts = [
        {"order_id": str(amount), "customer_key": 1, "net_amount": amount}
        for amount in amounts
    ]
    data_dir = write_dataset(
        tmp_path, fact_orders=facts, dim_customer=[{"customer_key": 1}]
    )
    (row,) = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert (row.p50, row.p90, row.p99) == (amounts[49], amounts[89], amounts[98])


def test_approx_frequent_products_match_exact_counts(spark, data_dir):
    expected = [
        {"product_id": product, "category": category}
        | {"category_lines": len(category_lines), "approx_lines": len(product_lines)}
        for (category,), category_lines in group_rows(
            read_joined_facts(data_dir, "dim_product"), "category"
        ).items()
        for (product,), product_lines in group_rows(
            category_lines, "product_id"
        ).items()
        if len(product_lines) * 50 >= len(category_lines)
    ]
    assert_same_rows(queries.approx_frequent_products(spark, data_dir), expected)
