"""Test the generic operators against brute-force results on skewed data."""

import math
import random
import re
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, collect_list, lit

from tests.support.plain_lake import group_rows
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.operators import frames, merge
from tillhouse.operators.components import connected_components
from tillhouse.operators.sequences import (
    exact_quantile,
    with_running_totals,
    with_bounded_window,
)
from tillhouse.session import create_summary_df


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(2)
    names = rng.choices(
        ["hot", None, "", *"abcdefgh"], weights=[60, 20, *[1] * 9], k=400
    )
    rows = [
        (name, position, rng.randint(-5, 30)) for position, name in enumerate(names)
    ]
    return create_summary_df(spark, rows, "name string, place int, value int")


def collect_ordered_groups(df):
    return group_rows(collect_rows(df.orderBy("place")), "name").values()


def test_running_totals_accumulate_across_partitions(skewed):
    expected = [
        row | {"total": total, "total_overall": sum(other["value"] for other in group)}
        for group in collect_ordered_groups(skewed)
        for row, total in zip(
            group, accumulate(row["value"] for row in group), strict=True
        )
    ]
    assert_same_rows(
        with_running_totals(skewed, ["name"], ["place"], {"total": col("value")}),
        expected,
    )


@pytest.mark.parametrize("reach", [1, 7, 120])
def test_bounded_window_spans_partition_boundaries(skewed, reach):
    def collect_window_values(window):
        return collect_list("value").over(window.rowsBetween(-reach, reach))

    expected = [
        row
        | {
            "near": [
                other["value"] for other in group[max(n - reach, 0) : n + reach + 1]
            ]
        }
        for group in collect_ordered_groups(skewed)
        for n, row in enumerate(group)
    ]
    assert_same_rows(
        with_bounded_window(
            skewed, ["name"], ["place"], "near", collect_window_values, reach
        ),
        expected,
    )


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(95, 100)])
def test_exact_quantiles(skewed, share):
    expected = []
    for group in collect_ordered_groups(skewed):
        values = sorted(row["value"] for row in group)
        expected.append(
            {"name": group[0]["name"], "q": values[math.ceil(share * len(group)) - 1]}
        )
    assert_same_rows(exact_quantile(skewed, ["name"], "value", share, "q"), expected)


def test_connected_components_of_chain_and_star_graphs(spark, capsys):
    chain = random.Random(4).sample(range(-20, 180), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        create_summary_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = dict.fromkeys(range(-19, 180), -20) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert dict(components_df.collect()) == expected

    # If the optimizer's size estimate were squared each iteration, it would have thousands of digits.
    components_df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ KiB", capsys.readouterr().out)


def test_broadcasts_only_within_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    narrow, wide = (
        frames.checkpoint_with_size(spark.range(3).withColumn("x", lit("x" * n)))
        for n in (1, 400)
    )
    assert (narrow.count, narrow.is_small, wide.count, wide.is_small) == (
        3,
        True,
        3,
        False,
    )
    for right_side, join_strategy in (
        (narrow, "BroadcastHashJoin"),
        (wide, "SortMergeJoin"),
    ):
        spark.range(9).join(right_side.for_join, "id").explain()
        assert join_strategy in capsys.readouterr().out


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    target_df = create_summary_df(spark, [], "given int, defaulted int, bare string")
    source_df = create_summary_df(spark, [(None,)], "given int")
    filled_df = merge.with_defaults(
        source_df, target_df, {"given": lit(1), "defaulted": lit(2)}
    )
    assert collect_rows(filled_df) == [{"given": None, "defaulted": 2, "bare": None}]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def compute_key_stats(num_partitions):
        target_df = spark.range(0, 1000, 1, num_partitions).selectExpr(
            "id", "id AS key", "0 AS value"
        )
        source_df = spark.range(500, 150_000, 1, num_partitions).selectExpr(
            "id", "1 AS value"
        )
        merged_df = merge.upsert(
            target_df,
            source_df,
            on=["id"],
            update=["value"],
            surrogate="key",
            last_key=999,
        )
        invalid_count_expr = "count_if(IF(id < 1000, key != id, key < 1000))"
        return merged_df.selectExpr(
            "count(DISTINCT key)", invalid_count_expr, "bit_xor(xxhash64(id, key))"
        ).first()

    assert compute_key_stats(2) == compute_key_stats(7)
    assert compute_key_stats(2)[:2] == (150_000, 0)
