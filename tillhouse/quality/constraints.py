"""Star schema constraints that a database would enforce but Parquet does not.

The load satisfies them by construction, so these checks are for externally produced tables.
As in SQL, keys containing a null are exempt from uniqueness and foreign key checks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.compare import any_of
from tillhouse.operators.frames import join_summary, union_by_name
from tillhouse.quality.links import FOREIGN_KEYS


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. Columns not listed in ``optional`` must be non-null."""

    primary_key: str
    natural_key: tuple[str, ...]
    optional: tuple[str, ...]
    max_lengths: Mapping[str, int]


# Keys, nullable columns and maximum string lengths for each star schema table.
STAR_CONSTRAINTS = {
    "dim_customer": Constraints(
        primary_key="customer_key",
        natural_key=("customer_id", "valid_from"),
        optional=(
            "customer_name",
            "email",
            "city",
            "state",
            "country",
            "customer_segment",
            "valid_to",
        ),
        max_lengths={
            "customer_id": 100,
            "customer_name": 255,
            "email": 255,
            "city": 100,
            "state": 100,
            "country": 100,
            "customer_segment": 100,
        },
    ),
    "dim_product": Constraints(
        primary_key="product_key",
        natural_key=("product_id",),
        optional=("product_name", "category", "subcategory", "brand"),
        max_lengths={
            "product_id": 100,
            "product_name": 255,
            "category": 100,
            "subcategory": 100,
            "brand": 100,
        },
    ),
    "dim_date": Constraints(
        primary_key="date_key",
        natural_key=("full_date",),
        optional=(),
        max_lengths={"day_name": 20, "month_name": 20},
    ),
    "fact_orders": Constraints(
        primary_key="order_key",
        natural_key=("order_id", "order_item_id", "order_date_key"),
        optional=("order_status", "source_system"),
        max_lengths={
            "order_id": 100,
            "order_item_id": 100,
            "order_status": 50,
            "source_system": 100,
        },
    ),
}

_COUNT_COLUMNS = (
    "checked_rows",
    "shared_primary_key",
    "shared_natural_key",
    "missing_value",
    "overlong_text",
)


def count_violations(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows and violating rows per constraint type for each table."""
    count_dfs = [
        counts_df.withColumn("table_name", lit(name))
        for name, constraints in STAR_CONSTRAINTS.items()
        for counts_df in (
            _count_invalid_values(star_tables[name], constraints),
            _count_duplicate_rows(
                star_tables[name], [constraints.primary_key], "shared_primary_key"
            ),
            _count_duplicate_rows(
                star_tables[name], constraints.natural_key, "shared_natural_key"
            ),
        )
    ]
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return (
        union_by_name(count_dfs, fill_missing=True).groupBy("table_name").agg(*totals)
    )


def find_violations(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find row-level constraint violations so they can be fixed before importing a star schema.

    Returns one row per ``table_name``, ``row_key`` (the primary key value), ``rule`` and
    ``column_names``. ``row_count`` is the number of violating rows with that key.
    """
    violation_dfs = (
        df.withColumn("table_name", lit(name))
        for name in STAR_CONSTRAINTS
        for df in _find_violating_rows(star_tables, name)
    )
    grouped = union_by_name(violation_dfs).groupBy(
        "table_name", "row_key", "rule", "column_names"
    )
    return grouped.agg(count("*").alias("row_count"))


def _find_violating_rows(
    star_tables: Mapping[str, DataFrame], table_name: str
) -> Iterator[DataFrame]:
    """Yield a table's violations, aggregating keys first so only invalid ones are joined back."""
    df = star_tables[table_name]
    constraints = STAR_CONSTRAINTS[table_name]
    row_key = col(constraints.primary_key).alias("row_key")

    def find_matching_rows(keys_df: DataFrame, rule: str) -> DataFrame:
        matched_df = join_summary(df, keys_df, keys_df.columns, "left_semi")
        return matched_df.select(row_key, *_rule_labels(rule, *keys_df.columns))

    violation_exprs = (
        when(is_violated, struct(*_rule_labels(rule, name)))
        for rule, checks in _build_value_checks(df, constraints).items()
        for name, is_violated in checks.items()
    )
    yield df.select(row_key, inline(array_compact(array(*violation_exprs))))
    yield find_matching_rows(
        _find_duplicate_keys(df, [constraints.primary_key]).drop("count"),
        "shared_primary_key",
    )
    yield find_matching_rows(
        _find_duplicate_keys(df, constraints.natural_key).drop("count"),
        "shared_natural_key",
    )
    for key in FOREIGN_KEYS:
        if key.table == table_name:
            target_keys_df = star_tables[key.target_table].select(
                col(key.target_column).alias(key.column)
            )
            references_df = df.select(key.column).dropna().distinct()
            yield find_matching_rows(
                references_df.join(target_keys_df.distinct(), key.column, "left_anti"),
                "no_target",
            )


def _rule_labels(rule: str, *columns: str) -> list[Column]:
    return [lit(rule).alias("rule"), lit(",".join(columns)).alias("column_names")]


def _build_value_checks(
    df: DataFrame, constraints: Constraints
) -> dict[str, dict[str, Column]]:
    required_cols = (name for name in df.columns if name not in constraints.optional)
    return {
        "missing_value": {name: isnull(name) for name in required_cols},
        "overlong_text": {
            name: length(name) > limit
            for name, limit in constraints.max_lengths.items()
        },
    }


def _count_invalid_values(df: DataFrame, constraints: Constraints) -> DataFrame:
    checks_by_rule = _build_value_checks(df, constraints).items()
    counts = (
        count_if(any_of(checks.values())).alias(rule) for rule, checks in checks_by_rule
    )
    return df.agg(count("*").alias("checked_rows"), *counts)


def _count_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    return _find_duplicate_keys(df, key_cols).selectExpr(f"count AS {output_col}")


def _find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.select(*key_cols).dropna().groupBy(*key_cols).count().filter("count > 1")
