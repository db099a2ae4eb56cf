"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.session import checkpoint

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8
_FIXED_WIDTH = ("boolean", "int", "bigint", "double", "date")
_CODE_LANES = 4096


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def move_columns_first(rows: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return rows.select(
        *columns, *(name for name in rows.columns if name not in columns)
    )


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters recompute it.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.withColumn(name, explode(array(value)))


def max_subquery(rows: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery usable in any other DataFrame."""
    return rows.agg(F.max(column)).scalar()


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-group aggregate using null-safe equality.

    Adaptive query execution can only split a skewed key if both join sides come directly from a
    shuffle, which a side just grouped by the join key does not. A null-safe join uses different
    key expressions, so the summary is reshuffled and the skewed key can be split across tasks.
    """
    key_aliases = {key: f"_summary_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    is_small: bool

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, or a sort-merge hint otherwise.

        Without a hint Spark might broadcast a large one, as its size estimates ignore ``explode``.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")


def checkpoint_with_size(rows: DataFrame) -> SizedFrame:
    """Checkpoint rows and estimate their size in the same pass, as Spark does not record it."""
    length_exprs = (
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in rows.dtypes
        if dtype not in _FIXED_WIDTH
    )
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)
    size_bytes = expr(
        f"coalesce(sum({' + '.join([str(fixed_bytes), *length_exprs])}), 0)"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        rows, count=F.count("*"), size=size_bytes
    )
    return SizedFrame(
        checkpointed, metrics["count"], metrics["size"] <= BROADCAST_BYTES
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and compute the given aggregates in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def with_deterministic_ids(rows: DataFrame, unique_col: str, code: str) -> DataFrame:
    """Assign each row a compact, unique, deterministic ID without a global sort."""
    bucket = pmod(xxhash64(unique_col), lit(_CODE_LANES))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(unique_col)).cast("bigint")
        - 1
    )
    return rows.withColumn(code, row_index * _CODE_LANES + bucket)
