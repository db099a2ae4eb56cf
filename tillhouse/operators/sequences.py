"""Ordered computations over groups that may be too large for one task.

A standard window sorts each group in a single task. These operators instead range-partition on
the group and sort columns, which splits a large group across consecutive partitions of normal
size, and then exchange only a few values across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.operators.frames import join_summary
from tillhouse.session import checkpoint

_PARTITION_ID = "_slice"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums of non-null values per group, or globally if ``group_by`` is empty.

    For each name in ``totals``, the column ``name`` is the sum up to and including the row and
    ``name_overall`` is the group total. ``order_by`` must not have ties.
    """
    partitioned = checkpoint(
        _range_partition(df, group_by, order_by).withColumns(dict(totals))
    )
    subtotals = partitioned.groupBy(*group_by, _PARTITION_ID).agg(
        *(F.sum(name).alias(name) for name in totals)
    )

    group_window = Window.partitionBy(*group_by).orderBy(_PARTITION_ID)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *group_by,
        _PARTITION_ID,
        struct(
            *(F.sum(name).over(preceding_frame).alias(name) for name in totals)
        ).alias("_earlier"),
        struct(*(F.sum(name).over(group_frame).alias(name) for name in totals)).alias(
            "_whole"
        ),
        count("*").over(group_frame).alias("_slices"),
    ).filter("_slices > 1")

    local_window = Window.partitionBy(*group_by, _PARTITION_ID).orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in totals:
        sums[name] = F.sum(name).over(running_frame) + coalesce(
            f"_earlier.{name}", lit(0)
        )
        sums[f"{name}_overall"] = coalesce(
            f"_whole.{name}", F.sum(name).over(local_frame)
        )
    # Only a partition's first and last groups can cross a boundary, so the broadcast holds at most
    # two rows per partition.
    joined = join_summary(
        partitioned, broadcast(offsets), [*group_by, _PARTITION_ID], "left"
    )
    return joined.withColumns(sums).drop(_PARTITION_ID, "_earlier", "_whole", "_slices")


def with_bounded_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    reach: int = 1,
) -> DataFrame:
    """Add a window expression that looks at most ``reach`` rows back or ahead in its group.

    Interior rows are computed within their partition. Only rows near a partition boundary are
    recomputed in a per-group window, together with the neighbouring rows they depend on.
    """
    local_window = Window.partitionBy(_PARTITION_ID, *group_by).orderBy(*order_by)
    # A partition's interior groups are complete, so measure from the partition's own boundaries.
    partition_window = Window.partitionBy(_PARTITION_ID).orderBy(*group_by, *order_by)
    partition_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(partition_window)
    boundary_distance = least(position, count("*").over(partition_frame) - position + 1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _range_partition(df, group_by, order_by).repartitionById(
        num_partitions, _PARTITION_ID
    )
    local_results = checkpoint(
        partitioned.withColumns(
            {output_col: window_fn(local_window), "_from_edge": boundary_distance}
        )
    )

    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    boundary_results = local_results.filter(col("_from_edge") <= 2 * reach).withColumn(
        output_col, window_fn(group_window)
    )
    is_boundary = col("_from_edge") <= reach
    return (
        local_results.filter(~is_boundary)
        .union(boundary_results.filter(is_boundary))
        .drop(_PARTITION_ID, "_from_edge")
    )


def exact_quantile(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantile: Fraction,
    output_col: str,
) -> DataFrame:
    """Return each group's smallest value whose cumulative fraction is at least ``quantile``.

    Nulls are ignored.
    """
    counts = df.filter(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative = with_running_totals(counts, group_by, [column], {"seen": col("count")})
    meets_quantile = (
        col("seen") * quantile.denominator >= col("seen_overall") * quantile.numerator
    )
    return (
        cumulative.filter(meets_quantile)
        .groupBy(*group_by)
        .agg(F.min(column).alias(output_col))
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        _PARTITION_ID, spark_partition_id()
    )
