"""Monitoring reports over run events, which may be duplicated, late or missing."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import micros_between
from tillhouse.operators.sequences import (
    exact_quantile,
    with_running_totals,
    with_bounded_window,
)
from tillhouse.session import materialize

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
COUNTERS = ("extracted_rows", "inserted_rows", "updated_rows", "rejected_rows")

VOLUME_LOOKBACK_RUNS = 7

_FEED = ["source_name"]
_FINISH_ORDER = ["finished_at", "run_id"]


def build_run_history(events_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return one row per run from its end event, falling back to its start event.

    If a run has several end events, the latest is used, with failures taking precedence on ties.
    """
    status = col("status")
    is_end_event = status != RUNNING
    precedence = struct(is_end_event, "event_at", status == FAILED)
    state = struct(
        "job_name", "source_name", "status", *COUNTERS, "error_message", *also
    )
    runs_df = (
        events_df.filter(status.isin(RUNNING, SUCCESS, FAILED))
        .groupBy("run_id")
        .agg(
            max_by(state, precedence).alias("state"),
            F.max(when(~is_end_event, col("event_at"))).alias("started_at"),
            F.max(when(is_end_event, col("event_at"))).alias("finished_at"),
        )
    )
    return runs_df.select(
        "run_id",
        "state.job_name",
        "state.source_name",
        "state.status",
        "started_at",
        "finished_at",
        *(f"state.{name}" for name in (*COUNTERS, "error_message", *also)),
    )


def summarize_daily_health(runs_df: DataFrame) -> DataFrame:
    """Aggregate status counts, row counts and successful run durations by date and job."""
    group_keys = ["run_date", "job_name"]
    status = col("status")
    durations_df = runs_df.withColumn(
        "micros", micros_between("started_at", "finished_at")
    ).withColumns(
        {
            "run_date": coalesce("started_at", "finished_at").cast("date"),
            "ms": when(
                (status == SUCCESS) & (col("micros") >= 0), F.expr("micros DIV 1000")
            ),
        }
    )
    durations_df = materialize(
        durations_df.select(
            *group_keys, "status", "extracted_rows", "inserted_rows", "ms"
        )
    )
    aggregations = {
        "succeeded": count_if(status == SUCCESS),
        "failed": count_if(status == FAILED),
        "unfinished": count_if(status == RUNNING),
        "extracted_rows": coalesce(F.sum("extracted_rows"), lit(0)),
        "inserted_rows": coalesce(F.sum("inserted_rows"), lit(0)),
    }
    daily_df = durations_df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.max("ms").alias("max_ms"),
    )
    medians_df = exact_quantile(
        durations_df, group_keys, "ms", Fraction(1, 2), "median_ms"
    )
    return daily_df.join(medians_df, group_keys, "left").select(
        *group_keys, *aggregations, "median_ms", "max_ms"
    )


def find_volume_anomalies(
    runs_df: DataFrame, lookback: int = VOLUME_LOOKBACK_RUNS
) -> DataFrame:
    """Find successful runs that extracted under half or over twice the source's trailing median."""
    successful_df = runs_df.filter(col("status") == SUCCESS).select(
        "run_id", "source_name", "finished_at", "extracted_rows"
    )
    windowed_df = with_bounded_window(
        successful_df.dropna(),
        _FEED,
        _FINISH_ORDER,
        "earlier",
        lambda window: collect_list("extracted_rows").over(
            window.rowsBetween(-lookback, -1)
        ),
        reach=lookback,
    )
    row_count, median = (
        col(name).cast("decimal(20,0)") for name in ("extracted_rows", "usual_rows")
    )
    return (
        windowed_df.filter(array_size("earlier") == lookback)
        .withColumn("usual_rows", get(sort_array("earlier"), (lookback - 1) // 2))
        .withColumn(
            "direction",
            when(row_count * 2 < median, "drop").when(row_count > median * 2, "spike"),
        )
        .filter("direction IS NOT NULL")
        .drop("earlier")
    )


def find_outages(runs_df: DataFrame) -> DataFrame:
    """Find each streak of consecutive failed runs per source, with its recovery time.

    Uses gaps-and-islands grouping: an outage and its recovery share a count of prior successes.
    """
    finished_df = runs_df.filter(
        "finished_at IS NOT NULL AND source_name IS NOT NULL"
    ).select(
        *_FEED,
        *_FINISH_ORDER,
        "error_message",
        (col("status") == FAILED).alias("failed"),
    )
    is_failed = col("failed")
    success_flag = (~is_failed).cast("int")
    running_totals_df = with_running_totals(
        finished_df, _FEED, _FINISH_ORDER, {"successes": success_flag}
    )
    streaks_df = running_totals_df.groupBy(*_FEED, col("successes") - success_flag).agg(
        F.min(when(is_failed, struct(*_FINISH_ORDER, "error_message"))).alias("first"),
        count_if(is_failed).alias("failed_runs"),
        F.max(when(~is_failed, col("finished_at"))).alias("recovered_at"),
    )
    return streaks_df.filter("failed_runs > 0").selectExpr(
        "first.run_id AS first_run_id",
        "source_name",
        "first.finished_at AS began_at",
        "first.error_message AS first_error",
        "failed_runs",
        "recovered_at",
    )
