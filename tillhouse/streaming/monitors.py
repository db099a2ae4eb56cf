"""Streaming jobs that maintain dashboard tables: daily revenue and pipeline run alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from tillhouse.audit.runs import FAILED, build_run_history
from tillhouse.functions import money
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import join_summary, checkpoint_with_size
from tillhouse.operators.ranking import keep_last
from tillhouse.reports.joins import totals, with_calendar
from tillhouse.schemas import MONEY_TOTAL, RUN_EVENTS, TableSchema
from tillhouse.session import checkpoint
from tillhouse.storage.tables import StoredTable
from tillhouse.streaming.batches import (
    BATCH,
    LAST_BATCH,
    TieredBatchStore,
    StreamJob,
    get_batch_keys,
)

DAILY_REVENUE = TableSchema(
    {
        "full_date": "date",
        "category": "string",
        "lines": "bigint",
        "orders": "bigint",
        "units_sold": "bigint",
        "net_revenue": MONEY_TOTAL,
    }
)

COUNTED_ORDERS = TableSchema(
    {"full_date": "date", "category": "string", "order_id": "string"}
)

WATCH_LIST = TableSchema(
    {
        "run_id": "bigint",
        "source_name": "string",
        "alert": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
    }
)

RUN_DURATION_THRESHOLD = "INTERVAL 1 HOUR"

_LATEST_EVENT = "latest_event"


class RevenueTrendJob(StreamJob):
    """Incrementally aggregates a stream of new fact rows by date and category.

    The keys of counted orders are stored, so an order counts once even if its lines arrive in
    different batches. Each batch reads only the stored keys for its own dates.
    """

    def __init__(self, root: str, products: DataFrame, calendar: DataFrame):
        spark = products.sparkSession
        self.totals = StoredTable.ensure(spark, f"{root}/totals", DAILY_REVENUE)
        self._orders = TieredBatchStore(spark, f"{root}/orders", COUNTED_ORDERS)
        self._categories = products.select("product_key", "category")
        self._calendar = calendar
        super().__init__(spark, root, self.totals)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_key = ["full_date", "category"]
        order_key = [*group_key, "order_id"]
        lines_df = with_calendar(batch_df, self._calendar).join(
            self._categories, "product_key"
        )
        batch_orders = checkpoint_with_size(
            lines_df.groupBy(*order_key).agg(
                count("*").alias("lines"), *totals("units_sold", "net_revenue")
            )
        )
        days = [
            day for (day,) in batch_orders.rows.select("full_date").distinct().collect()
        ]
        prior_orders_df = self._orders.read(
            (col(BATCH) < batch_id) & col("full_date").isin(days)
        )
        already_counted_df = join_summary(
            prior_orders_df,
            batch_orders.for_join.select(*order_key),
            order_key,
            "left_semi",
        )
        flagged_orders_df = checkpoint(
            join_summary(batch_orders.rows, already_counted_df, order_key, "left")
        )
        self._orders.add(batch_id, flagged_orders_df.filter(isnull(BATCH)))

        increments_df = flagged_orders_df.withColumn(
            "orders", isnull(BATCH).cast("bigint")
        )
        merged_df = (
            self.totals.read()
            .unionByName(increments_df.drop("order_id", BATCH))
            .groupBy(*group_key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("lines", "orders", "units_sold")
                ),
                money.total("net_revenue").alias("net_revenue"),
            )
        )
        self.totals.replace(merged_df, notes={LAST_BATCH: batch_id})


class RunMonitorJob(StreamJob):
    """Tracks failed, slow and stuck runs from a stream of run events.

    Alerts are evaluated at the latest event time, so a replay raises the same ones. Unfinished
    runs stay on the watch list without an alert, because they can become stuck as time advances.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._watched = StoredTable.ensure(spark, f"{root}/watch_list", WATCH_LIST)
        self._events = TieredBatchStore(spark, f"{root}/events", RUN_EVENTS)
        super().__init__(spark, root, self._watched)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.add(
            batch_id, keep_last(batch_df, ["run_id", "status"], ["event_at"])
        )
        max_event_time, min_run_id, max_run_id = batch_df.agg(
            F.max("event_at"), F.min("run_id"), F.max("run_id")
        ).first()
        if max_event_time is None:
            return
        if stored_event_time := self._watched.notes.get(_LATEST_EVENT):
            max_event_time = max(
                max_event_time, datetime.fromisoformat(stored_event_time)
            )

        run_ids_df = get_batch_keys(batch_df, "run_id")
        events_df = self._events.read(
            col("run_id").between(min_run_id, max_run_id), of=run_ids_df
        )
        unchanged_runs_df = (
            self._watched.read().drop("alert").join(run_ids_df, "run_id", "left_anti")
        )
        updated_runs_df = build_run_history(events_df).select(unchanged_runs_df.columns)
        classified_df = unchanged_runs_df.unionByName(updated_runs_df).withColumn(
            "alert", _classify_alert(max_event_time)
        )
        self._watched.replace(
            classified_df.filter("alert IS NOT NULL OR finished_at IS NULL"),
            notes={LAST_BATCH: batch_id, _LATEST_EVENT: max_event_time.isoformat()},
        )

    def alerts(self) -> DataFrame:
        return self._watched.read().filter("alert IS NOT NULL").drop("status")


def _classify_alert(as_of: datetime) -> Column:
    deadline = expr(f"started_at + {RUN_DURATION_THRESHOLD}")
    return (
        when(col("status") == FAILED, "failed")
        .when(isnull("started_at"), "no_start")
        .when(col("finished_at") > deadline, "slow")
        .when(isnull("finished_at") & (timestamp_literal(as_of) > deadline), "stuck")
    )
