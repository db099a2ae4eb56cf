"""Streaming jobs for the lake: API responses to bronze, and bronze carts to silver cart lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tillhouse.operators.frames import checkpoint_with_size, union_by_name
from tillhouse.plans.ingest import validate_completeness
from tillhouse.refine.records import parse_records
from tillhouse.refine.tables import extract_table_rows
from tillhouse.schemas import CART_ITEMS, ENTITIES, TableSchema
from tillhouse.session import checkpoint, map_parallel
from tillhouse.sources import pages
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Zone, list_ingestion_dates, filter_by_ingestion_dates
from tillhouse.storage.tables import StoredTable
from tillhouse.streaming.batches import (
    BATCH,
    LAST_BATCH,
    BatchLog,
    TieredBatchStore,
    StreamJob,
)

PAGES = TableSchema(
    {
        "ingestion_date": "date",
        "entity": "string",
        "shard": "int",
        "page_skip": "bigint",
        "page_limit": "int",
        "attempt": "int",
        "request_id": "bigint",
        "answered": "boolean",
        "records": "int",
        "stated_total": "bigint",
    },
    partition_by="ingestion_date",
)

CART_LINES = TableSchema(
    {
        "ingestion_date": "date",
        "cart_id": "bigint",
        "product_id": "bigint",
        "seq": "bigint",
    }
    | {field.name: field.silver_type for field in CART_ITEMS.fields}
    | {"place": "int"}
)

_REQUEST_KEY = [*pages.PAGE_KEY, "request_id"]
_STALE_SNAPSHOTS = "stale_snapshots"


class PageLandingJob(StreamJob):
    """Lands a stream of API requests in bronze, deduplicated by page.

    New pages are appended as they arrive. A snapshot becomes *stale* if a better response
    supersedes a landed one, or if an interruption may have left a partial batch in it. ``settle``
    then rebuilds it from the request log once, regardless of how many batches marked it stale.
    """

    def __init__(self, root: str, bronze: Zone):
        spark = bronze.spark
        self.bronze = bronze
        self._pages = StoredTable.ensure(spark, f"{root}/pages", PAGES)
        self._requests = BatchLog(spark, f"{root}/requests")
        self._begun = Folder(spark, f"{root}/begun")
        super().__init__(spark, root, self._pages)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_retry = self._begun.has(str(batch_id))
        self._begun.touch(str(batch_id))
        incoming_df = self._requests.add(
            batch_id, pages.select_best_attempts(pages.attempts(batch_df))
        )
        days = list_ingestion_dates(incoming_df)
        existing_df = self._pages.read(days)
        best_attempts_df = checkpoint(
            pages.select_best_attempts(
                existing_df.unionByName(pages.extract_body_counts(incoming_df))
            )
        )

        landed_df = existing_df.filter("records > 0")
        stale_pages_df = (
            incoming_df
            if is_retry
            else landed_df.join(best_attempts_df, _REQUEST_KEY, "left_anti")
        )
        stale_snapshots = self._stale()
        stale_snapshots.update(
            stale_pages_df.select("entity", "ingestion_date").distinct().collect()
        )
        new_pages_df = best_attempts_df.filter("records > 0").join(
            landed_df, pages.PAGE_KEY, "left_anti"
        )
        new_responses_df = incoming_df.join(
            checkpoint_with_size(new_pages_df.select(_REQUEST_KEY)).for_join,
            _REQUEST_KEY,
            "left_semi",
        )
        self._append(pages.as_bronze(pages.explode_responses(new_responses_df)))
        self._pages.replace(
            best_attempts_df,
            days,
            notes={LAST_BATCH: batch_id, _STALE_SNAPSHOTS: sorted(stale_snapshots)},
        )

    def settle(self, *days: date) -> None:
        """Rewrite stale snapshots for ``days`` (all dates by default). Call between batches."""

        def rewrite_snapshot(snapshot: tuple[str, date]) -> None:
            entity, day = snapshot
            requests_df = filter_by_ingestion_dates(self._requests.read(), day).filter(
                col("entity") == entity
            )
            records_df = pages.as_bronze(
                pages.explode_responses(pages.select_best_attempts(requests_df))
            )
            self.bronze.write(entity, day, records_df, finished=False)

        stale_snapshots = self._stale()
        to_rewrite = {
            (entity, day) for entity, day in stale_snapshots if not days or day in days
        }
        map_parallel(self.spark, rewrite_snapshot, to_rewrite)
        self._pages.annotate({_STALE_SNAPSHOTS: sorted(stale_snapshots - to_rewrite)})

    def release(self, day: date) -> None:
        """Publish a date to the refine stage. Raises ``IncompletePull`` if pages are missing."""
        validate_completeness(self._pages.read([day]), day)
        self.settle(day)
        for entity in ENTITIES:
            self.bronze.finish(entity, day)

    def pulls(self) -> DataFrame:
        """Return each pull's page and record counts in bronze, and whether it is complete."""
        bronze_df = union_by_name(
            self.bronze.history(entity, unfinished_too=True).selectExpr(
                "ingestion_date",
                f"'{entity}' AS entity",
                "int(seq[0]) AS shard",
                "seq[1] AS page",
            )
            for entity in ENTITIES
        )
        count_cols = ["landed_pages", "landed_rows"]
        counts_df = bronze_df.groupBy(*pages.PULL_KEY).agg(
            count_distinct("page"), count("*")
        )
        return (
            pages.aggregate_pull_status(self._pages.read())
            .join(counts_df.toDF(*pages.PULL_KEY, *count_cols), pages.PULL_KEY, "left")
            .select(*pages.PULL_KEY, *count_cols, "complete")
            .fillna(0, count_cols)
        )

    def _append(self, records_df: DataFrame) -> None:
        map_parallel(
            self.spark,
            lambda entity: self.bronze.append(
                entity, records_df.filter(col("entity") == entity)
            ),
            ENTITIES,
        )

    def _stale(self) -> set[tuple[str, date]]:
        entries = self._pages.notes.get(_STALE_SNAPSHOTS, [])
        return {(entity, date.fromisoformat(day)) for entity, day in entries}


class CartLineRefinementJob(StreamJob):
    """Upserts cart lines from streamed bronze records, by source order rather than arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        key = ["ingestion_date", *CART_ITEMS.key]
        self._lines = TieredBatchStore(
            spark, f"{root}/cart_items", CART_LINES, key, newest=["seq", "place"]
        )
        self.quarantine = BatchLog(spark, f"{root}/quarantine")
        super().__init__(spark, root, self._lines.table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(
            batch_df.filter(col("entity") == CART_ITEMS.entity), CART_ITEMS.entity
        )
        is_invalid = isnotnull("problem")
        parsed_df = checkpoint(
            parsed_df.withColumn("payload", when(is_invalid, col("payload")))
        )
        invalid_df = parsed_df.filter(is_invalid).select(
            "ingestion_date", "seq", "problem", "payload"
        )
        self.quarantine.add(batch_id, invalid_df)
        self._lines.add(batch_id, extract_table_rows(parsed_df, CART_ITEMS))

    def lines(self) -> DataFrame:
        return self._lines.read().drop("place", BATCH)
