"""Load silver snapshots into the raw tables and the star schema.

A load has three steps: ``stage`` validates the date and stages its raw tables and dimensions,
``commit`` makes them visible to readers, and ``book`` upserts the facts. Each step is idempotent,
so an interrupted load can be completed by rerunning it with the same load timestamp (``clock``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json

from tillhouse.errors import ConstraintViolation, DataError, UnfinishedLoad, outcome_of
from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import CART_ITEMS, SNAPSHOT_TABLES, SOURCE_NAME, SnapshotTable
from tillhouse.session import job_pool, run_parallel, wait_for
from tillhouse.star import dimensions, facts, raw
from tillhouse.storage.lake import SnapshotSource
from tillhouse.storage.tables import StagedWrites, StoredTable
from tillhouse.storage.warehouse import BEGUN, FINISHED, REFUSED, Load, Warehouse

logger = logging.getLogger(__name__)


@dataclass
class LoadCounts:
    """Row counts for one load. ``skipped_tables`` had no valid input and were left unchanged."""

    raw_rows: int = 0
    products_added: int = 0
    versions_closed: int = 0
    versions_opened: int = 0
    facts_inserted: int = 0
    facts_updated: int = 0
    unmatched_lines: int = 0
    skipped_tables: list[str] = field(default_factory=list)
    set_aside: dict[str, int] = field(
        default_factory=lambda: dict.fromkeys(SNAPSHOT_TABLES, 0)
    )

    def for_audit(self) -> dict[str, int]:
        """Return the counters for the run's audit record."""
        return {
            "inserted_rows": self.raw_rows + self.facts_inserted + self.facts_updated,
            "updated_rows": self.facts_updated,
            "rejected_rows": self.unmatched_lines + sum(self.set_aside.values()),
        }


class WarehouseLoad:
    """Load one date's silver snapshot into the warehouse.

    By default, a constraint violation fails the load before any data is written. With
    ``quarantine``, invalid rows are quarantined with a reason and the valid rows are loaded. Pass
    ``findings`` to reuse validation results computed for several dates in one pass.

    A ``clock`` earlier than a current customer version's ``valid_from`` would close that version
    before it began, so the load is rejected unless it is a ``replay`` with a synthetic timestamp.
    An interrupted load that started in quarantine mode resumes in that mode.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        silver: SnapshotSource,
        day: date,
        clock: datetime,
        *,
        quarantine: bool = False,
        replay: bool = False,
        source_name: str = SOURCE_NAME,
        findings: Mapping[str, raw.Findings] | None = None,
    ):
        self.warehouse = warehouse
        self.day = day
        self.clock = clock
        interrupted_load = warehouse.progress.interrupted().get(day)
        self.quarantine = quarantine or bool(
            interrupted_load and interrupted_load.quarantine
        )
        self.replay = replay
        self.source_name = source_name
        self._snapshot = {name: silver.read(name, day) for name in SNAPSHOT_TABLES}
        self._found = findings or raw.inspect_snapshots(self._snapshot)[day]
        self.counts = LoadCounts(
            raw_rows=sum(stats.fit_rows for stats in self._found.values()),
            skipped_tables=[
                name for name, stats in self._found.items() if not stats.fit_rows
            ],
        )
        self._writes = StagedWrites()

    def run(self) -> LoadCounts:
        """Stage and commit the tables, upsert the facts, and return the row counts."""
        self.stage()
        self.commit()
        self.book()
        return self.counts

    def stage(self) -> None:
        """Stage all tables except the facts, or raise ``ConstraintViolation`` and stage nothing."""
        if not self.replay:
            self._require_later_clock()
        next_raw = {name: self._next_raw(name) for name in SNAPSHOT_TABLES}
        dated_raw = {
            name: facts.booked_on(df, self.day) for name, df in next_raw.items()
        }
        invalid_lines = self._unloadable_lines(dated_raw)
        if violations := self._problems(invalid_lines):
            self._record(REFUSED)
            raise ConstraintViolation(f"{self.day}: {'; '.join(violations)}")

        tables_to_replace = [
            name for name in SNAPSHOT_TABLES if name not in self.counts.skipped_tables
        ]
        run_parallel(
            self.warehouse.spark,
            partial(self._store_customers, dated_raw["users"]),
            partial(self._store_products, dated_raw["products"]),
            partial(self._store_quarantine, invalid_lines),
            partial(dimensions.add_dates, self._staged("dim_date"), [self.day]),
            *(
                partial(self._staged(f"raw_{name}").replace, next_raw[name])
                for name in tables_to_replace
            ),
        )

    def commit(self) -> None:
        """Commit the staged tables; raise if another date's load still needs the current ones."""
        if unfinished_days := self.warehouse.progress.interrupted().keys() - {self.day}:
            raise UnfinishedLoad(
                f"{self.day}: resume the load of {min(unfinished_days)} first"
            )
        self._record(BEGUN)
        self._writes.commit()

    def book(self) -> None:
        """Upsert the raw cart lines into this date's fact partition."""
        merge_counts = facts.merge_facts(
            self.warehouse.table("fact_orders"),
            match_raw_lines(self.warehouse, self.day),
            [self.day],
            self.clock,
            self.source_name,
        )
        line_stats = self._found[CART_ITEMS.name]
        raw_count = (
            line_stats.fit_rows or self.warehouse.raw(CART_ITEMS.name).read().count()
        )
        invalid_count = self.counts.set_aside[CART_ITEMS.name] - line_stats.unfit_rows
        self.counts.facts_inserted, self.counts.facts_updated = (
            merge_counts.inserted,
            merge_counts.updated,
        )
        self.counts.unmatched_lines = (
            raw_count - invalid_count - merge_counts.inserted - merge_counts.updated
        )
        self._record(FINISHED)
        logger.info("Loaded %s: %s", self.day, self.counts)

    def _record(self, state: str) -> None:
        self.warehouse.progress.record(
            self.day, Load(state, self.clock, self.quarantine)
        )

    def _require_later_clock(self) -> None:
        current_versions = self.warehouse.read("dim_customer").filter("is_current")
        max_valid_from = current_versions.agg(F.max("valid_from")).first()[0]
        if max_valid_from and max_valid_from > self.clock:
            raise ConstraintViolation(
                f"{self.day}: {self.clock} is before a version of {max_valid_from}"
            )

    def _staged(self, name: str) -> StoredTable:
        return self._writes.to(self.warehouse.table(name))

    def _problems(self, invalid_lines: DataFrame | None) -> list[str]:
        violations = []
        for name, stats in self._found.items():
            if stats.repeated_keys:
                violations.append(f"{name} repeats {stats.repeated_keys} keys")
            if stats.unfit_rows and not self.quarantine:
                violations.append(
                    f"{name} has {stats.unfit_rows} unfit rows ({stats.reason})"
                )
        if violations or self.quarantine or invalid_lines is None:
            return violations
        count = invalid_lines.count()
        return (
            [f"{count} future facts lack a usable quantity or amount"] if count else []
        )

    def _next_raw(self, name: str) -> DataFrame:
        """Return the rows that a raw table will contain after this load."""
        if name in self.counts.skipped_tables:
            return self.warehouse.raw(name).read()
        table = SNAPSHOT_TABLES[name]
        df = self._snapshot[name]
        if self._found[name].unfit_rows:
            df = df.filter(raw.refusal(table).isNull())
        return raw.to_raw(df, table)

    def _unloadable_lines(self, dated_raw: Mapping[str, DataFrame]) -> DataFrame | None:
        """Return lines with invalid measures whose customer and product will exist after this load.

        Return None if validation has already shown that all measures are valid.
        """
        line_stats = self._found[CART_ITEMS.name]
        if line_stats.fit_rows and not line_stats.bad_measures:
            return None
        customers = (
            self.warehouse.read("dim_customer")
            .filter("is_current")
            .select("customer_id")
        )
        products = self.warehouse.read("dim_product").select("product_id")
        known_ids = {
            "user_id": customers.union(
                dated_raw["users"].selectExpr("string(user_id)")
            ),
            "product_id": products.union(
                dated_raw["products"].selectExpr("string(product_id)")
            ),
        }
        invalid_lines = dated_raw["cart_items"].filter(facts.has_bad_measure())
        invalid_lines = invalid_lines.join(
            dated_raw["carts"].select("cart_id", "user_id"), "cart_id"
        )
        for column, ids in known_ids.items():
            invalid_lines = invalid_lines.join(
                ids.toDF("id"), expr(f"string({column}) = id"), "left_semi"
            )
        return invalid_lines

    def _store_products(self, products: DataFrame) -> None:
        self.counts.products_added = dimensions.merge_products(
            self._staged("dim_product"), products, {self.day: self.clock}
        )

    def _store_customers(self, users: DataFrame) -> None:
        self.counts.versions_closed, self.counts.versions_opened = (
            dimensions.merge_customers(
                self._staged("dim_customer"), users, {self.day: self.clock}
            )
        )

    def _store_quarantine(self, invalid_lines: DataFrame | None) -> None:
        """Overwrite this date's quarantine partition, so that a clean rerun leaves it empty."""
        invalid_counts = {name: stats.unfit_rows for name, stats in self._found.items()}
        invalid_dfs = [
            _build_quarantine_rows(self._snapshot[name], table, raw.refusal(table))
            for name, table in SNAPSHOT_TABLES.items()
            if invalid_counts[name]
        ]
        if self.quarantine and invalid_lines is not None:
            invalid_dfs.append(
                _build_quarantine_rows(
                    invalid_lines, CART_ITEMS, lit(facts.BAD_MEASURE)
                )
            )
        quarantine = self._staged("quarantine")
        if not invalid_dfs:
            quarantine.drop_partitions([self.day])
            return
        write_metrics = quarantine.replace(union_by_name(invalid_dfs), [self.day])
        invalid_counts[CART_ITEMS.name] += write_metrics["rows"] - sum(
            invalid_counts.values()
        )
        self.counts.set_aside = invalid_counts


def match_raw_lines(warehouse: Warehouse, day: date) -> DataFrame:
    """Join raw lines to carts and dimensions, dating them ``day`` regardless of ingestion date."""
    return facts.match_lines(
        facts.booked_on(warehouse.raw("cart_items").read(), day),
        facts.booked_on(warehouse.raw("carts").read(), day),
        warehouse.read("dim_customer"),
        warehouse.read("dim_product"),
    )


def load_pending(
    warehouse: Warehouse,
    silver: SnapshotSource,
    load_times: Mapping[date, datetime],
    *,
    quarantine: bool = False,
    replay: bool = False,
    before_facts: Callable[[date], None] = lambda day: None,
) -> dict[date, LoadCounts | DataError]:
    """Load the dates that have not yet been completed or rejected, oldest first.

    A rejected date does not block later ones. An interrupted load is resumed first, with its
    original timestamp. Staging does not depend on the facts, so it overlaps with the previous
    date's fact upsert. ``before_facts`` is called after each commit.
    """
    recorded_loads = warehouse.progress.loads()
    pending = {
        day: load.clock for day, load in warehouse.progress.interrupted().items()
    }
    pending |= {
        day: load_times[day] for day in sorted(load_times) if day not in recorded_loads
    }
    if not pending:
        return {}
    findings = raw.inspect_snapshots(
        {name: silver.read(name, *pending) for name in SNAPSHOT_TABLES}
    )

    load_options = {"quarantine": quarantine, "replay": replay}
    outcomes: dict[date, LoadCounts | DataError] = {}
    with job_pool(warehouse.spark) as submit:
        upsert_futures = []
        for day, clock in pending.items():
            load = WarehouseLoad(
                warehouse, silver, day, clock, findings=findings[day], **load_options
            )
            if error := outcome_of(load.stage):
                outcomes[day] = error
                continue
            wait_for(upsert_futures)
            load.commit()
            before_facts(day)
            upsert_futures.append(submit(load.book))
            outcomes[day] = load.counts
        wait_for(upsert_futures)
    return outcomes


def _build_quarantine_rows(
    df: DataFrame, table: SnapshotTable, reason: Column
) -> DataFrame:
    return df.filter(reason.isNotNull()).select(
        "ingestion_date",
        lit(table.name).alias("table_name"),
        reason.alias("reason"),
        to_json(struct(*table.columns)).alias("record"),
    )
