"""Daily pipeline orchestration and full rebuilds from bronze."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillhouse.audit.log import Run, RunLog
from tillhouse.clock import as_date, utc_now
from tillhouse.errors import DataError, outcome_of
from tillhouse.plans.ingest import ingest_date
from tillhouse.plans.load import LoadCounts, WarehouseLoad, load_pending
from tillhouse.plans.refine import refine_date
from tillhouse.schemas import SOURCE_NAME
from tillhouse.session import map_parallel, job_pool, wait_for
from tillhouse.sources.fetching import FetchPolicy
from tillhouse.sources.pages import DEFAULT_POLICY
from tillhouse.storage.lake import Lake, SnapshotSource, Zone
from tillhouse.storage.warehouse import Warehouse

JOB_NAME = "daily_load"
LOAD_JOB_NAME = "warehouse_load"


@dataclass(frozen=True)
class DailyRun:
    """Ingest, refine and load a date, recording the run in the audit log.

    ``requests_for`` returns a date's request log, either recorded or from a live scan.
    """

    requests_for: Callable[[date], DataFrame]
    lake: Lake
    warehouse: Warehouse
    log: RunLog
    source_name: str = SOURCE_NAME
    policy: FetchPolicy = DEFAULT_POLICY
    quarantine: bool = False
    replay: bool = False

    def run(
        self, day: date | str | None = None, clock: datetime | None = None
    ) -> LoadCounts:
        """Process one date (YYYY-MM-DD, default today in UTC); log and re-raise any failure."""
        return self._complete(self._start(as_date(day), clock or utc_now()))

    def run_many(
        self, runs: Sequence[tuple[date, datetime]]
    ) -> list[LoadCounts | DataError]:
        """Run the pipeline for each (date, timestamp) pair, continuing after a ``DataError``.

        The warehouse is loaded strictly in the given order. The lake is partitioned by date, so
        different dates are ingested and refined in parallel.
        """
        submitted: list[tuple[date, Future]] = []
        with job_pool(self.warehouse.spark) as submit:
            for day, clock in runs:
                run = self._start(day, clock)
                submitted.append(
                    (day, submit(outcome_of, self._complete, run, list(submitted)))
                )
        return [future.result() for _, future in submitted]

    def _start(self, day: date, clock: datetime) -> Run:
        return self.log.start(JOB_NAME, self.source_name, day, clock)

    def _complete(
        self, run: Run, prior_runs: Sequence[tuple[date, Future]] = ()
    ) -> LoadCounts:
        day, clock = run.day, run.clock
        with run:
            wait_for(future for prior_day, future in prior_runs if prior_day == day)
            ingested_counts = ingest_date(
                self.requests_for(day), self.lake.bronze, day, self.policy
            )
            run.count(extracted_rows=sum(ingested_counts.values()))
            refine_date(self.lake.bronze, self.lake.silver, day, clock)
            load = WarehouseLoad(
                self.warehouse,
                self.lake.silver,
                day,
                clock,
                quarantine=self.quarantine,
                replay=self.replay,
                source_name=self.source_name,
            )
            # If a prior run failed with anything other than a DataError, this run fails too.
            wait_for(future for _, future in prior_runs)
            counts = load.run()
            run.count(**counts.for_audit())
        return counts


def run_audited_load(
    warehouse: Warehouse,
    silver: SnapshotSource,
    log: RunLog,
    day: date,
    clock: datetime,
    **load_options: bool,
) -> LoadCounts:
    """Run a standalone ``WarehouseLoad`` and record its success or failure in the audit log."""
    with log.start(LOAD_JOB_NAME, SOURCE_NAME, day, clock) as run:
        counts = WarehouseLoad(warehouse, silver, day, clock, **load_options).run()
        run.count(**counts.for_audit())
    return counts


def rebuild(
    bronze: SnapshotSource,
    silver: Zone,
    warehouse: Warehouse,
    load_times: Mapping[date, datetime],
) -> dict[date, DataError]:
    """Refine and load the bronze history without calling the source. Return errors by date.

    Dates are refined in parallel and then loaded in order.
    """
    warehouse.create_tables()
    refine_outcomes = map_parallel(
        warehouse.spark,
        lambda day: outcome_of(refine_date, bronze, silver, day, load_times[day]),
        load_times,
    )
    valid_load_times = {
        day: load_times[day]
        for day in load_times
        if not isinstance(refine_outcomes[day], DataError)
    }
    outcomes = refine_outcomes | load_pending(warehouse, silver, valid_load_times)
    return {
        day: error for day, error in outcomes.items() if isinstance(error, DataError)
    }
