"""Audit log that records a start event and an end event for each run.

Events are small files written without a Spark job, so failures are recorded even when the
cluster itself has failed. Spark reads them back as a table.
"""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit.runs import COUNTERS, FAILED, RUNNING, SUCCESS, build_run_history
from tillhouse.schemas import RUN_EVENTS
from tillhouse.storage.files import Journal

EVENT_DDL = f"{RUN_EVENTS.ddl}, ingestion_date date"


class RunLog:
    """Run log for one warehouse. Run IDs are assigned sequentially from 1 in start order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folders = [f"{path}/starts", f"{path}/ends"]
        self._starts, self._ends = (Journal(spark, folder) for folder in self.folders)
        for journal in (self._starts, self._ends):
            journal.folder.create()

    def start(
        self, job_name: str, source_name: str, day: date, started_at: datetime
    ) -> Run:
        """Record a start event and return a ``Run`` context manager to wrap the job's work."""
        run_id = len(self._starts) + 1
        event = {
            "run_id": run_id,
            "status": RUNNING,
            "event_at": started_at.isoformat(),
            "job_name": job_name,
            "source_name": source_name,
            "ingestion_date": day.isoformat(),
            **dict.fromkeys(COUNTERS, 0),
        }
        self._starts.add(run_id, event)
        return Run(self._ends, event, day, started_at)

    def events(self) -> DataFrame:
        return self._spark.read.json(self.folders, EVENT_DDL, mode="FAILFAST")

    def runs(self) -> DataFrame:
        """Return one row per run with its latest state."""
        return build_run_history(self.events(), also=["ingestion_date"])


class Run:
    """Context manager for a run. Records the end event on exit and propagates any exception."""

    def __init__(
        self, ends: Journal, start_event: dict, day: date, started_at: datetime
    ):
        self.day = day
        self.clock = started_at
        self._ends = ends
        self._event = dict(start_event)
        self._began = time.monotonic()

    def count(self, **counters: int) -> None:
        """Set row counters. They are recorded even if the run later fails."""
        if unknown := counters.keys() - set(COUNTERS):
            raise TypeError(f"Unknown counters: {sorted(unknown)}")
        self._event.update(counters)

    def __enter__(self) -> Run:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        ended_at = self.clock + timedelta(seconds=time.monotonic() - self._began)
        outcome = {"status": SUCCESS, "event_at": ended_at.isoformat()}
        if kind is not None:
            outcome |= {"status": FAILED, "error_message": f"{kind.__name__}: {error}"}
        self._ends.add(self._event["run_id"], self._event | outcome)
