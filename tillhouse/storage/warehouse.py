"""Warehouse storage: raw tables, the star schema, quarantine and reports under one root folder."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime
from functools import partial
from threading import Lock, RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import SNAPSHOT_TABLES, STAR_SCHEMAS, TableSchema
from tillhouse.storage.files import Folder, Journal
from tillhouse.storage.tables import StoredTable

QUARANTINE = TableSchema(
    {
        "ingestion_date": "date",
        "table_name": "string",
        "reason": "string",
        "record": "string",
    },
    partition_by="ingestion_date",
)

TABLES = {
    **{f"raw_{name}": table.raw for name, table in SNAPSHOT_TABLES.items()},
    **STAR_SCHEMAS,
    "quarantine": QUARANTINE,
}

BEGUN = "begun"
FINISHED = "finished"
REFUSED = "refused"


class Load(NamedTuple):
    """The state, run timestamp and quarantine mode of a date's most recent load."""

    state: str
    clock: datetime
    quarantine: bool = False


class LoadProgress:
    """Tracks the load state of each date, which is all that is needed to resume after a restart."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)
        self._lock = RLock()

    def record(self, day: date, load: Load) -> None:
        """Record a load. A refused load changes no table, so it never masks an interrupted one."""
        with self._lock:
            if load.state == REFUSED and day in self.interrupted():
                return
            loads = self.loads() | {day: load}
            self._journal.add(
                len(self._journal) + 1, {str(key): loads[key] for key in loads}
            )

    def loads(self) -> dict[date, Load]:
        with self._lock:
            version = len(self._journal)
            latest_entry = self._journal.read(version) if version else {}
        return {
            date.fromisoformat(day): Load(
                state, datetime.fromisoformat(timestamp), *mode
            )
            for day, (state, timestamp, *mode) in latest_entry.items()
        }

    def interrupted(self) -> dict[date, Load]:
        """Return the load, if any, that modified tables without finishing, keyed by date."""
        return {day: load for day, load in self.loads().items() if load.state == BEGUN}


class Warehouse:
    """Opens tables by name, and creates a missing one with its schema on first use.

    ``seeds`` maps table names to existing Parquet data that a new table starts from.
    ``on_change`` is called with the table name and the table after each commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress = LoadProgress(spark, f"{self.root}/load_progress")
        self.on_change: Callable[[str, StoredTable], None] = lambda name, table: None
        self._seeds = seeds or {}
        self._open: dict[str, StoredTable] = {}
        self._opening = Lock()
        for name in self._seeds:
            self.table(name)

    def table(self, name: str) -> StoredTable:
        with self._opening:
            if name not in self._open:
                self._open[name] = self._ensure(
                    name, f"{self.root}/{name}", TABLES[name]
                )
            return self._open[name]

    def create_tables(self) -> None:
        """Create all missing tables now, rather than on their first use."""
        for name in TABLES:
            self.table(name)

    def raw(self, name: str) -> StoredTable:
        return self.table(f"raw_{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table and return it as read back from storage."""
        table = self._ensure(name, self._report_path(name), TableSchema.of(df))
        table.replace(df)
        return table.read()

    def store_daily_report(
        self, name: str, df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Overwrite a report partitioned by ``full_date``, or only ``days``, and read it back."""
        table = self._ensure(
            name, self._report_path(name), TableSchema.of(df, "full_date")
        )
        # Rebalance so each task doesn't write a file for every date. Large dates are still split.
        table.replace(df.hint("rebalance", "full_date"), days)
        return table.read()

    def reports(self) -> dict[str, StoredTable]:
        """Return the stored report tables, keyed by name."""
        names = Folder(self.spark, self._report_path("")).find("*")
        return {
            name: StoredTable(self.spark, self._report_path(name)) for name in names
        }

    def _ensure(self, name: str, path: str, schema: TableSchema) -> StoredTable:
        table = StoredTable.ensure(self.spark, path, schema, self._seeds.get(name))
        table.on_commit = partial(self._commit, name, table)
        return table

    def _commit(
        self, name: str, table: StoredTable, commit: Callable[[], None]
    ) -> None:
        commit()
        self.on_change(name, table)

    def _report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
