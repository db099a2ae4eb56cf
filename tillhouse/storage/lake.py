"""Data lake storage, partitioned by entity or table and ingestion date so any date can be rerun."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.errors import SnapshotNotFound
from tillhouse.functions.dates import date_literal
from tillhouse.operators.documents import UNLIMITED_JSON_OPTIONS
from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import ENTITIES, SNAPSHOT_TABLES, TableSchema
from tillhouse.session import create_summary_df
from tillhouse.storage.files import Folder

# ``seq`` sorts records into source order. It consists of shard, page offset and position in the
# page, so it can be assigned per page without counting the records of preceding pages.
BRONZE_LINE = TableSchema(
    {"seq": "array<bigint>", "payload": "string", "ingestion_date": "date"}
)

_SUCCESS_MARKER = "_SUCCESS"


class SnapshotSource(Protocol):
    """Input to a pipeline stage: dated snapshots of named entities or tables."""

    def dates(self) -> list[date]:
        """Return the available snapshot dates in ascending order."""

    def read(self, name: str, *days: date) -> DataFrame:
        """Read the snapshots for ``days``, with ``ingestion_date``, or raise ``SnapshotNotFound``."""


@dataclass(frozen=True)
class StagedSnapshot:
    """A written snapshot and its row count. Readers cannot see it until ``release`` is called."""

    rows: int
    release: Callable[[], None]


class Zone:
    """One layer of the lake, laid out as ``<name>/ingestion_date=<date>/``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        schemas: Mapping[str, TableSchema],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._format = file_format
        self._schemas = schemas
        self.folder.create()

    def dates(self) -> list[date]:
        return sorted(
            {parse_snapshot_date(snapshot) for snapshot in self._finished("*")}
        )

    def write(self, name: str, day: date, df: DataFrame, finished: bool = True) -> None:
        """Overwrite one snapshot, even if ``df`` is empty, leaving other dates unchanged.

        A snapshot is readable only once it has a success marker, so a partial write is never
        mistaken for a complete snapshot and never destroys the previous one for that date.
        """
        self.folder.replace(
            get_snapshot_folder(name, day), self._saver(name, df, finished)
        )

    def stage(self, name: str, day: date, df: DataFrame) -> StagedSnapshot:
        """Write a snapshot without publishing it, so the caller can check the row count first."""
        snapshot = get_snapshot_folder(name, day)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        is_first_write = not self.folder.has(snapshot)
        swap = self.folder.prepare(
            snapshot, self._saver(name, observed_df, finished=not is_first_write)
        )
        publish = (lambda: self.finish(name, day)) if is_first_write else swap
        return StagedSnapshot(observation.get["rows"], publish)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to their date partitions. The caller must call ``finish`` afterwards."""
        writer = df.selectExpr(*self._schemas[name].columns).write.partitionBy(
            "ingestion_date"
        )
        writer.mode("append").format(self._format).save(self.folder / name)

    def finish(self, name: str, day: date) -> None:
        """Write the success marker that makes a snapshot visible to readers."""
        self.folder.touch(f"{get_snapshot_folder(name, day)}/{_SUCCESS_MARKER}")

    def read(self, name: str, *days: date) -> DataFrame:
        snapshots = [get_snapshot_folder(name, day) for day in days]
        for snapshot in snapshots:
            if not self.folder.has(f"{snapshot}/{_SUCCESS_MARKER}"):
                raise SnapshotNotFound(
                    f"No finished snapshot at {self.folder / snapshot}"
                )
        return self._load(name, snapshots)

    def history(self, name: str, unfinished_too: bool = False) -> DataFrame:
        """Read all snapshots of an entity or table. Date filters use partition pruning."""
        if unfinished_too:
            return self._load(name, self.folder.find(get_snapshot_folder(name, "*")))
        return self._load(name, self._finished(name))

    def _saver(self, name: str, df: DataFrame, finished: bool) -> Callable[[str], None]:
        columns = [
            column
            for column in self._schemas[name].columns
            if column != "ingestion_date"
        ]
        writer = df.selectExpr(*columns).write.format(self._format)
        return writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        ).save

    def _finished(self, name: str) -> list[str]:
        markers = self.folder.find(
            f"{get_snapshot_folder(name, '*')}/{_SUCCESS_MARKER}"
        )
        return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]

    def _load(self, name: str, snapshots: list[str]) -> DataFrame:
        ddl = self._schemas[name].ddl
        if not snapshots:
            return create_summary_df(self.spark, [], ddl)
        reader = self.spark.read.format(self._format).schema(ddl)
        reader = reader.options(
            basePath=self.folder / name, mode="FAILFAST", **UNLIMITED_JSON_OPTIONS
        )
        return reader.load([self.folder / snapshot for snapshot in snapshots])


class Lake:
    """The bronze zone (source records as JSON lines) and silver zone (refined Parquet tables)."""

    def __init__(self, spark: SparkSession, root: str):
        silver_schemas = {name: table.silver for name, table in SNAPSHOT_TABLES.items()}
        self.bronze = Zone(
            spark, f"{root}/bronze", "json", dict.fromkeys(ENTITIES, BRONZE_LINE)
        )
        self.silver = Zone(spark, f"{root}/silver", "parquet", silver_schemas)


class TableSnapshotSource:
    """A snapshot source backed by tables that have an ``ingestion_date`` column.

    ``days`` defaults to the dates on which any of the tables has rows. A table without rows on
    one of those dates has an empty snapshot.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], days: Iterable[date] | None = None
    ):
        self._tables = tables
        self._dates = (
            list_ingestion_dates(*tables.values()) if days is None else sorted(days)
        )

    def dates(self) -> list[date]:
        return self._dates

    def read(self, name: str, *days: date) -> DataFrame:
        for day in days:
            if day not in self._dates:
                raise SnapshotNotFound(f"No snapshot of {name} is stored for {day}")
        return filter_by_ingestion_dates(self._tables[name], *days)


def list_ingestion_dates(*dfs: DataFrame) -> list[date]:
    """Return the distinct ingestion dates, ascending. One row per date is safe to collect."""
    dates_df = union_by_name(df.select("ingestion_date") for df in dfs).distinct()
    return sorted(row.ingestion_date for row in dates_df.collect())


def filter_by_ingestion_dates(df: DataFrame, *days: date) -> DataFrame:
    return df.filter(col("ingestion_date").isin([date_literal(day) for day in days]))


def get_snapshot_folder(name: str, day: date | str) -> str:
    return f"{name}/ingestion_date={day}"


def parse_snapshot_date(snapshot: str) -> date:
    return date.fromisoformat(snapshot.rpartition("=")[2])
