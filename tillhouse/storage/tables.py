"""Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to new folders, and a small journal entry then lists the folders that
make up the table. Readers see the old version until that entry exists. Nothing is ever deleted.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import TableSchema
from tillhouse.session import create_summary_df
from tillhouse.storage.files import Folder, Journal

_WRITE_ID = "write_id"
_WHOLE_TABLE_PARTITION = "all"


class StoredTable:
    """A single-writer table. If it is partitioned, a write can overwrite individual partitions.

    A table may start from a ``seed``: existing Parquet files that are read in place and never
    modified. Cloning a large fact table therefore costs nothing until a date is rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, on_commit: Callable = operator.call
    ):
        self.spark = spark
        self.path = path
        self.on_commit = on_commit
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder / "_journal")
        self._loaded: tuple[int, dict] = (0, {})

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        seed: str | None = None,
    ) -> StoredTable:
        """Open the table at ``path``, creating it with ``schema`` if it is missing."""
        table = cls(spark, path)
        if not len(table._journal):
            table._commit(
                0, {"schema": asdict(schema), "seed": seed, "parts": {}, "notes": {}}
            )
        return table

    @property
    def schema(self) -> TableSchema:
        return TableSchema(**self._current()[1]["schema"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed together with the data, such as the last applied batch ID."""
        return self._current()[1]["notes"]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current version, or only the given partitions, isolated from later writes."""
        state, schema = self._current()[1], self.schema
        partition_col = schema.partition_by
        partition_folders = state["parts"]
        requested = (
            partition_folders
            if partitions is None
            else {str(value) for value in partitions}
        )
        folders = [
            self._folder / partition_folders[value]
            for value in requested
            if partition_folders.get(value)
        ]

        dfs = []
        if folders:
            reader = self.spark.read.schema(f"{schema.ddl}, {_WRITE_ID} string")
            dfs.append(reader.option("basePath", self.path).parquet(*folders))
        if state["seed"]:
            seed_df = self.spark.read.schema(schema.ddl).parquet(state["seed"])
            if partitions is not None:
                seed_df = seed_df.filter(
                    self._among(requested - partition_folders.keys())
                )
            elif partition_col and partition_folders:
                seed_df = seed_df.filter(~self._among(partition_folders))
            dfs.append(seed_df)
        if not dfs:
            return create_summary_df(self.spark, [], schema.ddl)
        return union_by_name(df.selectExpr(*schema.columns) for df in dfs)

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query that reads the current version of the table."""
        state, schema = self._current()[1], self.schema
        partition_col = schema.partition_by
        partition_folders = state["parts"]
        cast_columns = ", ".join(
            f"CAST({name} AS {dtype}) {name}" for name, dtype in schema.columns.items()
        )
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) {name}" for name, dtype in schema.columns.items()
        )
        queries = []
        if folders := [folder for folder in partition_folders.values() if folder]:
            partition_prefix = (
                f"'{partition_col}=', {partition_col}, '/', " if partition_col else ""
            )
            folder_filter = f"concat({partition_prefix}'{_WRITE_ID}=', {_WRITE_ID}) IN ({_format_sql_list(folders)})"
            queries.append(
                f"SELECT {cast_columns} FROM parquet.`{self.path}` WHERE {folder_filter}"
            )
        if state["seed"]:
            seed_filter = (
                f"{partition_col} NOT IN ({_format_sql_list(partition_folders)})"
                if partition_col and partition_folders
                else "true"
            )
            queries.append(
                f"SELECT {cast_columns} FROM parquet.`{state['seed']}` WHERE {seed_filter}"
            )
        return " UNION ALL ".join(queries) or f"SELECT {null_columns} WHERE false"

    def last_key(self) -> int:
        """Return the highest surrogate key ever stored, so keys of deleted rows aren't reused."""
        state = self._current()[1]
        if "last_key" not in state:
            max_key = None
            if state["seed"]:
                seed_df = self.spark.read.schema(self.schema.ddl).parquet(state["seed"])
                max_key = seed_df.agg(F.max(self.schema.surrogate)).first()[0]
            state["last_key"] = max_key or 0
        return state["last_key"]

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        *,
        measure: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> dict[str, Any]:
        """Overwrite the table, or only the given partitions, with ``rows``.

        Returns the row count and the ``measure`` aggregates, observed during the write.
        The aggregates may reference helper columns that the table does not store.
        """
        schema = self.schema
        aggregates = {"rows": count("*"), **(measure or {})}
        if schema.surrogate:
            aggregates["last_key"] = greatest(
                F.max(schema.surrogate), lit(self.last_key())
            )
        version, state = self._current()

        observation = Observation()
        write_id = f"w{uuid.uuid4().hex}"
        observed_df = rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
        partition_cols = (
            [schema.partition_by, _WRITE_ID] if schema.partition_by else [_WRITE_ID]
        )
        output_df = observed_df.selectExpr(
            *schema.columns, f"'{write_id}' AS {_WRITE_ID}"
        )
        output_df.write.mode("append").partitionBy(*partition_cols).parquet(self.path)
        metrics = observation.get

        written_folders = self._folders_of(write_id)
        if partitions is None:
            changes = {"seed": None, "parts": written_folders}
        else:
            cleared_partitions = dict.fromkeys(map(str, partitions))
            if (
                unexpected_partitions := written_folders.keys()
                - cleared_partitions.keys()
            ):
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            changes = {"parts": state["parts"] | cleared_partitions | written_folders}
        if schema.surrogate:
            changes["last_key"] = metrics["last_key"]
        self._commit(
            version, state | changes | {"notes": {**state["notes"], **(notes or {})}}
        )
        return metrics

    def drop_partitions(self, partitions: Collection) -> None:
        """Drop partitions in a metadata-only commit, without reading or writing any rows."""
        version, state = self._current()
        cleared_partitions = dict.fromkeys(map(str, partitions))
        self._commit(version, state | {"parts": state["parts"] | cleared_partitions})

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Merge ``notes`` into the table metadata without changing any rows."""
        version, state = self._current()
        self._commit(version, state | {"notes": {**state["notes"], **notes}})

    def unused_folders(self) -> list[str]:
        """List folders from old versions and uncommitted writes, for retention cleanup."""
        active_folders = set(self._current()[1]["parts"].values())
        all_folders = self._folder.find(self._pattern("*"))
        return [
            self._folder / name for name in all_folders if name not in active_folders
        ]

    def _current(self) -> tuple[int, dict]:
        version = len(self._journal)
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        cached = self._loaded
        if version != cached[0]:
            self._loaded = cached = (version, self._journal.read(version))
        return cached

    def _commit(self, base_version: int, state: dict) -> None:
        self.on_commit(partial(self._journal.add, base_version + 1, state))

    def _among(self, values: Collection[str]) -> Column:
        schema = self.schema
        dtype = schema.columns[schema.partition_by]
        return col(schema.partition_by).isin(
            [lit(value).cast(dtype) for value in values]
        )

    def _pattern(self, write_id: str) -> str:
        partition_col = self.schema.partition_by
        return (
            f"{partition_col}=*/{_WRITE_ID}={write_id}"
            if partition_col
            else f"{_WRITE_ID}={write_id}"
        )

    def _folders_of(self, write_id: str) -> dict[str, str]:
        """Return the folders created by one write, keyed by partition value."""
        folders = self._folder.find(self._pattern(write_id))
        if not self.schema.partition_by:
            return {_WHOLE_TABLE_PARTITION: name for name in folders}
        return {name.split("/")[0].partition("=")[2]: name for name in folders}


class StagedWrites:
    """Stages one write per table, so readers see none of them until all have succeeded."""

    def __init__(self) -> None:
        self._commits: list[Callable[[], None]] = []

    def to(self, table: StoredTable) -> StoredTable:
        """Return a handle to ``table`` that defers its next change until ``commit``."""

        def defer_commit(commit: Callable[[], None]) -> None:
            self._commits.append(partial(table.on_commit, commit))

        return StoredTable(table.spark, table.path, defer_commit)

    def commit(self) -> None:
        while self._commits:
            self._commits.pop()()


def _format_sql_list(values: Collection[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)
