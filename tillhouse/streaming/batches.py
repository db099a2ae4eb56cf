"""Exactly-once micro-batch processing shared by all streaming jobs.

Rows may arrive out of order and arbitrarily late, so no watermark could ever expire state. The
jobs therefore keep their state in Parquet tables rather than in executor memory, and each batch
reads only the state that it needs and writes only what it changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import checkpoint_with_size
from tillhouse.operators.ranking import keep_last
from tillhouse.schemas import TableSchema
from tillhouse.storage.files import Folder
from tillhouse.storage.tables import StoredTable

LAST_BATCH = "last_batch"
BATCH = "batch"

_LAYER, _BATCHES = "layer", "batches"


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint, its state and usually its output under ``root``.

    Spark replays the last batch after a restart. ``apply`` must therefore write ``final_table``
    last, with the batch ID in its ``LAST_BATCH`` metadata, and earlier writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, final_table: StoredTable):
        self.spark = spark
        self.root = root
        self._final = final_table

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. By default it processes all available data and stops."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return (
            writer.trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.take)
            .start()
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        if batch_id > self._final.notes.get(LAST_BATCH, -1):
            self.apply(batch_df, batch_id)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""


class TieredBatchStore:
    """Accumulates rows from micro-batches, compacted into layers of 1, 2, 4, ... batches.

    Each batch is compacted with the smaller layers, like a carry in a binary counter. Over n
    batches a row is written at most log2(n) + 1 times, which also bounds the number of layers.

    With a ``key``, rows are upserted: the latest row per key is kept, ordered by the ``newest``
    columns (``BATCH`` by default). Rows are sorted by their first column to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        key: Sequence[str] = (),
        newest: Sequence[str] = (BATCH,),
    ):
        columns = schema.columns | {BATCH: "bigint", _LAYER: "int"}
        layered_schema = replace(schema, columns=columns, partition_by=_LAYER)
        self.table = StoredTable.ensure(spark, path, layered_schema)
        self._columns = list(schema.columns)
        self._key = key
        self._newest = newest

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Store a batch's rows unless the batch has already been committed."""
        metadata = self.table.notes
        if batch_id <= metadata.get(LAST_BATCH, -1):
            return
        batch_count = metadata.get(_BATCHES, 0) + 1
        layer = (batch_count & -batch_count).bit_length() - 1
        df = df.select(*self._columns, lit(batch_id).cast("bigint").alias(BATCH))
        merged_df = self._latest(
            df.unionByName(self.table.read(range(layer)).drop(_LAYER))
        )
        merged_df = merged_df.sortWithinPartitions(self._columns[0]).withColumn(
            _LAYER, lit(layer)
        )
        self.table.replace(
            merged_df,
            range(layer + 1),
            notes={LAST_BATCH: batch_id, _BATCHES: batch_count},
        )

    def read(
        self,
        where: Column | str = "true",
        of: DataFrame | None = None,
        base_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally merged with older rows from ``base_df``.

        The ``where`` predicate and the semi-join with ``of`` filter rows before the deduplication
        shuffle. They may only reference columns whose values are constant for each key.
        """
        df = self.table.read().drop(_LAYER)
        if base_df is not None:
            df = df.unionByName(base_df, allowMissingColumns=True)
        if of is not None:
            df = df.join(of, of.columns, "left_semi")
        return self._latest(df.filter(where))

    def clear(self) -> None:
        self.table.drop_partitions(
            range(self.table.notes.get(_BATCHES, 0).bit_length())
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._key, self._newest) if self._key else df


def get_batch_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return a batch's distinct keys, broadcast if small to avoid shuffling the stored rows."""
    return checkpoint_with_size(df.select(*columns).distinct()).for_join


class BatchLog:
    """Stores rarely read rows in one folder per batch. A replayed batch overwrites its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._ddl: str | None = None

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's rows and return them as read back from storage."""
        folder_name = f"{BATCH}={batch_id}"
        self._folder.replace(folder_name, df.write.parquet)
        self._ddl = TableSchema.of(df).ddl
        return self._spark.read.schema(self._ddl).parquet(self._folder / folder_name)

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._ddl) if self._ddl else self._spark.read
        return reader.parquet(self._folder.path).drop(BATCH)
