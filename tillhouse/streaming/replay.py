"""Replay stored tables through a streaming job to backfill historical data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import scratch_dir
from tillhouse.sources.dataset import Dataset

DEFAULT_NUM_BATCHES = 3

_POLL_SECONDS = 0.05


def replay(
    start_query: Callable[..., StreamingQuery], dataset: Dataset, *table_names: str
) -> None:
    """Stream every row of the named tables to ``start_query``, which takes one stream per table.

    The job is stopped after its first batch and resumed from its checkpoint, so recovery bugs
    surface immediately rather than during the first outage.
    """
    streams = [replay_as_stream(dataset, name) for name in table_names]
    # The first batch starts immediately; the very long trigger interval prevents a second one.
    query = start_query(*streams, processingTime="36500 days")
    try:
        while not query.lastProgress and query.isActive:
            query.awaitTermination(_POLL_SECONDS)
    finally:
        query.stop()
    query.awaitTermination()
    start_query(*streams).awaitTermination()


def replay_as_stream(
    dataset: Dataset, name: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read a table's files as a stream of approximately ``num_batches`` micro-batches.

    A batch consists of whole files, so a table with too few is first copied into smaller files.
    """
    df, path = dataset.table(name), dataset.path(name)
    if len(df.inputFiles()) < num_batches:
        max_partition_rows = (
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        path = scratch_dir(dataset.spark, name)
        df.write.option(
            "maxRecordsPerFile", math.ceil((max_partition_rows or 1) / num_batches)
        ).parquet(path)
        df = dataset.spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    reader = dataset.spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
