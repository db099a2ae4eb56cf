"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from threading import Event, Thread
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.operators.frames import evaluate_once, checkpoint_with_size
from tillhouse.session import materialize

BATCH_BYTES = 2 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STALL_SECONDS = 1.0

Columns = Mapping[str, pa.Array | np.ndarray]


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key(column: str) -> Column:
    """Return a 16-byte content hash to use as a shuffle key, independent of the row id."""
    return unhex(md5(sanitize_text(column)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_arrow_columns(
    rows: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add or replace columns by applying ``compute`` to Arrow batches of ``source``.

    Only ``source`` leaves the JVM. The session's batch size is capped at ``BATCH_BYTES``, so Python
    worker memory scales with that limit or the largest row rather than with the partition size.
    """
    _limit_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def compute_struct(values: pa.Array) -> pa.Array:
        columns = compute(values)
        arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_batches_with_prefetch(
            batches, lambda inputs: map(compute_struct, inputs)
        )

    tmp_col = unique_column_name(rows, "computed")
    df = evaluate_once(rows, tmp_col, compute_udf(source))
    return df.withColumns({name: col(tmp_col)[name] for name in schema.names}).drop(
        tmp_col
    )


def map_batches_with_prefetch(
    batches: Iterator, func: Callable[[Iterator], Iterator]
) -> Iterator:
    """Yield from ``func(batches)``, prefetching input whenever sending a result blocks.

    Spark keeps writing input to a worker as long as the socket accepts it. An overfull socket can
    also drop the acknowledgements for the worker's output, which causes a deadlock.
    """
    batches, buffer = iter(batches), deque()

    def iter_batches() -> Iterator:
        while (
            batch := buffer.popleft() if buffer else next(batches, None)
        ) is not None:
            if isinstance(batch, Exception):
                raise batch
            yield batch

    def prefetch(sent: Event) -> None:
        try:
            while (
                not sent.wait(_STALL_SECONDS)
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
        except Exception as error:
            buffer.append(error)

    for result in func(iter_batches()):
        sent = Event()
        (prefetch_thread := Thread(target=prefetch, args=(sent,), daemon=True)).start()
        try:
            yield result
        finally:
            sent.set()
        prefetch_thread.join()


def filter_by_annotations(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], keep: Column
) -> DataFrame:
    """Annotate ``text`` and return the rows matching ``keep``, with only their original columns."""
    return (
        annotate(docs.select(struct("*").alias("row"), "text"))
        .where(keep)
        .select("row.*")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts with their ``label`` for training a classifier.

    Labelled ids are selected by hash, so the sample is deterministic. Null labels and ids are
    dropped. Texts are deduplicated, keeping the highest label for each.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label).alias("label")
    ).dropna()
    sampled = checkpoint_with_size(
        valid_labels.distinct().orderBy(xxhash64("id"), "label").limit(limit)
    )
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples = (
        texts.join(sampled.for_join, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    examples = materialize(examples.withColumn("turn", xxhash64("text")))
    # Reapply the limit, since the join fans out when one id maps to several texts.
    cutoff = (
        examples.select("turn")
        .orderBy("turn")
        .limit(limit)
        .agg(F.max("turn"))
        .first()[0]
    )
    return examples.where(col("turn") <= lit(cutoff))


def _limit_batch_size(spark: SparkSession) -> None:
    current = spark.conf.get(_BATCH_SETTING).removesuffix("b")
    if not (current.isdigit() and int(current) <= BATCH_BYTES):
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
