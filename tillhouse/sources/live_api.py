"""Parallel scan of a live API with ``limit``/``skip`` pagination."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import API_PAGES, ENTITIES
from tillhouse.session import checkpoint, create_summary_df
from tillhouse.sources import fetching, pages
from tillhouse.sources.fetching import (
    FetchPolicy,
    KeepAliveTransport,
    PageFetcher,
    Transport,
)

PULLS_DDL = "ingestion_date date, entity string, shard int, url string"

_PAGES_PER_BLOCK = 1000

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(fetching)


def build_shop_pulls(
    spark: SparkSession, base_url: str, day: date, urls: Mapping[str, str] | None = None
) -> DataFrame:
    """Build one single-shard pull per entity, using the endpoint ``<base_url>/<entity>``.

    ``urls`` overrides the endpoint for individual entities.
    """
    defaults = {entity: f"{base_url.rstrip('/')}/{entity}" for entity in ENTITIES}
    if unknown := (urls or {}).keys() - defaults.keys():
        raise ValueError(f"Unknown entities: {sorted(unknown)}")
    pulls = [
        (day, entity, 0, url) for entity, url in {**defaults, **(urls or {})}.items()
    ]
    return create_summary_df(spark, pulls, PULLS_DDL)


def scan_api(
    pulls: DataFrame,
    transport: Transport | None = None,
    policy: FetchPolicy = pages.DEFAULT_POLICY,
    connections: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every page of every pull and return the request log in the ``api_pages`` schema.

    The first page of each pull reports its total record count. The remaining pages are distributed
    evenly across ``connections`` tasks, regardless of skew between collections. Both phases are
    checkpointed so that downstream actions never call the API again.
    """
    connections = connections or pulls.sparkSession.sparkContext.defaultParallelism
    schema = StructType(
        [f for f in StructType.fromDDL(API_PAGES.ddl) if f.name != "request_id"]
    )
    fetcher = PageFetcher(
        transport or KeepAliveTransport(), policy, to_arrow_schema(schema), sleep
    )

    def fetch_pages(pending_pages: DataFrame) -> DataFrame:
        log = pending_pages.repartition(connections).mapInArrow(fetcher, schema)
        log = log.withColumn("request_id", xxhash64(*pages.PAGE_KEY, "attempt"))
        return checkpoint(log.select(*API_PAGES.columns))

    first_page_log = fetch_pages(pulls.withColumn("page_skip", lit(0).cast("bigint")))
    totals = pages.extract_body_counts(pages.attempts(first_page_log, policy)).select(
        *pages.PULL_KEY, "stated_total"
    )
    return first_page_log.unionByName(
        fetch_pages(
            _build_remaining_pages(pulls.join(totals, pages.PULL_KEY), policy.page_size)
        )
    )


def _build_remaining_pages(pulls: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page after the first, generating offsets in blocks to bound array size."""
    last_index = col("stated_total") - 1
    block_size = page_size * _PAGES_PER_BLOCK
    blocks = pulls.where(last_index >= page_size).withColumn(
        "block",
        explode(sequence(lit(page_size).cast("bigint"), last_index, lit(block_size))),
    )
    offsets = sequence(
        "block", least(col("block") + (block_size - 1), last_index), lit(page_size)
    )
    return blocks.select(*pages.PULL_KEY, "url", explode(offsets).alias("page_skip"))
