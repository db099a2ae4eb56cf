"""Ingest records from the request log into bronze."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from tillhouse.errors import IncompletePull
from tillhouse.schemas import ENTITIES
from tillhouse.session import map_parallel, run_parallel
from tillhouse.sources import pages
from tillhouse.sources.fetching import FetchPolicy
from tillhouse.storage.lake import Zone, filter_by_ingestion_dates

logger = logging.getLogger(__name__)


def ingest_date(
    requests: DataFrame,
    bronze: Zone,
    day: date,
    policy: FetchPolicy = pages.DEFAULT_POLICY,
) -> dict[str, int]:
    """Ingest one date's three entities, all or nothing. Return the record count per entity.

    A partial snapshot would look like deleted products and customers downstream, so a missing or
    incomplete pull raises ``IncompletePull`` before anything is written. A mismatch between the
    written and received counts raises the same error before the data is visible to readers.
    """
    requests = filter_by_ingestion_dates(requests, day)
    received_counts, records = run_parallel(
        bronze.spark,
        lambda: validate_completeness(pages.compute_page_counts(requests, policy), day),
        lambda: pages.as_bronze(pages.extract_page_records(requests, policy)),
    )
    staged = map_parallel(
        bronze.spark,
        lambda entity: bronze.stage(
            entity, day, records.filter(col("entity") == entity)
        ),
        ENTITIES,
    )
    if (
        written_counts := {entity: staged[entity].rows for entity in ENTITIES}
    ) != received_counts:
        raise IncompletePull(
            f"{day}: received {received_counts} but wrote {written_counts}",
            received_counts,
        )
    for snapshot in staged.values():
        snapshot.release()
    logger.info("Landed %s: %s", day, received_counts)
    return received_counts


def validate_completeness(page_counts: DataFrame, day: date) -> dict[str, int]:
    """Return one date's record count per entity; raise unless all three have a complete pull."""
    entity_stats = (
        pages.aggregate_pull_status(page_counts)
        .groupBy("entity")
        .agg(F.sum("records").alias("records"), bool_and("complete").alias("complete"))
        .collect()
    )
    received_counts = dict.fromkeys(ENTITIES, 0) | {
        row.entity: row.records for row in entity_stats
    }
    complete = {row.entity for row in entity_stats if row.complete}
    if incomplete := [entity for entity in ENTITIES if entity not in complete]:
        raise IncompletePull(
            f"{day}: no complete pull of {', '.join(incomplete)}", received_counts
        )
    return received_counts
