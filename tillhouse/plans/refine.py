"""Refine bronze records into silver tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from tillhouse.errors import BadRecords
from tillhouse.operators.frames import checkpoint_with_metrics
from tillhouse.refine.records import parse_records
from tillhouse.refine.tables import build_silver_table
from tillhouse.schemas import CART_ITEMS, ENTITIES, SNAPSHOT_TABLES
from tillhouse.session import map_parallel
from tillhouse.storage.lake import SnapshotSource, Zone

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineCounts:
    """Row counts per bronze entity (``records``) and per table before deduplication (``copies``)."""

    records: dict[str, int]
    copies: dict[str, int]


def refine_date(
    bronze: SnapshotSource, silver: Zone, day: date, clock: datetime
) -> RefineCounts:
    """Write one date's four silver tables, or none of them if any record is bad.

    The JSON is parsed once and checkpointed with only the declared fields. Validation
    and the writes both use that checkpoint.
    """
    snapshots = {entity: bronze.read(entity, day) for entity in ENTITIES}
    parsed = map_parallel(
        silver.spark, lambda entity: _parse(snapshots[entity], entity), ENTITIES
    )
    record_counts = {
        entity: metrics["records"] for entity, (_, metrics) in parsed.items()
    }
    bad_counts = {entity: metrics["bad"] for entity, (_, metrics) in parsed.items()}
    if any(bad_counts.values()):
        details = ", ".join(
            f"{count} in {entity}" for entity, count in bad_counts.items() if count
        )
        raise BadRecords(f"{day}: bad records, {details}", record_counts, bad_counts)

    def write_table(name: str) -> None:
        table = SNAPSHOT_TABLES[name]
        df, _ = parsed[table.entity]
        silver.write(name, day, build_silver_table(df, table, clock))

    map_parallel(silver.spark, write_table, SNAPSHOT_TABLES)
    logger.info("Refined %s: %s", day, record_counts)
    _, cart_metrics = parsed[CART_ITEMS.entity]
    return RefineCounts(
        record_counts, record_counts | {CART_ITEMS.name: cart_metrics["lines"] or 0}
    )


def _parse(snapshot: DataFrame, entity: str) -> tuple[DataFrame, dict[str, int]]:
    """Return the parsed records and their ``records``, ``bad`` and (for carts) ``lines`` counts."""
    metrics = {"records": F.count("*"), "bad": F.count("problem")}
    if entity == CART_ITEMS.entity:
        metrics["lines"] = F.sum(array_size("lines"))
    parsed = parse_records(snapshot.select("ingestion_date", "seq", "payload"), entity)
    return checkpoint_with_metrics(parsed.drop("payload"), **metrics)
