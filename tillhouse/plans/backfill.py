"""Backfill order facts by loading carts for past dates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.schemas import SOURCE_NAME
from tillhouse.session import checkpoint
from tillhouse.star import dimensions, facts
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillStep:
    """The result of backfilling one date, including the full fact table after the merge."""

    day: date
    counts: facts.FactCounts
    facts_after: DataFrame


def backfill(
    warehouse: Warehouse,
    matched_lines: DataFrame,
    days: Sequence[date],
    load_time: datetime,
    source_name: str = SOURCE_NAME,
) -> list[BackfillStep]:
    """Merge one snapshot's matched lines into the fact table for each of ``days``, in order.

    The source keeps no history, so past dates use the current carts and customer versions.
    The lines are matched once and reused for every date.
    """
    dimensions.add_dates(warehouse.table("dim_date"), days)
    valid_lines = checkpoint(
        matched_lines.filter(col("outcome") == facts.LOADED).drop("title")
    )
    fact_table = warehouse.table("fact_orders")
    steps = []
    for day in days:
        counts = facts.merge_facts(
            fact_table, facts.booked_on(valid_lines, day), [day], load_time, source_name
        )
        logger.info("Backfilled %s: %s", day, counts)
        steps.append(BackfillStep(day, counts, fact_table.read()))
    return steps
