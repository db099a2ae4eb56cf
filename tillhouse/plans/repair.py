"""Repair the SCD Type 2 customer history and rekey facts to the version as of their order date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    xxhash64,
)

from tillhouse.errors import ConstraintViolation
from tillhouse.operators.frames import SizedFrame, checkpoint_with_size
from tillhouse.operators.sequences import with_bounded_window
from tillhouse.quality.warehouse import find_misattributed_facts
from tillhouse.session import run_parallel
from tillhouse.storage.tables import StagedWrites, StoredTable
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RepairResult:
    """The ``customer_key`` of each repaired version, and each rekeyed fact's old and new key."""

    mended: DataFrame
    moves: DataFrame


def repair_customer_history(warehouse: Warehouse) -> RepairResult:
    """Make each customer's versions contiguous, mark the latest as current, and rekey the facts.

    Only changed tables and fact partitions are rewritten, so a second run writes nothing.
    Both tables are validated before either is committed.
    """
    dimension = warehouse.table("dim_customer")
    facts = warehouse.table("fact_orders")
    # Safe to run in parallel: the as-of lookup depends on valid_from, which the repair never changes.
    versions, key_changes = run_parallel(
        warehouse.spark,
        lambda: repair_version_intervals(dimension.read()),
        lambda: _find_fact_key_changes(warehouse),
    )
    current_counts = versions.groupBy("customer_id").agg(
        count_if("is_current").alias("current")
    )
    if not current_counts.filter("current != 1").isEmpty():
        raise ConstraintViolation(
            "A customer would not have exactly one current version"
        )

    writes = StagedWrites()
    repaired_keys = versions.filter("repaired").select("customer_key")
    if not repaired_keys.isEmpty():
        writes.to(dimension).replace(versions)
    if key_changes.count:
        _rekey_facts(writes.to(facts), key_changes)
    writes.commit()
    return RepairResult(repaired_keys, key_changes.rows)


def repair_version_intervals(customers: DataFrame) -> DataFrame:
    """Close each version at the next one's ``valid_from``; flag changed rows as ``repaired``."""
    with_next_from = with_bounded_window(
        customers,
        ["customer_id"],
        ["valid_from", "customer_key"],
        "next_from",
        lambda window: lead("valid_from").over(window),
    )
    updates = {
        "repaired": expr(
            "NOT (valid_to <=> next_from AND is_current <=> isnull(next_from))"
        ),
        "valid_to": col("next_from"),
        "is_current": isnull("next_from"),
    }
    return with_next_from.withColumns(updates).drop("next_from")


def _find_fact_key_changes(warehouse: Warehouse) -> SizedFrame:
    facts, customers, calendar = map(
        warehouse.read, ("fact_orders", "dim_customer", "dim_date")
    )
    misattributed = find_misattributed_facts(facts, customers, calendar).filter(
        "as_of_key != customer_key"
    )
    key_changes = misattributed.selectExpr(
        "order_key", "customer_key AS old_key", "as_of_key AS new_key"
    )
    return checkpoint_with_size(key_changes)


def _rekey_facts(facts: StoredTable, key_changes: SizedFrame) -> None:
    affected_facts = facts.read().join(key_changes.for_join, "order_key", "left_semi")
    date_keys = [
        key for (key,) in affected_facts.select("order_date_key").distinct().collect()
    ]
    control_totals = {
        "rows": count("*"),
        "keys": bit_xor(xxhash64("order_key")),
        "revenue": F.sum("net_amount"),
    }
    original = facts.read(date_keys)
    rekeyed = original.join(key_changes.for_join, "order_key", "left")
    rekeyed = rekeyed.withColumn("customer_key", coalesce("new_key", "customer_key"))
    write_metrics = facts.replace(rekeyed, date_keys, measure=control_totals)
    if tuple(write_metrics[name] for name in control_totals) != tuple(
        original.agg(*control_totals.values()).first()
    ):
        raise ConstraintViolation("Moving the facts would lose or double some of them")
