"""Erase customers' personal data (PII) from every dataset that contains it.

The lake and the warehouse retain superseded versions and never delete files, so erasing in place
would leave the data on disk. Instead, the five PII datasets are rewritten under a new root,
without the erased data or any write history. An operator then swaps the new folders in for the
old ones. Facts, carts and products contain no PII and are not copied.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get_json_object,
    isnull,
    lit,
    when,
)

from tillhouse.errors import ErasureIncomplete
from tillhouse.operators.frames import max_subquery, checkpoint_with_size, union_by_name
from tillhouse.refine.records import parse_records
from tillhouse.schemas import USERS
from tillhouse.session import checkpoint, map_parallel, run_parallel
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake, SnapshotSource, Zone
from tillhouse.storage.warehouse import Warehouse

PII_FOLDERS = (
    "lake/bronze/users",
    "lake/silver/users",
    "warehouse/raw_users",
    "warehouse/quarantine",
    "warehouse/dim_customer",
)
# State, country and age segment are retained because the revenue reports group by them.
REDACTED_COLUMNS = ("customer_name", "email", "city")

_ERASED_MARKER = "_ERASED"


@dataclass(frozen=True)
class ErasureResult:
    """Row counts per erased ``customer_id`` and dataset, plus records that need manual review.

    ``unreadable`` lists, by date and ``seq``, the bronze user records whose ID cannot be parsed.
    They are retained because they cannot be attributed to a customer.
    """

    counts: DataFrame
    unreadable: DataFrame


def find_departed_customers(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Return known IDs missing from the latest user snapshot, or no rows if there is none."""
    snapshot_ids = users.select(_user_id().alias("customer_id"), "ingestion_date")
    known_ids = union_by_name(
        [snapshot_ids, customers.select("customer_id")], fill_missing=True
    )
    last_seen = known_ids.groupBy("customer_id").agg(
        F.max("ingestion_date").alias("last_seen")
    )
    latest_date = max_subquery(users, "ingestion_date")
    return last_seen.filter(
        latest_date.isNotNull() & ~latest_date.eqNullSafe(col("last_seen"))
    ).drop("last_seen")


def erase_customers(
    customer_ids: DataFrame,
    bronze: SnapshotSource,
    silver: SnapshotSource,
    warehouse: Warehouse,
    new_root: str,
) -> ErasureResult:
    """Rewrite ``PII_FOLDERS`` under ``new_root`` without the PII of ``customer_ids``.

    The output is read back, and ``ErasureIncomplete`` is raised if any of their PII remains. A
    root that has already been written is only verified, so erasing more IDs requires a new root.
    """
    spark = warehouse.spark
    erased_ids = checkpoint_with_size(
        customer_ids.select(
            col("customer_id").cast("string").alias("erased_id")
        ).distinct()
    )
    new_lake = Lake(spark, f"{new_root}/lake")
    new_warehouse = Warehouse(spark, f"{new_root}/warehouse")
    if not (root := Folder(spark, new_root)).has(_ERASED_MARKER):
        run_parallel(
            spark,
            lambda: _copy_users(bronze, new_lake.bronze, erased_ids.for_join),
            lambda: _copy_users(silver, new_lake.silver, erased_ids.for_join),
            lambda: _copy_tables(warehouse, new_warehouse, erased_ids.for_join),
        )
        root.touch(_ERASED_MARKER)

    remaining_pii = _find_pii_rows(
        new_lake.bronze.history(USERS.name),
        new_lake.silver.history(USERS.name),
        new_warehouse,
    )
    if not remaining_pii.join(
        erased_ids.for_join, expr("customer_id = erased_id")
    ).isEmpty():
        raise ErasureIncomplete(
            f"{new_root} holds data of erased customers; use a new root"
        )

    source_pii = _find_pii_rows(
        _read_all_users(bronze, new_lake.bronze),
        _read_all_users(silver, new_lake.silver),
        warehouse,
    )
    source_pii = checkpoint(source_pii)
    dataset_names = ("bronze", "silver", "raw", "quarantine", "versions")
    counts = (
        source_pii.groupBy("customer_id").pivot("place", list(dataset_names)).count()
    )
    return ErasureResult(
        erased_ids.rows.toDF("customer_id")
        .join(counts, "customer_id", "left")
        .fillna(0),
        source_pii.filter("place = 'bronze' AND customer_id IS NULL").select(
            "ingestion_date", "seq"
        ),
    )


def _copy_users(source: SnapshotSource, target: Zone, erased_ids: DataFrame) -> None:
    def copy_snapshot(day: date) -> None:
        users = _with_user_id(source.read(USERS.name, day))
        target.write(USERS.name, day, _exclude_erased(users, _user_id(), erased_ids))

    map_parallel(target.spark, copy_snapshot, source.dates())


def _copy_tables(source: Warehouse, target: Warehouse, erased_ids: DataFrame) -> None:
    flagged_customers = source.read("dim_customer").join(
        erased_ids, expr("customer_id = erased_id"), "left"
    )
    redactions = {
        name: when(isnull("erased_id"), col(name)) for name in REDACTED_COLUMNS
    }
    tables = {
        "dim_customer": flagged_customers.withColumns(redactions),
        "raw_users": _exclude_erased(source.read("raw_users"), _user_id(), erased_ids),
        "quarantine": _exclude_erased(
            source.read("quarantine"), _quarantined_id(), erased_ids
        ),
    }
    map_parallel(
        target.spark, lambda name: target.table(name).replace(tables[name]), tables
    )


def _find_pii_rows(
    bronze: DataFrame, silver: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the dataset (``place``) and ``customer_id`` of each PII row, omitting the PII."""
    has_pii = coalesce(*REDACTED_COLUMNS).isNotNull()
    datasets: Mapping[str, DataFrame] = {
        "bronze": _with_user_id(bronze).select(_user_id(), "ingestion_date", "seq"),
        "silver": silver.select(_user_id()),
        "raw": warehouse.read("raw_users").select(_user_id()),
        "quarantine": warehouse.read("quarantine").select(_quarantined_id()),
        "versions": warehouse.read("dim_customer")
        .filter(has_pii)
        .select("customer_id"),
    }
    labelled_dfs = (
        df.toDF("customer_id", *df.columns[1:]).withColumn("place", lit(name))
        for name, df in datasets.items()
    )
    return union_by_name(labelled_dfs, fill_missing=True)


def _read_all_users(source: SnapshotSource, fallback_zone: Zone) -> DataFrame:
    days = source.dates()
    return source.read(USERS.name, *days) if days else fallback_zone.read(USERS.name)


def _with_user_id(users: DataFrame) -> DataFrame:
    """Parse bronze records to extract ``user_id``; silver rows already have it."""
    return parse_records(users, USERS.entity) if "payload" in users.columns else users


def _exclude_erased(
    df: DataFrame, customer_id: Column, erased_ids: DataFrame
) -> DataFrame:
    return df.join(erased_ids, customer_id == col("erased_id"), "left_anti")


def _user_id() -> Column:
    return col("user_id").cast("string")


def _quarantined_id() -> Column:
    return when(col("table_name") == USERS.name, get_json_object("record", "$.user_id"))
