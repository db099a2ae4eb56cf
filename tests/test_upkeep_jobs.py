"""Tests for the customer history repair and customer erasure jobs."""

from collections import Counter
from datetime import date
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import plain_lake
from tests.support.plain_lake import group_rows
from tests.support.plain_star import (
    get_ingestion_dates,
    read_joined_facts,
    filter_by_date,
    revenue,
)
from tests.support.shop import SAMPLE_COLLECTIONS, request_log
from tests.support.tables import make_arrow_table, assert_same_rows, read_rows
from tillhouse.cli import main
from tillhouse.plans import queries
from tillhouse.plans.repair import repair_customer_history
from tillhouse.schemas import API_PAGES
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import Warehouse

VERSION_COLUMNS = (
    "customer_key",
    "customer_id",
    "valid_from",
    "valid_to",
    "is_current",
)


def reference_repair(data_dir):
    """Return the repaired SCD2 versions and rekeyed facts, with each previous key in ``old_key``."""
    versions = read_rows(data_dir, "dim_customer")
    facts = read_rows(data_dir, "fact_orders")
    versions.sort(key=itemgetter("valid_from", "customer_key"))
    histories = group_rows(versions, "customer_id")
    for history in histories.values():
        for version, next_version in zip(history, [*history[1:], {}], strict=True):
            validity = {
                "valid_to": next_version.get("valid_from"),
                "is_current": not next_version,
            }
            version.update(validity, repaired=not validity.items() <= version.items())
    date_by_key = {
        row["date_key"]: row["full_date"] for row in read_rows(data_dir, "dim_date")
    }
    customer_id_by_key = {row["customer_key"]: row["customer_id"] for row in versions}
    for fact in facts:
        fact["old_key"], order_date = fact["customer_key"], date_by_key.get(
            fact["order_date_key"]
        )
        for version in histories[customer_id_by_key.get(fact["old_key"]),]:
            if order_date and version["valid_from"].date() <= order_date:
                fact["customer_key"] = version["customer_key"]
    return versions, facts


def test_repair_makes_versions_contiguous_and_rekeys_facts_by_order_date(
    spark, data_dir
):
    versions, facts = reference_repair(data_dir)
    rekeyed_facts = [fact for fact in facts if fact["old_key"] != fact["customer_key"]]
    gained, lost = (
        Counter(map(itemgetter(key), rekeyed_facts))
        for key in ("customer_key", "old_key")
    )
    facts_by_key = group_rows(facts, "customer_key")
    expected = [
        {name: row[name] for name in (*VERSION_COLUMNS, "repaired")}
        | {
            "facts_gained": gained[key],
            "facts_lost": lost[key],
            "net_revenue": revenue(facts_by_key[key,]),
        }
        for row in versions
        for key in [row["customer_key"]]
    ]
    assert_same_rows(queries.job_repair_customer_history(spark, data_dir), expected)


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, small_dir, tmp_path
):
    dataset = Dataset(spark, small_dir)
    table_names = ("dim_customer", "dim_date", "fact_orders")
    warehouse = Warehouse(
        spark, str(tmp_path), {name: dataset.path(name) for name in table_names}
    )
    repair_customer_history(warehouse)
    facts = reference_repair(small_dir)[1]
    affected_date_keys = {
        fact["order_date_key"]
        for fact in facts
        if fact["old_key"] != fact["customer_key"]
    }
    written_partitions = {
        path.name for path in tmp_path.glob("fact_orders/order_date_key=*")
    }
    assert affected_date_keys and written_partitions == {
        f"order_date_key={key}" for key in affected_date_keys
    }

    files = set(tmp_path.rglob("*"))
    rerun = repair_customer_history(warehouse)
    assert (
        rerun.mended.isEmpty()
        and rerun.moves.isEmpty()
        and set(tmp_path.rglob("*")) == files
    )


def test_erases_requested_and_departed_customers_and_preserves_revenue(spark, data_dir):
    users = read_rows(data_dir, "silver_users")
    versions = read_rows(data_dir, "dim_customer")
    silver_counts = Counter(str(user["user_id"]) for user in users)
    version_counts = Counter(version["customer_id"] for version in versions)
    erased_ids = set(queries.ERASURE_REQUESTS)
    for latest_date in get_ingestion_dates(users)[-1:]:
        erased_ids |= {*silver_counts, *version_counts} - {
            str(user["user_id"]) for user in filter_by_date(users, latest_date)
        }
    records = group_rows(
        plain_lake.parse_payloads(read_rows(data_dir, "bronze_records")), "entity"
    )[
        "users",
    ]
    bronze_counts = Counter(map(plain_lake.readable_id, records))
    facts = group_rows(read_joined_facts(data_dir, "dim_customer"), "customer_id")
    expected = [
        {
            "customer_id": customer_id,
            "bronze_deleted": bronze_counts[customer_id],
            "silver_deleted": silver_counts[customer_id],
        }
        | {
            "versions_blanked": version_counts[customer_id],
            "facts_kept": len(facts[customer_id,]),
        }
        | {"revenue_kept": revenue(facts[customer_id,])}
        for customer_id in erased_ids
    ]
    assert_same_rows(queries.job_erase_customers(spark, data_dir), expected)


def test_new_root_contains_no_erased_pii(spark, tmp_path):
    # These users are synthetic. The second date's name is too long and is quarantined.
    retained_user = {"id": 4, "email": "stays@shop.example"}
    user_without_id = {"email": "whose@shop.example"}
    erased_user = {
        "id": "3",
        "firstName": "Erasable",
        "lastName": "Oy",
        "email": "erasable@shop.example",
    }
    users_by_date = {
        date(2025, 1, 5): [erased_user | {"lastName": "x" * 101}, retained_user],
        date(2025, 1, 6): [retained_user, erased_user, erased_user | {"id": 3.0}],
        date(2025, 1, 7): [
            erased_user | {"age": "old"},
            user_without_id,
            retained_user,
        ],
    }
    requests = [
        row
        for day in users_by_date
        for row in request_log(
            day, **SAMPLE_COLLECTIONS | {"users": users_by_date[day]}
        )
    ]
    pq.write_table(
        make_arrow_table(API_PAGES, requests), log_path := tmp_path / "requests.parquet"
    )
    old_root = tmp_path / "old"
    new_root = tmp_path / "new"

    def run_cli(*args):
        return main(["--root", str(old_root), *map(str, args)])

    def read_all_text(root):
        tables = (
            str(pq.ParquetFile(file).read().to_pylist())
            for file in root.rglob("*.parquet")
        )
        return " ".join(
            [*tables, *(file.read_text() for file in root.rglob("*.json"))]
        ).lower()

    exit_codes = [
        run_cli("run", "--quarantine", "--request-log", log_path, "--date", day)
        for day in users_by_date
    ]
    assert exit_codes == [0, 0, 1] and "erasable" in read_all_text(
        old_root / "warehouse" / "quarantine"
    )
    assert run_cli("erase", new_root, 3) == 0
    assert "erasable" not in read_all_text(new_root) and "stays@" in read_all_text(
        new_root / "warehouse"
    )
    retained_df = (
        Lake(spark, f"{new_root}/lake")
        .bronze.read("users", date(2025, 1, 7))
        .orderBy("seq")
    )
    assert [
        plain_lake.parse_strict_json(row.payload) for row in retained_df.collect()
    ] == [user_without_id, retained_user]
    histories = (
        Warehouse(spark, f"{root}/warehouse").read("dim_customer")
        for root in (old_root, new_root)
    )
    assert (
        len(
            {
                frozenset(history_df.select(*VERSION_COLUMNS).collect())
                for history_df in histories
            }
        )
        == 1
    )
    unreadable = spark.table("analytics.unreadable_user_records").collect()
    assert unreadable == [(date(2025, 1, 7), [0, 0, 1])]

    files = set(new_root.rglob("*"))
    assert (run_cli("erase", new_root, 3), run_cli("erase", new_root, 4)) == (0, 1)
    assert set(new_root.rglob("*")) == files
