"""Test end-to-end runs from API pages or bronze to the star schema, and their audit records."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import plain_lake
from tests.support.plain_star import (
    ReferenceStarSchema,
    get_ingestion_dates,
    key_of,
    filter_by_date,
    revenue,
)
from tests.support.shop import SAMPLE_COLLECTIONS, request_log
from tests.support.tables import (
    assert_same_rows,
    make_table_df,
    read_rows,
    collect_rows,
    drop_columns,
)
from tillhouse.audit.log import RunLog
from tillhouse.clock import REPLAY_START, utc_now, schedule_loads
from tillhouse.errors import BadRecords, ConstraintViolation
from tillhouse.plans import queries
from tillhouse.plans.full_run import DailyRun
from tillhouse.schemas import ENTITIES, SNAPSHOT_TABLES
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import Warehouse

DAY = date(2025, 1, 6)


def refine_and_load(star, records, day, load_time):
    records = [
        record
        for record in filter_by_date(records, day)
        if record["entity"] in ENTITIES
    ]
    if any(map(plain_lake.problem, records)):
        return None
    silver = {
        name: plain_lake.silver(records, name, load_time) for name in SNAPSHOT_TABLES
    }
    return star.load(silver, day, load_time)


def simulate_reference_runs(data_dir, rerun_last=False):
    """Return the final star schema and each run's date, load time, bronze records and counts."""
    star = ReferenceStarSchema(data_dir)
    requests = read_rows(data_dir, "api_pages")
    runs = []
    schedule = list(schedule_loads(get_ingestion_dates(requests)).items())
    schedule += [
        (day, load_time + timedelta(hours=1))
        for day, load_time in schedule[-1:]
        if rerun_last
    ]
    for day, load_time in schedule:
        is_complete = plain_lake.can_ingest(requests, day)
        bronze_records = (
            filter_by_date(plain_lake.to_bronze_records(requests), day)
            if is_complete
            else []
        )
        runs.append(
            (
                day,
                load_time,
                bronze_records,
                (
                    refine_and_load(star, bronze_records, day, load_time)
                    if is_complete
                    else None
                ),
            )
        )
    return star, runs


def make_daily_run(spark, root, get_requests):
    return DailyRun(
        lambda day: make_table_df(spark, "api_pages", get_requests(day)),
        Lake(spark, f"{root}/lake"),
        Warehouse(spark, f"{root}/warehouse"),
        RunLog(spark, f"{root}/audit"),
    )


def test_full_run_loads_api_pages_into_fact_table(spark, data_dir):
    star, runs = simulate_reference_runs(data_dir)
    result_df = queries.job_full_run(spark, data_dir)
    expected_facts = star.described(star.facts_on(*(day for day, *_ in runs)))
    assert_same_rows(
        result_df,
        [{name: row.get(name) for name in result_df.columns} for row in expected_facts],
    )


def test_audit_log_records_every_run(spark, built_dir):
    expected = []
    for day, load_time, bronze_records, load_result in simulate_reference_runs(
        built_dir, rerun_last=True
    )[1]:
        counts = load_result or Counter()
        written_count = (
            counts["raw_rows"] + counts["facts_inserted"] + counts["facts_updated"]
        )
        expected.append(
            {
                "run_number": len(expected) + 1,
                "ingestion_date": day,
                "source_name": "shop_api",
            }
            | {
                "status": "failed" if load_result is None else "success",
                "started_at": load_time,
            }
            | {"extracted_rows": len(bronze_records), "inserted_rows": written_count}
            | {
                "updated_rows": counts["facts_updated"],
                "rejected_rows": counts["unmatched_lines"],
            }
        )
    runs = collect_rows(queries.job_run_audit(spark, built_dir))
    assert_same_rows(drop_columns(runs, "finished_at", "error_message"), expected)
    for run in runs:
        assert run["finished_at"] >= run["started_at"]
        assert bool(run["error_message"]) == (run["status"] == "failed")


def test_rebuilds_star_schema_from_bronze(spark, built_dir):
    star = ReferenceStarSchema()
    bronze = plain_lake.parse_payloads(read_rows(built_dir, "bronze_records"))
    load_times = schedule_loads(get_ingestion_dates(bronze))
    for day, load_time in load_times.items():
        refine_and_load(star, bronze, day, load_time)
    dates_by_key = {key_of(day): day for day in load_times}
    groups = plain_lake.group_rows(
        star.described(star.facts), "order_date_key", "category", "customer_segment"
    )
    expected = [
        {
            "full_date": dates_by_key[date_key],
            "category": category,
            "customer_segment": segment,
        }
        | {
            "lines": len(facts),
            "customer_versions": len({fact["customer_key"] for fact in facts}),
        }
        | {
            "units_sold": sum(fact["quantity"] for fact in facts),
            "net_revenue": revenue(facts),
        }
        | {"discount_given": sum(fact["discount_amount"] for fact in facts)}
        for (date_key, category, segment), facts in groups.items()
    ]
    assert_same_rows(queries.job_rebuild_from_bronze(spark, built_dir), expected)


def test_initial_run_loads_empty_warehouse_and_keeps_secrets_only_in_bronze(
    spark, tmp_path
):
    job = make_daily_run(
        spark, tmp_path, lambda day: request_log(day, **SAMPLE_COLLECTIONS)
    )
    start_time = utc_now()
    counts = job.run()

    assert (counts.facts_inserted, counts.unmatched_lines) == (1, 1)
    fact = job.warehouse.read("fact_orders").first()
    assert (fact.net_amount, fact.discount_amount) == (Decimal("9.00"), Decimal("1.00"))
    assert fact.order_date_key in {key_of(start_time.date()), key_of(utc_now().date())}
    secret = SAMPLE_COLLECTIONS["users"][0]["password"]
    assert any(
        secret in path.read_text()
        for path in tmp_path.glob("lake/bronze/users/*/*.json")
    )
    for path in tmp_path.rglob("*.parquet"):
        assert secret not in repr(pq.ParquetFile(path).read().to_pylist())


def test_failure_is_logged_and_reraised(spark, tmp_path):
    job = make_daily_run(
        spark, tmp_path, lambda day: request_log(day, users=[{"name": "no id"}])
    )
    with pytest.raises(BadRecords):
        job.run("2025-01-06")
    (run,) = collect_rows(job.log.runs())
    assert (run["ingestion_date"], run["status"], run["extracted_rows"]) == (
        DAY,
        "failed",
        1,
    )
    assert "bad records" in run["error_message"]


def test_unexpected_error_prevents_loading_later_dates(spark, tmp_path):
    def get_requests(day):
        if day == DAY:
            raise OSError("storage is gone")
        return request_log(day, **SAMPLE_COLLECTIONS)

    job = make_daily_run(spark, tmp_path, get_requests)
    with pytest.raises(OSError):
        job.run_many(list(schedule_loads([DAY, DAY + timedelta(days=1)]).items()))
    assert [run.status for run in job.log.runs().collect()] == ["failed", "failed"]
    assert job.warehouse.read("fact_orders").isEmpty()


def test_run_status_is_running_until_finished(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with log.start("job", "feed", DAY, REPLAY_START) as run:
        run.count(extracted_rows=3)
        assert tuple(log.runs().select("status", "finished_at").first()) == (
            "running",
            None,
        )
    assert tuple(log.runs().select("status", "extracted_rows").first()) == (
        "success",
        3,
    )


def test_load_time_before_existing_version_fails_without_writing_to_warehouse(
    spark, tmp_path
):
    def get_requests(day):
        return request_log(
            day,
            **SAMPLE_COLLECTIONS
            | {"users": [{"id": 3, "email": f"{day}@shop.example"}]},
        )

    job = make_daily_run(spark, tmp_path, get_requests)
    job.run(DAY, REPLAY_START)
    files_before = set((tmp_path / "warehouse").rglob("*.parquet"))
    with pytest.raises(ConstraintViolation, match="before a version"):
        job.run(DAY + timedelta(days=1), REPLAY_START - timedelta(days=1))
    assert set((tmp_path / "warehouse").rglob("*.parquet")) == files_before
    assert [run.status for run in job.log.runs().orderBy("run_id").collect()][
        -1
    ] == "failed"
