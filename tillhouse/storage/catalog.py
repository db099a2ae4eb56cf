"""Register the warehouse in the Spark catalog as the ``raw``, ``analytics`` and ``audit`` schemas.

With a shared metastore, other sessions and SQL tools can then query it without this package.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.audit.log import EVENT_DDL, RunLog
from tillhouse.audit.runs import COUNTERS, RUNNING
from tillhouse.schemas import SNAPSHOT_TABLES
from tillhouse.session import map_parallel
from tillhouse.storage.tables import StoredTable
from tillhouse.storage.warehouse import TABLES, Warehouse

RAW = "raw"
ANALYTICS = "analytics"
AUDIT = "audit"

_VIEWS = {
    **{f"raw_{name}": f"{RAW}.{name}" for name in SNAPSHOT_TABLES},
    "quarantine": f"{AUDIT}.quarantine",
}


def register_schemas(warehouse: Warehouse, log: RunLog) -> None:
    """Create a view for each table and refresh it on every change made through ``warehouse``.

    Each view references the paths of one committed version, so readers never see partial writes.
    """
    spark = warehouse.spark
    for schema in (RAW, ANALYTICS, AUDIT):
        location = _quote_sql_string(f"{warehouse.root}/schemas/{schema}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

    def register_view(name: str, table: StoredTable) -> None:
        _create_or_alter_view(
            spark, _VIEWS.get(name, f"{ANALYTICS}.{name}"), table.as_sql()
        )

    tables = {name: warehouse.table(name) for name in TABLES} | warehouse.reports()
    map_parallel(spark, lambda name: register_view(name, tables[name]), tables)
    _create_or_alter_view(spark, f"{AUDIT}.pipeline_runs", _build_runs_sql(log))
    warehouse.on_change = register_view


def _create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view or alter it in place. Replacing it would briefly drop it, breaking readers."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _build_runs_sql(log: RunLog) -> str:
    """Build a query with one row per run. It reads the event log directly, so it is never stale."""
    outcome_columns = ", ".join(
        f"max_by({name}, status != '{RUNNING}') AS {name}"
        for name in (*COUNTERS, "error_message")
    )
    events_sql = " UNION ALL ".join(
        f"SELECT value FROM text.`{folder}`" for folder in log.folders
    )
    return f"""
        SELECT run_id AS pipeline_run_id, job_name AS pipeline_name, source_name,
            max_by(status, status != '{RUNNING}') AS status,
            max(event_at) FILTER (WHERE status = '{RUNNING}') AS started_at,
            max(event_at) FILTER (WHERE status != '{RUNNING}') AS finished_at,
            {outcome_columns}, ingestion_date
        FROM (SELECT inline(array(from_json(value, '{EVENT_DDL}'))) FROM ({events_sql}))
        GROUP BY run_id, job_name, source_name, ingestion_date
    """


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
