"""The command line: ``python -m tillhouse --root FOLDER COMMAND``, or through spark-submit."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit.log import RunLog
from tillhouse.clock import utc_now, schedule_loads_ending_now
from tillhouse.errors import DataError
from tillhouse.plans import erase, mirror, publish
from tillhouse.plans.backfill import backfill
from tillhouse.plans.full_run import DailyRun, run_audited_load, rebuild
from tillhouse.plans.ingest import ingest_date
from tillhouse.plans.load import load_pending, match_raw_lines
from tillhouse.plans.refine import refine_date
from tillhouse.plans.repair import repair_customer_history
from tillhouse.schemas import API_PAGES, SNAPSHOT_TABLES
from tillhouse.session import build_session, create_summary_df
from tillhouse.sources.fetching import FetchPolicy
from tillhouse.sources.live_api import scan_api, build_shop_pulls
from tillhouse.sources.pages import DEFAULT_POLICY
from tillhouse.star.facts import delete_dates
from tillhouse.storage.array_lake import ArrayLake
from tillhouse.storage.catalog import register_schemas
from tillhouse.storage.database import Database
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Database credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "TILLHOUSE_DB_USER",
    "password": "TILLHOUSE_DB_PASSWORD",
}


class Commands:
    """One method per command, on the lake, warehouse and run log under ``options.root``.

    Whatever a command changes shows in Spark's catalog as soon as it is stored.
    """

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.lake = Lake(spark, f"{options.root}/lake")
        self.warehouse = Warehouse(spark, f"{options.root}/warehouse")
        self.log = RunLog(spark, f"{options.root}/audit")
        register_schemas(self.warehouse, self.log)

    def run(self) -> None:
        """Ingest, refine and load one date, with an audit record."""
        job = DailyRun(
            self._requests,
            self.lake,
            self.warehouse,
            self.log,
            policy=self._policy(),
            quarantine=self.options.quarantine,
        )
        job.run(self.options.date)

    def ingest(self) -> None:
        """Land one date's products, users and carts in bronze."""
        day = self.options.date
        ingest_date(self._requests(day), self.lake.bronze, day, self._policy())

    def refine(self) -> None:
        """Turn one date's bronze into silver."""
        refine_date(self.lake.bronze, self.lake.silver, self.options.date, utc_now())

    def load(self) -> None:
        """Load one date's silver into the warehouse, with an audit record."""
        day = self.options.date
        quarantine = self.options.quarantine
        run_audited_load(
            self.warehouse,
            self.lake.silver,
            self.log,
            day,
            utc_now(),
            quarantine=quarantine,
        )

    def resume(self) -> None:
        """Finish a load that stopped, and load the silver dates that are still waiting."""
        silver = self.lake.silver
        quarantine = self.options.quarantine
        clocks = schedule_loads_ending_now(silver.dates())
        _raise_failures(
            load_pending(self.warehouse, silver, clocks, quarantine=quarantine)
        )

    def rebuild(self) -> None:
        """Fill a new root from the bronze history of another lake, without calling the source."""
        source = self.options.source
        if self.options.json_arrays:
            bronze = ArrayLake(self.spark, source)
        else:
            bronze = Lake(self.spark, f"{source}/lake").bronze
        clocks = schedule_loads_ending_now(bronze.dates())
        _raise_failures(rebuild(bronze, self.lake.silver, self.warehouse, clocks))

    def backfill(self) -> None:
        """Book the carts that were loaded last under past dates."""
        days = self.options.dates
        backfill(
            self.warehouse, match_raw_lines(self.warehouse, days[0]), days, utc_now()
        )

    def undo(self) -> None:
        """Take the facts and calendar rows of some dates out of the star."""
        delete_dates(self.warehouse, self.options.dates)

    def repair(self) -> None:
        """Mend the customer history, and move facts to the version of their order date."""
        repair_customer_history(self.warehouse)

    def erase(self) -> None:
        """Write the folders that describe people under a new root, without some customers."""
        ids = create_summary_df(
            self.spark, [(one,) for one in self.options.ids], "customer_id string"
        )
        lake, new_root = self.lake, self.options.new_root
        if self.options.departed:
            users = lake.silver.history("users")
            ids = ids.union(
                erase.find_departed_customers(
                    self.warehouse.read("dim_customer"), users
                )
            )
        result = erase.erase_customers(
            ids, lake.bronze, lake.silver, self.warehouse, new_root
        )
        self.warehouse.store_report("unreadable_user_records", result.unreadable)
        logger.info(
            "Now replace by those in %s: %s", new_root, ", ".join(erase.PII_FOLDERS)
        )

    def publish(self) -> None:
        """Refresh the dashboard reports, and the flat table of order lines or some of its dates."""
        publish.publish_reports(self.warehouse)
        publish.publish_order_lines(self.warehouse, self.options.dates or None)

    def export(self) -> None:
        """Reload the four raw tables in a relational database."""
        given = {
            name: os.environ.get(key) for name, key in CREDENTIAL_VARIABLES.items()
        }
        credentials = {name: value for name, value in given.items() if value}
        silver = {name: self.lake.silver.history(name) for name in SNAPSHOT_TABLES}
        url = self.options.jdbc_url
        schema = self.options.schema
        mirror.export_latest(
            Database(self.spark, url, credentials, schema=schema), silver
        )

    def sql(self) -> None:
        """Query the schemas raw, analytics and audit."""
        self.spark.sql(self.options.statement).show(self.options.rows, truncate=False)

    def _policy(self) -> FetchPolicy:
        return FetchPolicy(
            self.options.page_size, self.options.timeout, self.options.attempts
        )

    def _requests(self, day: date) -> DataFrame:
        if self.options.request_log:
            return self.spark.read.schema(API_PAGES.ddl).parquet(
                self.options.request_log
            )
        urls = dict(url.split("=", 1) for url in self.options.url)
        pulls = build_shop_pulls(self.spark, self.options.api, day, urls)
        return scan_api(
            pulls, policy=self._policy(), connections=self.options.connections
        )


def build_parser() -> argparse.ArgumentParser:
    dated, dates, source, lenient = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    dated.add_argument(
        "--date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )
    dates.add_argument(
        "dates", type=date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--api", help="base URL that serves /products, /users and /carts"
    )
    origin.add_argument("--request-log", help="Parquet table of recorded requests")
    source.add_argument(
        "--url",
        action="append",
        default=[],
        metavar="ENTITY=URL",
        help="if not under --api",
    )
    source.add_argument("--page-size", type=int, default=DEFAULT_POLICY.page_size)
    source.add_argument("--timeout", type=float, default=DEFAULT_POLICY.timeout_seconds)
    source.add_argument("--attempts", type=int, default=DEFAULT_POLICY.attempts)
    source.add_argument(
        "--connections", type=int, help="default: one per executor core"
    )
    lenient.add_argument(
        "--quarantine", action="store_true", help="set unfit rows aside"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark"
    )
    parser.add_argument(
        "--root", required=True, help="folder of the lake, warehouse and run log"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting that replaces a recommended one",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, parents=options
        )
        own.set_defaults(command=command)
        return own

    add(Commands.run, dated, source, lenient)
    add(Commands.ingest, dated, source)
    add(Commands.refine, dated)
    add(Commands.load, dated, lenient)
    add(Commands.resume, lenient)
    rebuilding = add(Commands.rebuild)
    rebuilding.add_argument("source", help="the root to read")
    rebuilding.add_argument(
        "--json-arrays", action="store_true", help="it holds JSON array files"
    )
    add(Commands.backfill, dates)
    add(Commands.undo, dates)
    add(Commands.repair)
    erasing = add(Commands.erase)
    erasing.add_argument("new_root", help="where the cleaned folders go")
    erasing.add_argument("ids", nargs="*", metavar="CUSTOMER_ID")
    erasing.add_argument(
        "--departed", action="store_true", help="also all who have left the shop"
    )
    add(Commands.publish).add_argument("dates", type=date.fromisoformat, nargs="*")
    exporting = add(Commands.export)
    exporting.add_argument("jdbc_url")
    exporting.add_argument("--schema", default=Database.schema)
    querying = add(Commands.sql)
    querying.add_argument("statement")
    querying.add_argument("--rows", type=int, default=50, help="rows to print")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data of a date could not be processed."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.set)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        options.command(Commands(spark, options))
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0


def _raise_failures(outcomes: dict) -> None:
    if failed := [
        str(day) for day, outcome in outcomes.items() if isinstance(outcome, DataError)
    ]:
        raise DataError(f"Not loaded: {', '.join(failed)}")
