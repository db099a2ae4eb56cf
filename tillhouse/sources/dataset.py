"""Read-only access to a dataset directory with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.schemas import DATASET_TABLES, ENTITIES, SNAPSHOT_TABLES, STAR_SCHEMAS
from tillhouse.session import scratch_dir
from tillhouse.storage.warehouse import Warehouse


class Dataset:
    """Reads the tables under ``root`` by their names in ``schemas.DATASET_TABLES``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(DATASET_TABLES[name].ddl).parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def bronze(self) -> dict[str, DataFrame]:
        """Return the bronze records for all ingestion dates, keyed by entity."""
        records = self.table("bronze_records")
        return {entity: records.filter(col("entity") == entity) for entity in ENTITIES}

    def silver(self) -> dict[str, DataFrame]:
        """Return the four silver tables for all ingestion dates, keyed by name."""
        return {name: self.table(f"silver_{name}") for name in SNAPSHOT_TABLES}

    def working_copy(self, *names: str) -> Warehouse:
        """Create a scratch warehouse seeded with the named star schema tables (default: all)."""
        seed_paths = {name: self.path(name) for name in names or STAR_SCHEMAS}
        return Warehouse(self.spark, scratch_dir(self.spark, "warehouse"), seed_paths)
