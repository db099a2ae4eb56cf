"""Data lakes that store snapshots as JSON array files, as written by single-node extractors.

The layout is ``<entity>/ingestion_date=<date>/``. Each file contains one array. Reading a
partition's files in name order yields the snapshot in source order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    json_array_length,
    lit,
    raise_error,
    sort_array,
    struct,
)

from tillhouse.errors import SnapshotNotFound
from tillhouse.operators.documents import (
    allow_duplicate_keys,
    extract_array_elements,
    explode_records,
)
from tillhouse.operators.frames import checkpoint_with_size, union_by_name
from tillhouse.operators.long_arrays import SEPARATOR, split_json_arrays
from tillhouse.operators.sequences import with_running_totals
from tillhouse.schemas import ENTITIES
from tillhouse.session import checkpoint, map_parallel, create_summary_df
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import parse_snapshot_date, get_snapshot_folder

RECORDS_PER_FILE = 5000
MAX_WHOLE_FILE_BYTES = 32 * 2**20

_SNAPSHOT_KEY = ["entity", "ingestion_date"]
_FILES_DDL = (
    "entity string, ingestion_date date, file string, chunk bigint, value string"
)


class ArrayLake:
    """Reads and writes a JSON array lake, which can replace bronze as the input to silver.

    Files larger than ``whole_file_bytes`` are first split in parallel into arrays of
    ``records_per_chunk`` records. This affects the query plan but not the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
        records_per_chunk: int = RECORDS_PER_FILE,
    ):
        self.spark = spark
        self.whole_file_bytes = whole_file_bytes
        self.records_per_chunk = records_per_chunk
        self.folder = Folder(spark, root)

    def dates(self) -> list[date]:
        return sorted(
            {
                parse_snapshot_date(name)
                for name in self.folder.find(get_snapshot_folder("*", "*"))
            }
        )

    def read(self, name: str, *days: date) -> DataFrame:
        """Read an entity's snapshots for the given dates as bronze records."""
        for day in days:
            if not self.folder.has(get_snapshot_folder(name, day)):
                raise SnapshotNotFound(
                    f"No snapshot at {self.folder / get_snapshot_folder(name, day)}"
                )
        return _explode_file_records(self._arrays([name], days)).withColumnRenamed(
            "position", "seq"
        )

    def records(self) -> DataFrame:
        """Return all records, each with its 0-based ``position`` within its snapshot."""
        return _explode_file_records(self._arrays(ENTITIES, ["*"]))

    def export(
        self, bronze: DataFrame, records_per_file: int = RECORDS_PER_FILE
    ) -> None:
        """Write well-formed bronze records to this lake, which must be new."""
        numbered = with_running_totals(
            bronze, _SNAPSHOT_KEY, ["seq"], {"number": lit(1)}
        )
        sorted_payloads = sort_array(collect_list(struct("number", "payload")))[
            "payload"
        ]
        json_array = concat(lit("["), array_join(sorted_payloads, ","), lit("]")).alias(
            "value"
        )
        chunk = floor((col("number") - 1) / records_per_file).alias("chunk")

        def write_entity(entity: str) -> None:
            records = numbered.filter(col("entity") == entity)
            files = records.groupBy("ingestion_date", chunk).agg(json_array)
            # Spark numbers output files in sort order, so file names preserve source order.
            files = files.orderBy("ingestion_date", "chunk").drop("chunk")
            writer = files.write.partitionBy("ingestion_date").option(
                "maxRecordsPerFile", 1
            )
            writer.text(self.folder / entity)

        map_parallel(self.spark, write_entity, ENTITIES)

    def _arrays(self, entities: Sequence[str], days: Sequence[date | str]) -> DataFrame:
        """Read JSON arrays as one row per small file and one per ``chunk`` of a large file."""
        array_dfs = [create_summary_df(self.spark, [], _FILES_DDL)]
        is_large = col("_metadata.file_size") > self.whole_file_bytes
        for entity in entities:
            matches = (
                self.folder.find(get_snapshot_folder(entity, day)) for day in days
            )
            if not (
                paths := [self.folder / name for names in matches for name in names]
            ):
                continue
            small_files = self._texts(entity, paths, wholetext=True).filter(~is_large)
            array_dfs.append(small_files.withColumnRenamed("block", "chunk"))
            fragments = self._texts(entity, paths, lineSep=SEPARATOR).filter(is_large)
            if not fragments.isEmpty():
                array_dfs.append(
                    split_json_arrays(
                        fragments, [*_SNAPSHOT_KEY, "file"], self.records_per_chunk
                    )
                )
        return union_by_name(array_dfs)

    def _texts(self, entity: str, paths: list[str], **options) -> DataFrame:
        reader = self.spark.read.schema("value string, ingestion_date date")
        text_df = reader.option("basePath", self.folder / entity).text(paths, **options)
        file_name = col("_metadata.file_name")
        block_start = col("_metadata.file_block_start")
        return text_df.withColumns(
            {"entity": lit(entity), "file": file_name, "block": block_start}
        )


def _explode_file_records(files: DataFrame) -> DataFrame:
    order_by = ["file", "chunk"]
    file_key = [*_SNAPSHOT_KEY, *order_by]
    parse_error = raise_error(concat_ws(" ", lit("Not a JSON array:"), *file_key))
    wrapped_json = concat(lit('{"records":'), "value", lit("}"))
    elements = coalesce(
        extract_array_elements(wrapped_json, ["records"], itemgetter("records")),
        parse_error,
    )

    allow_duplicate_keys(files.sparkSession)
    record_count = coalesce(json_array_length("value"), array_size(elements)).alias("n")
    # Checkpoint to avoid reading every file twice: running totals sample the input before sorting.
    counts = checkpoint(files.select(*file_key, record_count))
    end_offsets = with_running_totals(
        counts, _SNAPSHOT_KEY, order_by, {"end": col("n")}
    )
    start_offsets = checkpoint_with_size(
        end_offsets.select(*file_key, (col("end") - col("n")).alias("start"))
    )

    files_with_offsets = files.join(start_offsets.for_join, file_key)
    return explode_records(
        files_with_offsets, elements, [*_SNAPSHOT_KEY, "start"]
    ).select(
        *_SNAPSHOT_KEY,
        (col("start") + col("index")).alias("position"),
        "record_id",
        "payload",
    )
