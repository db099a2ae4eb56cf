"""Helpers for building, reading and comparing small test tables."""

import math
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.schemas import DATASET_TABLES, TableSchema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(schema: TableSchema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in schema.columns.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_table_df(spark, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows using the schema of the named dataset table."""
    schema = DATASET_TABLES[name]
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.ddl)


def write_dataset(output_dir, **tables: Iterable[dict]) -> str:
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows are equal, ignoring order, with a 1e-9 relative tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, rows)) for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted((a - b).elements(), key=_row_sort_key)
        for a, b in ((actual_counts, expected_counts), (expected_counts, actual_counts))
    )
    if len(unexpected) == len(missing):
        mismatches = [
            (a, b)
            for a, b in zip(unexpected, missing, strict=True)
            if not _rows_approx_equal(a, b)
        ]
        unexpected, missing = [a for a, _ in mismatches], [b for _, b in mismatches]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {[dict(row) for row in unexpected[:2]]}\n"
        f"{len(missing)} missing rows, such as {[dict(row) for row in missing[:2]]}"
    )


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _to_hashable(row: dict) -> tuple:
    def normalize(value):
        if isinstance(value, float) and math.isnan(value):
            return "NaN"
        if isinstance(value, Decimal):
            return value.quantize(Decimal("0.01")) + 0
        return tuple(value) if isinstance(value, list) else value

    return tuple(sorted((name, normalize(value)) for name, value in row.items()))


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [value for _, value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        value for _, value in row if isinstance(value, float)
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9)
        return a == b

    left, right = dict(left), dict(right)
    return left.keys() == right.keys() and all(
        values_match(left[name], right[name]) for name in left
    )
