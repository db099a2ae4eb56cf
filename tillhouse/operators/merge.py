"""Merge operations as pure functions from existing and incoming rows to a table's next state.

Existing and incoming rows are hashed by natural key into buckets (the ``lane`` column). One
shuffle and one sort then both match the rows and assign new surrogate keys, whereas a join
followed by key assignment would need two of each.

Incoming rows may span several loads, numbered from 0 in ``LOAD_COLUMN``. The result is equivalent
to applying them sequentially, but takes a single pass. An extra ``action`` column records the
merge action for each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.frames import union_by_name

LOAD_COLUMN = "load_number"
ACTION_COLUMN = "action"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
CLOSED = "closed"

# Enough buckets to saturate any cluster, and key space for four trillion new rows per load.
KEY_BUCKETS = 2**16
KEYS_PER_LOAD = 2**42


def action_counts(*actions: str) -> dict[str, Column]:
    """Return aggregate expressions that count the rows per action in a merge result."""
    return {
        action: expr(f"count_if({ACTION_COLUMN} = '{action}')") for action in actions
    }


def with_defaults(
    df: DataFrame, template: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the ``template`` columns missing from ``df``, filled with their default or null.

    Nulls in existing columns are left unchanged.
    """
    nulls = {name: expr(f"CAST(NULL AS {dtype})") for name, dtype in template.dtypes}
    existing_cols = set(df.columns)
    fill_values = (nulls | dict(defaults or {})).items()
    return df.withColumns(
        {name: value for name, value in fill_values if name not in existing_cols}
    )


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, unique_cols: Sequence[str]
) -> DataFrame:
    """Insert incoming rows, skipping those that match an existing row on any unique column."""
    for column in unique_cols:
        incoming = incoming.join(existing.select(column), column, "left_anti")
    return union_by_name(
        [_with_action(existing, KEPT), _with_action(incoming, INSERTED)]
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    *,
    on: Sequence[str],
    update: Sequence[str],
    surrogate: str,
    last_key: int,
    only_if: str = "true",
) -> DataFrame:
    """Insert new rows and overwrite the ``update`` columns of matched rows, even with nulls.

    ``incoming`` must have one row per key and load; unmatched existing rows are unchanged.
    ``only_if`` is a SQL update condition, in which the struct ``new`` holds the incoming values.
    """
    overrides = {name: f"IF(overwrite, new.{name}, {name})" for name in update}
    overrides[surrogate] = _key(on, surrogate, last_key)
    statement = f"""
        WITH matched AS (
            SELECT *,
                row_number() OVER by_load AS turn,
                last(IF(incoming, struct({", ".join(update)}), NULL)) OVER all_loads AS new
            FROM {{both}} {_window_clause(on)}
        ), survivors AS (
            SELECT *, new IS NOT NULL AND ({only_if}) AS overwrite
            FROM matched WHERE NOT incoming OR turn = 1
        )
        SELECT {_select_list(existing, overrides)},
            IF(incoming, '{INSERTED}', IF(overwrite, '{UPDATED}', '{KEPT}')) AS {ACTION_COLUMN}
        FROM survivors
    """
    return existing.sparkSession.sql(
        statement, both=_union_and_bucket(existing, incoming, on)
    )


def merge_scd2(
    history: DataFrame,
    snapshots: DataFrame,
    *,
    on: str,
    tracked: Sequence[str],
    surrogate: str,
    last_key: int,
) -> DataFrame:
    """Apply an SCD Type 2 merge: close changed versions and insert one per new or changed ID.

    ``snapshots`` must have one row per ID and load, with the load time as ``valid_from``; IDs
    missing from it stay open. The ``tracked`` columns are strings, with null treated as ''. Closed
    versions bypass the shuffle, so only an ID's current version is compared with its snapshots.
    """
    tracked_sql = ", ".join(f"coalesce({name}, '')" for name in tracked)
    zero_duration_error = (
        "raise_error('A version cannot be closed at the time at which it was opened')"
    )
    overrides = {
        surrogate: _key([on], surrogate, last_key),
        "valid_to": f"IF(ends_at = valid_from, {zero_duration_error}, coalesce(ends_at, valid_to))",
        "is_current": "ends_at IS NULL",
        "created_at": "IF(incoming, valid_from, created_at)",
    }
    statement = f"""
        WITH described AS (
            SELECT *, struct({tracked_sql}) AS content FROM {{both}}
        ), compared AS (
            SELECT *, lag(IF(incoming, content, NULL)) OVER by_load AS previous
            FROM described {_window_clause([on])}
        ), changes AS (
            -- Stored versions, and the snapshots that differ from the one before.
            SELECT *,
                lead(valid_from) OVER by_load AS next_from,
                first(IF(incoming, struct(content, valid_from), NULL), true) OVER all_loads AS head,
                nth_value(IF(incoming, valid_from, NULL), 2) IGNORE NULLS OVER all_loads AS second
            FROM compared WHERE NOT content <=> previous {_window_clause([on])}
        ), versions AS (
            -- A stored version that equals the first snapshot takes that snapshot's place.
            SELECT *,
                bool_or(NOT incoming AND content = head.content) OVER all_loads AS confirmed,
                CASE WHEN incoming THEN next_from
                     WHEN content = head.content THEN second
                     ELSE head.valid_from END AS ends_at
            FROM changes {_window_clause([on])}
        )
        SELECT {_select_list(history, overrides)},
            IF(incoming, '{INSERTED}', IF(ends_at IS NULL, '{KEPT}', '{CLOSED}')) AS {ACTION_COLUMN}
        FROM versions WHERE NOT (confirmed AND incoming AND previous IS NULL)
    """
    combined = _union_and_bucket(history.filter("is_current"), snapshots, [on])
    closed_versions = _with_action(history.filter("NOT is_current"), KEPT)
    return closed_versions.union(history.sparkSession.sql(statement, both=combined))


def _union_and_bucket(
    existing: DataFrame, incoming: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Union both sides and repartition them by key bucket in a single shuffle.

    Existing rows have a null ``LOAD_COLUMN``, so they sort first within their key.
    """
    incoming = with_defaults(incoming, existing, {LOAD_COLUMN: lit(0)})
    combined = existing.unionByName(incoming, allowMissingColumns=True).selectExpr(
        *existing.columns,
        LOAD_COLUMN,
        f"{LOAD_COLUMN} IS NOT NULL AS incoming",
        f"pmod(xxhash64({', '.join(on)}), {KEY_BUCKETS}) AS lane",
    )
    return combined.repartition("lane")


def _window_clause(on: Sequence[str]) -> str:
    """Build a WINDOW clause with running and unbounded windows per key, ordered by load."""
    by_load = f"PARTITION BY lane, {', '.join(on)} ORDER BY {LOAD_COLUMN}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"WINDOW by_load AS ({by_load}), all_loads AS ({by_load} {unbounded_frame})"


def _key(on: Sequence[str], surrogate: str, last_key: int) -> str:
    """Build SQL that keeps existing surrogate keys and generates unique ones for incoming rows.

    New keys exceed ``last_key`` and all keys from earlier loads. Bucket i allocates offsets i,
    i + KEY_BUCKETS, i + 2 * KEY_BUCKETS and so on. Tasks need no coordination, retries produce
    the same keys, and the buckets fill evenly.
    """
    preceding_count = f"""count({LOAD_COLUMN}) OVER (
        PARTITION BY lane ORDER BY {", ".join(on)}, {LOAD_COLUMN}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    new_key = f"{last_key + 1}L + {LOAD_COLUMN} * {KEYS_PER_LOAD}L + {preceding_count} * {KEY_BUCKETS} + lane"
    return f"IF(incoming, {new_key}, {surrogate})"


def _select_list(df: DataFrame, overrides: Mapping[str, str]) -> str:
    return ", ".join(f"{overrides.get(name, name)} AS {name}" for name in df.columns)


def _with_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn(ACTION_COLUMN, lit(action))
