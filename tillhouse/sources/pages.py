"""Extract records and ingestion metrics from the API request log.

A *pull* is a paginated read of one shard of one collection on one date. A page may have several
attempts, and more than one may succeed; only the first successful response is used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    struct,
    try_add,
    when,
)

from tillhouse.functions import json_values
from tillhouse.operators import documents
from tillhouse.operators.documents import build_arrays_schema
from tillhouse.operators.frames import evaluate_once, join_summary, checkpoint_with_size
from tillhouse.operators.ranking import keep_first
from tillhouse.operators.sequences import exact_quantile
from tillhouse.schemas import ENTITIES
from tillhouse.session import built_once, checkpoint
from tillhouse.sources.fetching import HTTP_OK, FetchPolicy

PULL_KEY = ["ingestion_date", "entity", "shard"]
PAGE_KEY = [*PULL_KEY, "page_skip"]

DEFAULT_POLICY = FetchPolicy()


def attempts(requests: DataFrame, policy: FetchPolicy = DEFAULT_POLICY) -> DataFrame:
    """Filter to known entities, flag successes as ``answered`` and null out failed bodies."""
    is_successful = _is_successful(policy)
    return requests.filter(col("entity").isin(*ENTITIES)).select(
        *PAGE_KEY,
        "page_limit",
        "attempt",
        "request_id",
        is_successful.alias("answered"),
        when(is_successful, col("body")).alias("body"),
    )


def select_best_attempts(page_attempts: DataFrame) -> DataFrame:
    """Return each page's first successful attempt, or its first failure if none succeeded."""
    return keep_first(
        page_attempts, PAGE_KEY, [desc("answered"), "attempt", "request_id"]
    )


def extract_body_counts(page_attempts: DataFrame) -> DataFrame:
    """Replace each body with its record count (``records``) and the pull's ``stated_total``."""
    documents.allow_duplicate_keys(page_attempts.sparkSession)
    with_counts = evaluate_once(page_attempts, "figures", _parse_body_counts())
    return with_counts.select("*", "figures.*").drop("figures", "body")


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record. A malformed body is skipped entirely."""
    records = documents.explode_records(responses, _parse_body_records(), PAGE_KEY)
    return records.withColumnRenamed("index", "page_index")


def extract_page_records(
    requests: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Extract the records of every collection, deduplicating responses by page.

    Duplicates are detected without reading bodies. If there are few, no bodies are shuffled.
    """
    responses = attempts(requests, policy).filter("answered")
    pages = responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("answers"),
        F.min(struct("attempt", "request_id")).alias("first"),
    )
    duplicates = checkpoint_with_size(
        pages.filter("answers > 1").selectExpr(*PAGE_KEY, "first.request_id AS chosen")
    )
    if not duplicates.is_small:
        return explode_responses(select_best_attempts(responses))
    joined = responses.join(duplicates.for_join, PAGE_KEY, "left")
    return explode_responses(joined.filter("chosen IS NULL OR chosen = request_id"))


def as_bronze(records: DataFrame) -> DataFrame:
    """Convert page records to the bronze schema."""
    source_order = array("shard", "page_skip", "page_index").alias("seq")
    return records.select("entity", "ingestion_date", source_order, "payload")


def aggregate_pull_status(pages: DataFrame) -> DataFrame:
    """Aggregate page counts to one row per pull, with a ``complete`` flag."""
    pulls = pages.groupBy(*PULL_KEY).agg(
        count("*").alias("pages"),
        count_if(~col("answered")).alias("unanswered_pages"),
        F.max("stated_total").alias("stated_total"),
        F.sum("records").alias("records"),
    )
    is_complete = (
        "stated_total IS NOT NULL AND records >= stated_total AND unanswered_pages = 0"
    )
    return pulls.withColumn("complete", expr(is_complete))


def compute_page_counts(
    requests: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return counts per page, extracted before deduplication to avoid shuffling bodies."""
    return select_best_attempts(extract_body_counts(attempts(requests, policy)))


def compute_pull_completeness(
    requests: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``aggregate_pull_status`` plus ``short_pages``, a count of partial non-final pages."""
    pages = checkpoint(compute_page_counts(requests, policy))
    pulls = aggregate_pull_status(pages)
    partial_pages = pages.filter("answered AND records < page_limit").select(
        *PULL_KEY, try_add("page_skip", "records").alias("reached")
    )
    short_page_counts = (
        join_summary(partial_pages, pulls, PULL_KEY)
        .filter("reached < stated_total")
        .groupBy(*PULL_KEY)
        .agg(count("*").alias("short_pages"))
    )
    return pulls.join(short_page_counts, PULL_KEY, "left").select(
        *PULL_KEY,
        "pages",
        "unanswered_pages",
        "stated_total",
        "records",
        coalesce("short_pages", lit(0)).alias("short_pages"),
        "complete",
    )


def compute_retry_stats(
    requests: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute retry, failure, backoff and latency metrics per ingestion date and entity."""
    snapshot_key = ["ingestion_date", "entity"]
    attempt = col("attempt")
    status = col("http_status")
    backoff = policy.first_wait_seconds * F.pow(lit(2), attempt - 2)
    delay = when(
        attempt > 1, least(backoff, lit(policy.longest_wait_seconds))
    ).otherwise(0)
    page_metrics = {
        "requests": count("*"),
        "retried_pages": bool_or(attempt > 1),
        "lost_pages": ~bool_or(_is_successful(policy)),
        "no_response": count_if(status.isNull()),
        "http_errors": count_if(status >= 400),
        "backoff_seconds": F.sum(delay),
    }
    counts = (
        requests.groupBy(*PAGE_KEY)
        .agg(
            *(
                metric.cast("bigint").alias(name)
                for name, metric in page_metrics.items()
            )
        )
        .groupBy(*snapshot_key)
        .agg(*(F.sum(name).alias(name) for name in page_metrics))
    )
    latency = exact_quantile(
        requests, snapshot_key, "elapsed_ms", Fraction(95, 100), "p95_elapsed_ms"
    )
    return counts.join(latency, snapshot_key, "left")


def _is_successful(policy: FetchPolicy) -> Column:
    return col("http_status").eqNullSafe(HTTP_OK) & (col("attempt") <= policy.attempts)


@built_once
def _parse_body_counts() -> Column:
    """Parse counts without parsing record fields, unless the body contains an unexpected type."""

    def build_counts(body: Column, total: Column) -> Column:
        record_count = coalesce(array_size(_get_entity_array(body)), lit(0))
        return struct(record_count.alias("records"), total.alias("stated_total"))

    return coalesce(
        documents.bind_once(
            documents.parse_json_strict(
                "body", build_arrays_schema(ENTITIES, "struct<>", "total: long")
            ),
            lambda body: when(body.isNotNull(), build_counts(body, body["total"])),
        ),
        documents.bind_once(
            documents.parse_json_lenient(
                "body", build_arrays_schema(ENTITIES, "variant", "total: variant")
            ),
            lambda body: build_counts(body, json_values.as_integer(body["total"])),
        ),
    )


@built_once
def _parse_body_records() -> Column:
    return documents.extract_array_elements(col("body"), ENTITIES, _get_entity_array)


def _get_entity_array(body: Column) -> Column:
    """Return the field of the parsed body whose name matches the row's entity."""
    return coalesce(
        *(when(col("entity") == entity, body[entity]) for entity in ENTITIES)
    )
