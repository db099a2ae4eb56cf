"""Row-by-row Python reference implementation of API pagination and bronze-to-silver transforms."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal

from tillhouse.schemas import ENTITIES, LINE_FIELDS, SNAPSHOT_TABLES

INVALID_JSON = object()


class InvalidNumber(ValueError):
    pass


def parse_strict_json(text: str | None):
    """Parse strict JSON with floats as ``Decimal``, returning ``INVALID_JSON`` if malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_integer_field(document, field_name: str) -> int | None:
    value = document.get(field_name) if isinstance(document, dict) else None
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def group_rows(rows, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def pages(requests: list[dict]) -> list[dict]:
    """Return one request per page, with its parsed ``records`` and ``total``.

    Uses the first successful attempt within the retry limit, or else the earliest attempt.
    """
    known_entity_requests = [
        request for request in requests if request["entity"] in ENTITIES
    ]
    result = []
    by_page = group_rows(
        known_entity_requests, "ingestion_date", "entity", "shard", "page_skip"
    )
    for _, attempts in sorted(by_page.items()):
        successes = [
            request
            for request in attempts
            if request["http_status"] == 200 and request["attempt"] <= 3
        ]
        page = min(
            successes or attempts,
            key=lambda request: (request["attempt"], request["request_id"]),
        )
        body = parse_strict_json(page["body"]) if successes else INVALID_JSON
        records = body.get(page["entity"]) if isinstance(body, dict) else None
        result.append(
            page
            | {"answered": bool(successes), "total": get_integer_field(body, "total")}
            | {"records": records if isinstance(records, list) else []}
        )
    return result


def extract_page_records(requests: list[dict]) -> list[dict]:
    """Return the records of all pages in source order, each with a parsed ``payload``."""
    return [
        {
            name: page[name]
            for name in ("ingestion_date", "entity", "shard", "page_skip")
        }
        | {
            "page_index": index,
            "record_id": get_integer_field(record, "id"),
            "payload": record,
        }
        for page in pages(requests)
        for index, record in enumerate(page["records"])
    ]


def pulls(requests: list[dict]) -> list[dict]:
    result = []
    for key, pull_pages in group_rows(
        pages(requests), "ingestion_date", "entity", "shard"
    ).items():
        successful_pages = [page for page in pull_pages if page["answered"]]
        total = max(
            (page["total"] for page in pull_pages if page["total"] is not None),
            default=None,
        )
        record_count = sum(len(page["records"]) for page in pull_pages)
        short_pages = [
            page
            for page in successful_pages
            if total is not None
            and len(page["records"])
            < min(page["page_limit"], total - page["page_skip"])
        ]
        result.append(
            dict(zip(("ingestion_date", "entity", "shard"), key, strict=True))
            | {
                "pages": len(pull_pages),
                "unanswered_pages": len(pull_pages) - len(successful_pages),
            }
            | {
                "stated_total": total,
                "records": record_count,
                "short_pages": len(short_pages),
            }
            | {
                "complete": total is not None
                and record_count >= total
                and len(successful_pages) == len(pull_pages)
            }
        )
    return result


def can_ingest(requests: list[dict], day: date) -> bool:
    daily_pulls = [pull for pull in pulls(requests) if pull["ingestion_date"] == day]
    return {pull["entity"] for pull in daily_pulls} == set(ENTITIES) and all(
        p["complete"] for p in daily_pulls
    )


def to_bronze_records(requests: list[dict]) -> list[dict]:
    """Convert page records to parsed bronze records by assigning sequence numbers."""
    return [
        record | {"seq": seq}
        for seq, record in enumerate(extract_page_records(requests))
    ]


def parse_payloads(bronze_records: list[dict]) -> list[dict]:
    return [
        record | {"payload": parse_strict_json(record["payload"])}
        for record in bronze_records
    ]


def problem(record: dict) -> str | None:
    if not isinstance(record["payload"], dict):
        return "malformed"
    if record["payload"].get("id") is None:
        return "missing_id"
    try:
        _flatten(record)
    except InvalidNumber:
        return "bad_number"
    return None


def readable_id(record: dict) -> str | None:
    """Return the record's ID as a decimal string if valid, ignoring errors in other fields."""
    payload = record["payload"]
    id_payload = {"id": payload.get("id")} if isinstance(payload, dict) else None
    return (
        None
        if problem(record | {"payload": id_payload})
        else str(_parse_integer(id_payload["id"]))
    )


def copies(records: list[dict], table_name: str) -> list[dict]:
    """Return a silver table's rows from all valid records, before deduplication.

    Rows are in source order and include ``seq``.
    """
    entity_records = [
        record
        for record in records
        if record["entity"] == SNAPSHOT_TABLES[table_name].entity
    ]
    return [
        {"ingestion_date": record["ingestion_date"], "seq": record["seq"], **row}
        for record in sorted(entity_records, key=lambda record: record["seq"])
        if not problem(record)
        for row in _flatten(record)[table_name]
    ]


def silver(records: list[dict], table_name: str, ingested_at: datetime) -> list[dict]:
    groups = group_rows(
        copies(records, table_name), "ingestion_date", *SNAPSHOT_TABLES[table_name].key
    )
    latest_rows = (rows[-1] | {"ingested_at": ingested_at} for rows in groups.values())
    return [
        {column: value for column, value in row.items() if column != "seq"}
        for row in latest_rows
    ]


def _flatten(record: dict) -> dict[str, list[dict]]:
    entity = record["entity"]
    document = record["payload"]
    rows = {entity: [_extract_row(document, SNAPSHOT_TABLES[entity].fields)]}
    if entity == "carts":
        cart_items = document.get("products")
        rows["cart_items"] = [
            {"cart_id": rows[entity][0]["cart_id"], **_extract_row(item, LINE_FIELDS)}
            for item in (cart_items if isinstance(cart_items, list) else [])
        ]
    return rows


def _extract_row(document, fields) -> dict:
    parsers = {
        "bigint": _parse_integer,
        "double": _parse_double,
        "date": _parse_date,
        "timestamp_ntz": _parse_timestamp,
    }
    row = {}
    for field in fields:
        value = document
        for key in field.path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if field.is_list:
            tags = value if isinstance(value, list) else []
            value = ",".join(tag for tag in tags if tag is not None)
        row[field.name] = (
            None if value is None else parsers.get(field.silver_type, str)(value)
        )
    return row


def _parse_decimal(value) -> Decimal:
    is_numeric_text = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    if not is_numeric_text and type(value) not in (int, Decimal):
        raise InvalidNumber(value)
    return Decimal(value)


def _parse_double(value) -> float:
    return float(_parse_decimal(value))


def _parse_integer(value) -> int:
    number = _parse_decimal(value)
    if number != int(number) or not -(2**63) <= number < 2**63:
        raise InvalidNumber(value)
    return int(number)


def _parse_date(text: str) -> date | None:
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if "T" not in text:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
