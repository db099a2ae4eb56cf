"""Sample shop data, exposed as an API request log or a fake transport for live API scans."""

import json
from datetime import date, datetime
from urllib.parse import parse_qs, urlsplit

from tillhouse.schemas import ENTITIES

SAMPLE_CART_LINE = {
    "id": 8,
    "price": 2.5,
    "quantity": 4,
    "total": 10.0,
    "discountedTotal": 8.995,
}
SAMPLE_COLLECTIONS = {
    "products": [{"id": 8, "title": "Cup", "category": "kitchen"}],
    "users": [
        {"id": 3, "firstName": "Io", "lastName": "Vale", "password": "made-up-secret"}
    ],
    "carts": [
        {
            "id": 5,
            "userId": 3,
            "products": [SAMPLE_CART_LINE, SAMPLE_CART_LINE | {"id": 404}],
        }
    ],
}


def request_log(day: date, page_size: int = 2, **collections: list) -> list[dict]:
    """Build a log with one successful request per page. Omitted collections are empty."""
    requests = []
    for entity in ENTITIES:
        records = collections.get(entity, [])
        for skip in range(0, max(len(records), 1), page_size):
            body = {entity: records[skip : skip + page_size], "total": len(records)}
            requests.append(
                {
                    "request_id": len(requests),
                    "ingestion_date": day,
                    "entity": entity,
                    "shard": 0,
                }
                | {
                    "page_skip": skip,
                    "page_limit": page_size,
                    "attempt": 1,
                    "http_status": 200,
                }
                | {"requested_at": datetime(2025, 1, 1), "body": json.dumps(body)}
            )
    return requests


def transport(
    collections: dict[str, list], failures: dict[tuple[str, int], list] | None = None
):
    """Return a fake transport that serves collections from memory.

    ``failures`` maps (entity, offset) to the statuses to return first; None simulates a timeout.
    """
    retries_by_url: dict[str, int] = {}

    def get(url: str, timeout_seconds: float) -> tuple[int, str]:
        url_parts = urlsplit(url)
        entity = url_parts.path.rpartition("/")[2]
        query = parse_qs(url_parts.query)
        skip = int(query["skip"][0])
        limit = int(query["limit"][0])
        retries_by_url[url] = retries_by_url.get(url, -1) + 1
        for status in (failures or {}).get((entity, skip), [])[retries_by_url[url] :]:
            if status is None:
                raise TimeoutError(url)
            return status, "Try later"
        records = collections.get(entity, [])
        return 200, json.dumps(
            {entity: records[skip : skip + limit], "total": len(records)}
        )

    return get
