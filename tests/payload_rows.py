"""Payload rows for tests."""

from datetime import datetime

from offerlake.schemas import PAYLOADS


def payload_rows(spark, rows):
    """Payload rows from dicts; unspecified columns get test defaults."""
    defaults = {
        "payload_id": 1,
        "run_id": "r1",
        "source": "s",
        "layout": "grid",
        "kind": "listing",
        "category": "c",
        "page_no": 1,
        "url": "https://shop.example/list?page=1",
        "status": 200,
        "attempt": 1,
        "fetched_at": datetime(2024, 7, 1, 10, 0, 0, 123456),
        "body": "",
    }
    full = [tuple({**defaults, **r}[f] for f in PAYLOADS.fieldNames()) for r in rows]
    return spark.createDataFrame(full, PAYLOADS)
