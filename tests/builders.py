"""Small captured topics built in tests and written as Parquet folders.

All names, telephone numbers, ids and texts in the tests are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from keyline.sources.topics import TOPIC_SCHEMAS, table_path

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    """A producer time ``seconds`` after 2026-03-02 10:00:00 UTC."""
    return T0 + dt.timedelta(seconds=seconds)


def record(offset, ts, key, payload, partition=0, headers=None):
    return {"topic_partition": partition, "topic_offset": offset, "ts": ts,
            "record_key": key, "payload": payload, "headers": headers or []}


def quote(event_id, reference, user_id, number, **extra):
    body = {"eventId": event_id, "reference": reference, "userId": user_id, "quotesNumber": number}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def contact(contact_id, name, phone):
    return json.dumps({"id": contact_id, "name": name, "telephoneNumber": phone}, ensure_ascii=False)


def write_topics(spark, folder: str, topics: dict[str, list[dict]]) -> str:
    """Write each topic's records to ``folder`` in the captured layout; return the folder."""
    for name, schema in TOPIC_SCHEMAS.items():
        rows = topics.get(name, [])
        cols = [f.name for f in schema.fields]
        data = [tuple(r.get(c) if c != "headers" else r.get("headers", []) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder


def folder(scratch_dir: str, name: str) -> str:
    path = os.path.join(scratch_dir, name)
    os.makedirs(path, exist_ok=True)
    return path
