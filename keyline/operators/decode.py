"""Decoding captured payloads into typed records, with a quarantine.

Each decoder classifies every distinct record once: accepted rows carry the
typed columns, rejected rows a ``reason`` ('malformed' when the payload is not
one JSON object, 'type' when a member has a value of the wrong kind). The
accepted and rejected outputs are two filters of that one classification, so
Catalyst shares the scan and the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions import json as J

MALFORMED = "malformed"
TYPE_ERROR = "type"

ENVELOPE = ["topic_partition", "topic_offset", "ts", "record_key", "payload"]


def _reason(type_ok: Column) -> Column:
    return F.when(~F.col("_obj"), F.lit(MALFORMED)).when(~type_ok, F.lit(TYPE_ERROR))


def _fail_on_reject(df: DataFrame, what: str) -> DataFrame:
    return df.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit(f"undecodable {what} record at partition "),
                                      F.col("topic_partition").cast("string"),
                                      F.lit(" offset "), F.col("topic_offset").cast("string"),
                                      F.lit(": "), F.col("reason"))))
        .otherwise(F.col("reason")))


# Members of a quote event.
QUOTE_TEXT_MEMBERS = ("eventId", "reference", "userId")
QUOTE_COLUMNS = ["topic_partition", "topic_offset", "ts", "record_key",
                 "eventId", "reference", "userId", "quotesNumber"]


def classify_quotes(records: DataFrame, fail: bool = False, labels: dict[str, str | None] | None = None) -> DataFrame:
    """Decode quote payloads; rows with a null payload are kept with null fields.

    ``labels`` names more text members to read, each with the member whose object holds it
    (None for the payload itself). One that holds an object or an array is null, not an error.

    Columns: topic_partition, topic_offset, ts, record_key, payload, eventId,
    reference, userId, quotesNumber, reason (null when accepted or null payload).
    With ``fail=True`` the first rejected record stops the job instead.
    """
    labels = labels or {}
    members = {name: f"$.{name}" for name in (*QUOTE_TEXT_MEMBERS, "quotesNumber")}
    members |= {name: f"$.{parent}.{name}" if parent else f"$.{name}" for name, parent in labels.items()}
    parsed = J.parse_members(records.select(*ENVELOPE), "payload", members)
    number, number_ok = J.lenient_int("quotesNumber")
    type_ok = number_ok
    for name in QUOTE_TEXT_MEMBERS:
        type_ok = type_ok & J.scalar_ok(name)
    out = parsed.select(
        *ENVELOPE,
        *[J.member_text(n).alias(n) for n in QUOTE_TEXT_MEMBERS],
        number.alias("quotesNumber"),
        *[F.when(J.scalar_ok(n), J.member_text(n, parent=parent)).alias(n) for n, parent in labels.items()],
        F.when(F.col("payload").isNull(), F.lit(None).cast("string"))
        .otherwise(_reason(type_ok)).alias("reason"))
    out = J.materialized(out)
    return _fail_on_reject(out, "quote") if fail else out


def accepted(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("payload").isNotNull() & F.col("reason").isNull()).select(*columns)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("payload").isNotNull() & F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload", "reason")


CONTACT_MEMBERS = ("id", "name", "telephoneNumber")
CONTACT_COLUMNS = ["topic_partition", "topic_offset", "ts", "record_key", "deleted",
                   "id", "name", "telephoneNumber"]


def classify_contacts(records: DataFrame) -> DataFrame:
    """Decode contact changelog payloads; a null payload is a delete marker.

    Columns: topic_partition, topic_offset, ts, record_key, payload, deleted,
    id, name, telephoneNumber, reason (null when accepted).
    """
    parsed = J.parse_members(records.select(*ENVELOPE), "payload",
                             {name: f"$.{name}" for name in CONTACT_MEMBERS})
    type_ok = F.lit(True)
    for name in CONTACT_MEMBERS:
        type_ok = type_ok & J.scalar_ok(name)
    deleted = F.col("payload").isNull()
    return J.materialized(parsed.select(
        *ENVELOPE, deleted.alias("deleted"),
        *[F.when(~deleted, J.member_text(n)).alias(n) for n in CONTACT_MEMBERS],
        F.when(deleted, F.lit(None).cast("string")).otherwise(_reason(type_ok)).alias("reason")))


def contact_versions(classified: DataFrame) -> DataFrame:
    """Accepted contact versions and delete markers."""
    return classified.where(F.col("reason").isNull()).select(*CONTACT_COLUMNS)


def contact_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload", "reason")


# Members of a stored contact request across the three job releases.
STORED_REQUEST_MEMBERS = {
    "userId": "$.userId",
    "quotesNumber": "$.quotesNumber",
    "reference": "$.reference",
    "contactDetails": "$.contactDetails",
    "name": "$.contactDetails.name",
    "telephoneNumber": "$.contactDetails.telephoneNumber",
    "deduplicatedNumber": "$.deduplicatedNumber",
    "scheduledAt": "$.scheduledAt",
    "forwarded": "$.forwarded",
}


def classify_stored_requests(records: DataFrame) -> DataFrame:
    """Decode records of the keyed request store, written by three job releases.

    The oldest release wrote userId, quotesNumber, reference, contactDetails;
    the middle one added deduplicatedNumber; the newest scheduledAt (epoch
    milliseconds) and forwarded. Older records are converted to the newest
    type: counters default to 0, forwarded to false, scheduledAt and
    contactDetails to null. Unknown members (such as ``fresh``) are ignored.
    """
    parsed = J.parse_members(records.select(*ENVELOPE), "payload", STORED_REQUEST_MEMBERS)
    quotes, quotes_ok = J.lenient_int("quotesNumber")
    dedup, dedup_ok = J.lenient_int("deduplicatedNumber")
    details_kind = F.col("_k_contactDetails")
    sched_kind = F.col("_k_scheduledAt")
    sched_ms = F.try_variant_get(F.col("_m_scheduledAt"), "$", "bigint")
    fwd_kind = F.col("_k_forwarded")
    type_ok = (
        quotes_ok & dedup_ok
        & J.scalar_ok("userId") & J.scalar_ok("reference")
        & (details_kind.isNull() | details_kind.isin("null", "object"))
        & J.scalar_ok("name") & J.scalar_ok("telephoneNumber")
        & (sched_kind.isNull() | (sched_kind == "null") | ((sched_kind == "number") & sched_ms.isNotNull()))
        & (fwd_kind.isNull() | fwd_kind.isin("null", "boolean"))
    )
    contact = F.when(details_kind == "object",
                     F.struct(*[J.member_text(name, parent="contactDetails").alias(name)
                                for name in ("name", "telephoneNumber")]))
    deleted = F.col("payload").isNull()
    return J.materialized(parsed.select(
        *ENVELOPE, deleted.alias("deleted"),
        J.member_text("userId").alias("userId"),
        quotes.alias("quotesNumber"),
        J.member_text("reference").alias("reference"),
        contact.alias("contactDetails"),
        dedup.alias("deduplicatedNumber"),
        F.timestamp_millis(sched_ms).alias("scheduledAt"),
        F.coalesce(F.try_variant_get(F.col("_m_forwarded"), "$", "boolean"), F.lit(False)).alias("forwarded"),
        F.when(deleted, F.lit(None).cast("string")).otherwise(_reason(type_ok)).alias("reason")))


def classify_word_counts(records: DataFrame) -> DataFrame:
    """Decode the long-word store: a 4-byte big-endian signed count, null deletes.

    ``reason`` is 'length' for a non-null payload that is not exactly 4 bytes.
    """
    unsigned = F.conv(F.hex(F.col("payload")), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    ok = F.col("payload").isNull() | (F.octet_length(F.col("payload")) == 4)
    return records.select(
        *ENVELOPE,
        F.col("payload").isNull().alias("deleted"),
        F.when(ok & F.col("payload").isNotNull(), signed).alias("word_count"),
        F.when(~ok, F.lit("length")).alias("reason"),
    )
