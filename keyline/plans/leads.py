"""Lead jobs: enrich quotes with contacts, keep the first request per user, release it late.

A contact request is a matched quote: its ``userId`` equals a contact table
key exactly. Requests are ordered by the quote's ``(ts, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.changelog import latest_per_key
from keyline.operators.decode import classify_stored_requests
from keyline.operators.dedup import first_per_key
from keyline.operators.joins import asof_lookup, lookup_join
from keyline.operators.ranking import top_k
from keyline.operators.schedule import delayed_release, release_due as mark_due
from keyline.operators.sketches import frequent_items
from keyline.plans.common import AUDIT_MOMENT, STORE_RESTART, ensure_json_settings, hour_start
from keyline.plans.contacts import contact_decode, contact_table, phone_linked_users
from keyline.plans.quotes import classified_quotes, quote_decode
from keyline.sources.topics import REQUEST_STORE_CHANGELOG, distinct_records, read_table, seq_col

# Release delay of the first request and the interval of the due checks.
RELEASE_DELAY_SECONDS = 50
ONE_DAY_SECONDS = 86_400
TICK_SECONDS = 1
# Size of the heavy-hitter summary for hot users, and the share that makes a user hot.
HOT_USER_COUNTERS = 2000
HOT_USER_SHARE = 0.01

REQUEST_FIELDS = ["quotesNumber", "reference", "contactDetails"]


def contact_details(name="name", phone="telephoneNumber"):
    return F.struct(F.col(name).alias("name"), F.col(phone).alias("telephoneNumber"))


def match_requests(quotes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Quotes joined to the contact table on userId = contact key.

    Columns: topic_partition, topic_offset, ts, record_key, eventId, userId
    (the quote's), contactId (the contact's id field), quotesNumber,
    reference, contactDetails, seq.
    """
    table = contacts.select(F.col("record_key").alias("_contact_key"), F.col("id").alias("contactId"),
                            contact_details().alias("contactDetails"))
    joined = lookup_join(quotes, table, "userId", "_contact_key")
    return joined.select("topic_partition", "topic_offset", "ts", "record_key", "eventId", "userId",
                         "contactId", "quotesNumber", "reference", "contactDetails",
                         seq_col().alias("seq"))


def matched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_requests(quote_decode(spark, data_dir), contact_table(spark, data_dir))


def enriched_columns(matched: DataFrame) -> DataFrame:
    return matched.select("topic_partition", "topic_offset", "record_key",
                          F.col("contactId").alias("userId"), "quotesNumber", "reference",
                          "contactDetails")


def leads_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """One contact request per quote whose user has a contact; userId is the contact's id."""
    return enriched_columns(matched_requests(spark, data_dir))


def encode_requests(requests: DataFrame, members: list) -> DataFrame:
    """JSON text of requests with members in the given order; null members omitted."""
    return requests.withColumn("payload", F.to_json(F.struct(*members)))


def request_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched contact requests encoded as JSON for the contact requests topic."""
    enriched = leads_enriched(spark, data_dir)
    members = [F.col(c) for c in ["userId", "quotesNumber", "reference", "contactDetails"]]
    return encode_requests(enriched, members).select(
        "topic_partition", "topic_offset", "record_key", "payload")


def unmatched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded quotes that give no request: no userId, or no contact with that key."""
    quotes = quote_decode(spark, data_dir)
    keys = contact_table(spark, data_dir).select(F.col("record_key").alias("_k"))
    joined = quotes.join(keys, quotes.userId == keys._k, "left")
    return (joined.where(F.col("_k").isNull())
            .select("topic_partition", "topic_offset", "ts", "record_key", "userId",
                    F.when(F.col("userId").isNull(), F.lit("no_user")).otherwise(F.lit("no_contact"))
                    .alias("reason")))


def live_lookup(quotes: DataFrame, versions: DataFrame) -> DataFrame:
    """Each quote with the contact version current at its time (``current``, or null)."""
    payload = F.struct("deleted", "id", "name", "telephoneNumber", "topic_offset")
    return asof_lookup(quotes, versions.select("record_key", "ts", "topic_offset", "deleted", "id",
                                               "name", "telephoneNumber"),
                       event_key="userId", event_ts="ts", version_key="record_key",
                       version_ts="ts", rank=F.col("topic_offset"), payload=payload)


def leads_enriched_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes enriched with the contact version current when each quote arrived."""
    looked = live_lookup(quote_decode(spark, data_dir), contact_decode(spark, data_dir))
    live = looked.where(F.col("current").isNotNull() & ~F.col("current.deleted"))
    return live.select("topic_partition", "topic_offset", "record_key",
                       F.col("current.id").alias("userId"), "quotesNumber", "reference",
                       contact_details("current.name", "current.telephoneNumber").alias("contactDetails"),
                       F.col("current.topic_offset").alias("contact_offset"))


def live_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that match the final contact table but not the version current on arrival."""
    looked = live_lookup(quote_decode(spark, data_dir), contact_decode(spark, data_dir))
    keys = contact_table(spark, data_dir).select(F.col("record_key").alias("_k"))
    missed = (looked.join(keys, looked.userId == keys._k)
              .where(F.col("current").isNull() | F.col("current.deleted")))
    return missed.select("topic_partition", "topic_offset", "ts", "userId",
                         F.when(F.col("current").isNull(), F.lit("not_yet")).otherwise(F.lit("deleted"))
                         .alias("reason"))


def dedup_state(matched: DataFrame) -> DataFrame:
    """Per user: the first request and how many later requests were suppressed."""
    return first_per_key(matched, "userId", F.col("seq"), counter="deduplicatedNumber")


def leads_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplication store: first request per user and its suppressed count."""
    state = dedup_state(matched_requests(spark, data_dir))
    return state.select("userId", "topic_partition", "topic_offset", "record_key", *REQUEST_FIELDS,
                        "deduplicatedNumber")


def leads_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first contact request of each user, as emitted (counter 0)."""
    state = dedup_state(matched_requests(spark, data_dir))
    return state.select("userId", "topic_partition", "topic_offset", "record_key", *REQUEST_FIELDS,
                        F.lit(0).alias("deduplicatedNumber"))


def schedule(matched: DataFrame, delay_seconds: int, **kwargs) -> DataFrame:
    return delayed_release(matched, "userId", "ts", F.col("seq"), REQUEST_FIELDS,
                           delay_seconds, TICK_SECONDS, **kwargs)


def released_columns(held: DataFrame) -> DataFrame:
    return held.select(F.col("userId").alias("record_key"), "userId", *REQUEST_FIELDS,
                       (F.col("before_release") - 1).cast("int").alias("deduplicatedNumber"),
                       "scheduledAt", F.lit(True).alias("forwarded"), "released_at")


def scheduled_leads(spark: SparkSession, data_dir: str, delay_seconds: int) -> DataFrame:
    return released_columns(schedule(matched_requests(spark, data_dir), delay_seconds))


def leads_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """First request per user released once, 50 s after arrival, with duplicates seen meanwhile."""
    return scheduled_leads(spark, data_dir, RELEASE_DELAY_SECONDS)


def leads_delayed_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the 50-second release, but each first request is held for one day."""
    return scheduled_leads(spark, data_dir, ONE_DAY_SECONDS)


def leads_scheduled_wallclock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delayed release on processing time, replaying the topics as they are now.

    Every matched request arrives when the query runs, so each user's first
    request (by ``seq``) is still held: it is due 50 seconds after the query's
    clock, and its record counts all of the user's other requests. The streaming
    application ``leads_scheduled_wallclock`` runs the same rule live.
    """
    arrived = matched_requests(spark, data_dir).withColumn("arrived_at", F.current_timestamp())
    held = delayed_release(arrived, "userId", "arrived_at", F.col("seq"), REQUEST_FIELDS,
                           RELEASE_DELAY_SECONDS, TICK_SECONDS)
    return released_columns(held).withColumns(
        {"forwarded": F.lit(False), "released_at": F.lit(None).cast("timestamp")})


def leads_scheduled_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delayed-release store after all input: held request, deadline, sent flag, counters."""
    held = schedule(matched_requests(spark, data_dir), RELEASE_DELAY_SECONDS)
    return held.select("userId", *REQUEST_FIELDS,
                       (F.col("total") - 1).cast("int").alias("deduplicatedNumber"),
                       (F.col("total") - F.col("before_release")).cast("int").alias("after_release"),
                       "scheduledAt", F.lit(True).alias("forwarded"), "released_at")


def pending_requests(spark: SparkSession, data_dir: str, as_of: str = AUDIT_MOMENT) -> DataFrame:
    """Users whose first request is held, not yet released, at ``as_of``."""
    held = schedule(matched_requests(spark, data_dir), RELEASE_DELAY_SECONDS, as_of=as_of)
    moment = F.lit(as_of).cast("timestamp")
    return (held.where((F.col("first_ts") <= moment) & (F.col("released_at") > moment))
            .select("userId", "scheduledAt", (F.col("upto_as_of") - 1).cast("int").alias("waiting")))


def publish_released(released: DataFrame, *more: str) -> DataFrame:
    """Released requests as contact-request topic records keyed by userId, with the columns ``more``."""
    members = [F.col("userId"), F.col("quotesNumber"), F.col("reference"), F.col("contactDetails"),
               F.col("deduplicatedNumber"), F.unix_millis("scheduledAt").alias("scheduledAt"),
               F.col("forwarded")]
    return encode_requests(released, members).select(
        F.col("userId").alias("record_key"), "payload", F.col("released_at").alias("ts"), *more)


def leads_scheduled_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released requests as JSON records, as written to the contact requests topic."""
    return publish_released(leads_scheduled(spark, data_dir))


def restore_request_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed request store rebuilt from its changelog, in the newest request type."""
    ensure_json_settings(spark)
    classified = classify_stored_requests(
        distinct_records(read_table(spark, data_dir, REQUEST_STORE_CHANGELOG)))
    kept = classified.where(F.col("reason").isNull()).drop("payload", "reason")
    latest = latest_per_key(kept).where(~F.col("deleted"))
    return latest.select("record_key", "userId", "quotesNumber", "reference", "contactDetails",
                         "deduplicatedNumber", "scheduledAt", "forwarded", "topic_offset")


def request_store_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restored request store, older job releases converted to the newest type."""
    return restore_request_store(spark, data_dir)


def request_store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request store records that cannot be decoded."""
    ensure_json_settings(spark)
    classified = classify_stored_requests(
        distinct_records(read_table(spark, data_dir, REQUEST_STORE_CHANGELOG)))
    return classified.where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload", "reason")


def release_due(spark: SparkSession, data_dir: str, now: str = STORE_RESTART) -> DataFrame:
    """Restored requests due at ``now`` and the store after marking them sent."""
    store = restore_request_store(spark, data_dir)
    return mark_due(store, now).select("record_key", "userId", "deduplicatedNumber", "scheduledAt",
                                       "forwarded", "due", "next_forwarded")


def leads_scheduled_resume(spark: SparkSession, data_dir: str, restart: str = STORE_RESTART) -> DataFrame:
    """The delayed release restarted from the request store, then fed all quotes."""
    restored = restore_request_store(spark, data_dir).select(
        F.col("record_key").alias("userId"), *REQUEST_FIELDS, "deduplicatedNumber", "scheduledAt",
        "forwarded")
    held = schedule(matched_requests(spark, data_dir), RELEASE_DELAY_SECONDS,
                    restored=restored, restart=restart)
    counter = F.when(F.col("restored"), F.col("restored_counter") + F.col("before_release")) \
        .otherwise(F.col("before_release") - 1)
    return (held.where(F.col("released_at").isNotNull())
            .select(F.col("userId").alias("record_key"), "userId", *REQUEST_FIELDS,
                    counter.cast("int").alias("deduplicatedNumber"), "scheduledAt",
                    F.lit(True).alias("forwarded"), "released_at", "restored"))


def request_store_after_resume(spark: SparkSession, data_dir: str,
                               restart: str = STORE_RESTART) -> DataFrame:
    """The keyed request store after the resumed release has processed all quotes.

    One row per user in the store: restored users keep their payload and
    deadline, their counter grows by every matched request and they are sent
    if they were sent before or became due; new users hold their first
    request, the number of their other requests and, with the clock run past
    every deadline, are sent. This is the state the resumed job writes back
    to the store changelog.
    """
    restored = restore_request_store(spark, data_dir).select(
        F.col("record_key").alias("userId"), *REQUEST_FIELDS, "deduplicatedNumber", "scheduledAt",
        "forwarded")
    held = schedule(matched_requests(spark, data_dir), RELEASE_DELAY_SECONDS,
                    restored=restored, restart=restart)
    counter = F.when(F.col("restored"), F.col("restored_counter") + F.col("total")) \
        .otherwise(F.col("total") - 1)
    sent = F.col("released_at").isNotNull() | F.coalesce(F.col("restored_forwarded"), F.lit(False))
    return held.select(F.col("userId").alias("record_key"), "userId", *REQUEST_FIELDS,
                       counter.cast("int").alias("deduplicatedNumber"), "scheduledAt",
                       sent.alias("forwarded"), "restored")


def leads_deduplicated_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """First request per person, where contacts linked by phone or id are one person."""
    matched = matched_requests(spark, data_dir)
    groups = phone_linked_users(spark, data_dir).select(F.col("record_key").alias("_gk"), "group_id")
    with_person = (matched.join(groups, matched.userId == groups._gk, "left")
                   .withColumn("person", F.coalesce("group_id", "userId")))
    first = first_per_key(with_person, "person", F.col("seq"), counter="suppressed")
    return first.select("person", "topic_partition", "topic_offset", "userId", *REQUEST_FIELDS,
                        "suppressed")


def hot_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The users with the most matched requests, with their share of all requests."""
    matched = matched_requests(spark, data_dir)
    per_user = matched.groupBy("userId").agg(F.count(F.lit(1)).alias("requests"))
    # The total comes from the same per-user aggregate, so its shuffle is reused.
    total = per_user.agg(F.sum("requests"))
    top = top_k(per_user, [F.col("requests").desc(), F.col("userId")], k)
    return top.select(F.col("rank_no").cast("int"), "userId", "requests",
                      (F.col("requests") / total.scalar()).cast("double").alias("share"))


def hot_users_approx(spark: SparkSession, data_dir: str, counters: int = HOT_USER_COUNTERS,
                     share: float = HOT_USER_SHARE) -> DataFrame:
    """Users above ``share`` of matched requests, from a bounded-memory summary.

    Estimates undercount by at most N / (counters + 1); users are reported
    when the estimate reaches three quarters of the share, which keeps every
    user at the share and drops every user below half of it.
    """
    matched = matched_requests(spark, data_dir)
    summary = frequent_items(matched, "userId", counters)
    total = matched.agg(F.count(F.lit(1)))
    return (summary.where(F.col("estimate") >= F.lit(0.75 * share) * total.scalar())
            .select(F.col("item").alias("userId"), F.col("estimate").alias("requests_estimate")))


def lead_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lead flow in one row, from records read to duplicates suppressed."""
    classified = classified_quotes(spark, data_dir)
    keys = contact_table(spark, data_dir).select(F.col("record_key").alias("_k"))
    flow = classified.join(keys, classified.userId == keys._k, "left")
    decoded = F.col("payload").isNotNull() & F.col("reason").isNull()
    matched = decoded & F.col("_k").isNotNull()
    summary = flow.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("payload").isNull()).alias("null_values"),
        F.count_if(F.col("payload").isNotNull() & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(decoded).alias("decoded"),
        F.count_if(decoded & F.col("userId").isNull()).alias("no_user"),
        F.count_if(decoded & F.col("userId").isNotNull() & F.col("_k").isNull()).alias("no_contact"),
        F.count_if(matched).alias("matched"),
        F.count_distinct(F.when(matched, F.col("userId"))).alias("users"))
    return summary.select("records", "null_values", "rejected", "decoded", "no_user", "no_contact",
                          "matched", "users", (F.col("matched") - F.col("users")).alias("suppressed"))


def hourly_lead_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, matched, first and released requests per UTC hour.

    Two passes: decoded quotes left-joined to the contact keys give the quote
    and matched counts; the release per user gives the hour of each user's
    first request and of its release, tagged and counted in one aggregate.
    """
    quotes = quote_decode(spark, data_dir)
    keys = contact_table(spark, data_dir).select(F.col("record_key").alias("_k"))
    flow = quotes.join(keys, quotes.userId == keys._k, "left")
    quote_hours = flow.groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count("_k").alias("matched"),
        F.lit(0).cast("bigint").alias("first_requests"), F.lit(0).cast("bigint").alias("released"))
    held = schedule(matched_requests(spark, data_dir), RELEASE_DELAY_SECONDS)
    tags = F.array(
        F.struct(hour_start(F.col("first_ts")).alias("h"), F.lit(1).alias("f"), F.lit(0).alias("r")),
        F.struct(hour_start(F.col("released_at")).alias("h"), F.lit(0).alias("f"), F.lit(1).alias("r")))
    user_hours = (held.select(F.explode(tags).alias("t"))
                  .groupBy(F.col("t.h").alias("hour_start")).agg(
                      F.lit(0).cast("bigint").alias("quotes"), F.lit(0).cast("bigint").alias("matched"),
                      F.sum("t.f").cast("bigint").alias("first_requests"),
                      F.sum("t.r").cast("bigint").alias("released")))
    names = ["quotes", "matched", "first_requests", "released"]
    return quote_hours.unionByName(user_hours).groupBy("hour_start").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names])


def user_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quoting user: quotes, distinct events, total quotesNumber, time span, contact present."""
    quotes = quote_decode(spark, data_dir).where(F.col("userId").isNotNull())
    per_user = quotes.groupBy("userId").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("eventId").alias("events"),
        F.sum("quotesNumber").cast("bigint").alias("quotes_number"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    keys = contact_table(spark, data_dir).select(F.col("record_key").alias("_k"))
    return (per_user.join(keys, per_user.userId == keys._k, "left")
            .select("userId", "quotes", "events", "quotes_number", "first_ts", "last_ts",
                    F.col("_k").isNotNull().alias("has_contact")))


def stateful_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delayed release written as user logic for the generic keyed-process hook.

    Matched requests go through :func:`keyline.streaming.stateful.stateful_process`
    with the release processor: keyed state per user, a timer per held
    request, output re-keyed by userId. On this batch replay every timer
    fires after the input, so the rows equal the 50-second release.
    """
    from keyline.streaming.jobs import flat_requests, released_columns_of
    from keyline.streaming.processors import RELEASE_OUTPUT, DelayedRelease
    from keyline.streaming.stateful import stateful_process as run_keyed

    flat = flat_requests(matched_requests(spark, data_dir))
    out = run_keyed(flat, "userId", DelayedRelease(RELEASE_DELAY_SECONDS * 1000, TICK_SECONDS * 1000),
                    RELEASE_OUTPUT, as_rows=True)
    return released_columns_of(out).drop("restored")
