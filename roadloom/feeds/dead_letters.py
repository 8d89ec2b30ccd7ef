"""Dead-letter handling.

A dead letter is a JSON object with `failed_at`, `reason` and `record`, published with the original record's key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.feeds.messages import DEAD_LETTER_TOPIC, FEEDS, Feed, encode_message_value
from roadloom.functions.common import evaluate_once, first_match, lookup_label
from roadloom.functions.documents import (
    as_variant_map,
    has_type_mismatch,
    is_present,
    members,
    typed,
    with_json_object,
)
from roadloom.functions.times import date_from_timestamp
from roadloom.schemas import build_schema
from roadloom.sources.brokers import Broker
from roadloom.sources.storage import materialize
from roadloom.sources.versioned import VersionedTable

DEAD_LETTER_KEY = ["partition_no", "msg_offset"]

REPLAY_LEDGER = build_schema(
    partition_no="int",
    msg_offset="bigint",
    msg_key="binary?",
    outcome="string",
    target_topic="string?",
    msg_value="binary?",
)


def to_dead_letters(rejects: DataFrame) -> DataFrame:
    """Convert rows of `msg_key`, `reason` and `evidence` to messages for the dead-letter topic."""
    payload = F.struct(
        F.current_timestamp().alias("failed_at"),
        "reason",
        F.parse_json("evidence").alias("record"),
    )
    value = F.to_json(payload, {"timeZone": "UTC"})
    return rejects.select(
        F.col("msg_key").cast("binary"), value.cast("binary").alias("msg_value")
    )


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Deduplicate dead letters and extract `reason`, `record` (a map of variants) and the record's `feed`.

    Each of the three columns is null when its value cannot be determined.
    """
    dead_letters = messages.filter(F.col("topic") == DEAD_LETTER_TOPIC)
    # Deduplicate only rows with an offset; without one, identical rows may be separate messages.
    dead_letters = (
        dead_letters.filter("msg_offset IS NOT NULL")
        .distinct()
        .union(dead_letters.filter("msg_offset IS NULL"))
    )
    payload, record = F.col("letter"), F.col("record")
    return (
        with_json_object(dead_letters, "letter", F.col("msg_value").cast("string"))
        .withColumns(
            {
                "reason": typed(payload["reason"], "string"),
                "record": as_variant_map(payload["record"]),
            }
        )
        .withColumn(
            "feed",
            first_match({feed.name: is_present(record[feed.source]) for feed in FEEDS}),
        )
        .drop("letter")
    )


def summarize_dead_letters(messages: DataFrame) -> DataFrame:
    """Count dead letters per day, feed and reason. Unparseable ones have feed `unknown` and a null reason."""
    feed = F.coalesce(
        F.when(F.col("reason").isNotNull(), F.col("feed")), F.lit("unknown")
    )
    return (
        parse_dead_letters(messages)
        .groupBy(
            date_from_timestamp("broker_time").alias("letter_date"),
            feed.alias("feed"),
            "reason",
        )
        .agg(
            F.count("*").alias("letters"),
            F.count_distinct("msg_key").alias("distinct_keys"),
            F.min("broker_time").alias("first_at"),
            F.max("broker_time").alias("last_at"),
        )
    )


def replay_dead_letters(
    messages: DataFrame, broker: Broker, ledger_path: str
) -> DataFrame:
    """Republish dead letters whose records are valid without changes, and return the ledger of outcomes.

    Dead letters already in the ledger are skipped. The ledger is written last, so delivery is
    at-least-once: a crash can duplicate a message but cannot lose one.
    """
    ledger = VersionedTable(broker.spark, ledger_path, REPLAY_LEDGER)
    # Messages published to a folder have no offset, so identify them by a content hash instead.
    offset = F.coalesce("msg_offset", F.xxhash64("msg_key", "msg_value", "broker_time"))
    keyed_messages = messages.withColumn("msg_offset", offset).fillna(
        {"partition_no": -1}
    )
    dead_letters = parse_dead_letters(
        keyed_messages.join(ledger.read(), DEAD_LETTER_KEY, "left_anti")
    )
    encoded = reduce(
        DataFrame.unionByName,
        (_encode_valid_records(dead_letters, feed) for feed in FEEDS),
    )
    outcome_conditions = {
        "unreadable": F.col("feed").isNull(),
        "invalid": F.col("msg_value").isNull(),
    }
    ledger_entries = (
        dead_letters.select(*DEAD_LETTER_KEY, "msg_key", "feed")
        .join(encoded, DEAD_LETTER_KEY, "left")
        .withColumn("outcome", first_match(outcome_conditions, "republished"))
        .withColumn(
            "target_topic",
            lookup_label("feed", {feed.name: feed.topic for feed in FEEDS}, None),
        )
    )
    ledger_entries = materialize(ledger_entries, "replay")
    for feed in FEEDS:
        broker.publish(
            feed.topic,
            ledger_entries.filter(
                (F.col("feed") == feed.name) & F.col("msg_value").isNotNull()
            ),
        )
    ledger.append(ledger_entries)
    return ledger.read()


def _encode_valid_records(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    record = F.col("fields")
    is_invalid = has_type_mismatch(
        (record[field.name], F.col(field.name))
        for field in feed.record
        if field.nullable
    )
    for field in feed.record:
        if not field.nullable:
            is_invalid |= F.col(field.name).isNull()
    return (
        dead_letters.filter(F.col("feed") == feed.name)
        .withColumn(
            "fields",
            evaluate_once(members(F.to_variant_object("record"), feed.record.names)),
        )
        .withColumns(
            {
                field.name: typed(record[field.name], field.dataType.simpleString())
                for field in feed.record
            }
        )
        .withColumn("is_invalid", evaluate_once(is_invalid))
        .filter(~F.col("is_invalid"))
        .select(*DEAD_LETTER_KEY, encode_message_value(feed).alias("msg_value"))
    )
