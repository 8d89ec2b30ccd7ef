"""Feed definitions and their wire format: a zero magic byte, a four-byte schema id and one Avro record."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from roadloom.functions.common import evaluate_once, first_match
from roadloom.schemas import FLOW_RECORD, INCIDENT_RECORD
from roadloom.sources.avro import decode_avro, encode_avro

MAGIC = b"\x00"
HEADER_BYTES = 5


@dataclass(frozen=True)
class Feed:
    """Definition of a record stream. `source` is the field that identifies the polled location or bounding box."""

    name: str
    topic: str
    schema_id: int
    record: StructType
    source: str


FLOW = Feed("flow", "traffic-flow", 1, FLOW_RECORD, "location_name")
INCIDENTS = Feed("incidents", "traffic-incidents", 2, INCIDENT_RECORD, "bbox_name")
FEEDS = (FLOW, INCIDENTS)
DEAD_LETTER_TOPIC = "traffic-dlq"


def encode_message_value(feed: Feed) -> Column:
    """Encode the feed's record columns as a message value: the header followed by the Avro record."""
    header = MAGIC + feed.schema_id.to_bytes(HEADER_BYTES - len(MAGIC), "big")
    return F.concat(F.lit(header), encode_avro(feed.record))


def schema_id() -> Column:
    """Return the schema id from the message header, or null if the header is missing or invalid."""
    value = F.col("msg_value")
    has_valid_header = (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, len(MAGIC)) == F.lit(MAGIC)
    )
    id_bytes = F.substring(value, len(MAGIC) + 1, HEADER_BYTES - len(MAGIC))
    return F.when(has_valid_header, F.conv(F.hex(id_bytes), 16, 10).cast("long"))


def decode_messages(
    messages: DataFrame, feed: Feed, keep: Sequence[str] = ("broker_time",)
) -> DataFrame:
    """Decode the feed's messages into record fields followed by the `keep` columns, skipping undecodable ones."""

    def extract_field(name: str, is_string: bool) -> Column:
        value = F.col("record")[name]
        return (F.make_valid_utf8(value.cast("string")) if is_string else value).alias(
            name
        )

    fields = [
        extract_field(field.name, isinstance(field.dataType, StringType))
        for field in feed.record
    ]
    return (
        _try_decode_messages(messages, feed)
        .filter(F.col("reason").isNull())
        .select(*fields, *keep)
    )


def find_undecodable_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw messages that `decode_messages` cannot decode, each with a failure `reason`."""
    return (
        _try_decode_messages(messages, feed)
        .filter(F.col("reason").isNotNull())
        .drop("record")
    )


def _try_decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    value = F.col("msg_value")
    error_conditions = {
        "null_value": value.isNull(),
        "short_frame": F.length(value) < HEADER_BYTES,
        "bad_magic": F.substring(value, 1, len(MAGIC)) != F.lit(MAGIC),
        "bad_body": F.col("record").isNull(),
    }
    return (
        messages.filter(F.col("topic") == feed.topic)
        .withColumn(
            "record",
            evaluate_once(
                decode_avro(F.substr(value, F.lit(HEADER_BYTES + 1)), feed.record)
            ),
        )
        .withColumn("reason", first_match(error_conditions))
    )
