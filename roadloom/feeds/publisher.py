"""Publish stored API responses as topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadloom.feeds.dead_letters import to_dead_letters
from roadloom.feeds.messages import DEAD_LETTER_TOPIC, Feed, encode_message_value
from roadloom.feeds.responses import parse_responses, records, select_rejects
from roadloom.sources.brokers import Broker
from roadloom.sources.storage import computed_once
from roadloom.streaming.runner import StreamConfig, for_each_batch


def to_messages(keyed_records: DataFrame, feed: Feed) -> DataFrame:
    """Serialize records with a `msg_key` into binary key-value messages for a broker."""
    return keyed_records.select(
        F.col("msg_key").cast("binary"), encode_message_value(feed).alias("msg_value")
    )


def publish_responses(responses: DataFrame, feed: Feed, broker: Broker) -> None:
    """Publish valid records to the feed's topic and rejected records to the dead-letter topic."""
    with computed_once(parse_responses(responses, feed), "records") as parsed:
        broker.publish(feed.topic, to_messages(records(parsed), feed))
        broker.publish(DEAD_LETTER_TOPIC, to_dead_letters(select_rejects(parsed)))


def start_publishing(
    responses: DataFrame, feed: Feed, broker: Broker, config: StreamConfig
) -> StreamingQuery:
    """Publish a stream of responses. Delivery is at-least-once: an interrupted micro-batch is republished."""
    return for_each_batch(
        responses, lambda batch, _: publish_responses(batch, feed, broker), config
    )
