"""Feed jobs and reports. The jobs write to `work_dir`, using a folder of messages in place of a real broker."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.feeds import audits, messages
from roadloom.feeds.dead_letters import (
    to_dead_letters,
    parse_dead_letters,
    replay_dead_letters,
    summarize_dead_letters,
)
from roadloom.feeds.messages import DEAD_LETTER_TOPIC, FEEDS, FLOW, INCIDENTS, Feed
from roadloom.feeds.publisher import publish_responses
from roadloom.feeds.responses import (
    parse_flow_responses,
    parse_incident_responses,
    records,
    select_rejects,
)
from roadloom.functions.documents import typed
from roadloom.sources.brokers import FolderBroker
from roadloom.sources.dataset import Source, open_source
from roadloom.sources.storage import resolve_job_folder
from roadloom.sources.versioned import save_table


def normalize_flow_responses(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Parse stored flow responses into typed records, quarantining rejected records with their reason."""
    parsed = parse_flow_responses(open_source(spark, source).read("flow_responses"))
    return _quarantine_rejects(
        parsed, f"{resolve_job_folder(spark, work_dir)}/records/{FLOW.name}"
    )


def normalize_incident_responses(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Parse stored incident responses into one typed record per incident, quarantining rejected records."""
    parsed = parse_incident_responses(
        open_source(spark, source).read("incident_responses")
    )
    return _quarantine_rejects(
        parsed, f"{resolve_job_folder(spark, work_dir)}/records/{INCIDENTS.name}"
    )


def publish_flow_feed(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Publish all stored flow responses and return the contents of the flow topic."""
    return _publish(
        open_source(spark, source).read("flow_responses"),
        FLOW,
        _create_broker(spark, work_dir),
    )


def publish_incident_feed(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Publish all stored incident responses and return the contents of the incident topic."""
    return _publish(
        open_source(spark, source).read("incident_responses"),
        INCIDENTS,
        _create_broker(spark, work_dir),
    )


def dead_letter_route(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Publish rejected records from both feeds to the dead-letter topic and return its contents."""
    dataset = open_source(spark, source)
    broker = _create_broker(spark, work_dir)
    rejected = select_rejects(
        parse_flow_responses(dataset.read("flow_responses"))
    ).unionByName(
        select_rejects(parse_incident_responses(dataset.read("incident_responses")))
    )
    broker.publish(DEAD_LETTER_TOPIC, to_dead_letters(rejected))
    ingested_at = typed(F.col("record")["ingested_at"], "bigint").alias("ingested_at")
    return parse_dead_letters(broker.read()).select(
        "feed", F.col("msg_key").cast("string"), ingested_at, "reason"
    )


def dead_letter_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count dead letters per day, feed and reason."""
    return summarize_dead_letters(open_source(spark, source).read("topic_messages"))


def dead_letter_replay(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Republish each dead letter with a valid record once, and report the outcome for every dead letter."""
    job_folder = resolve_job_folder(spark, work_dir)
    topic_messages = open_source(spark, source).read("topic_messages")
    ledger = replay_dead_letters(
        topic_messages, _create_broker(spark, job_folder), f"{job_folder}/replayed"
    )
    return ledger.select(
        "partition_no",
        "msg_offset",
        "outcome",
        "target_topic",
        F.hex("msg_value").alias("value_hex"),
    )


def corrupt_message_quarantine(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate undecodable messages, quarantine them with their raw bytes and failure reason, and list them."""
    topic_messages = open_source(spark, source).read("topic_messages")
    corrupt = reduce(
        DataFrame.unionByName,
        (messages.find_undecodable_messages(topic_messages, feed) for feed in FEEDS),
    )
    deduplicated = corrupt.groupBy(*corrupt.columns).agg(F.count("*").alias("copies"))
    quarantined = save_table(
        deduplicated, f"{resolve_job_folder(spark, work_dir)}/quarantine/messages"
    )
    value_bytes = F.length("msg_value").alias("value_bytes")
    return quarantined.select(
        "topic",
        "partition_no",
        "msg_offset",
        "broker_time",
        "reason",
        value_bytes,
        "copies",
    )


def topic_offset_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing and redelivered messages per topic partition."""
    return audits.audit_offsets(open_source(spark, source).read("topic_messages"))


def poll_outcome_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize daily poll outcomes for both feeds."""
    dataset = open_source(spark, source)
    return audits.summarize_poll_outcomes(
        dataset.read("flow_responses"), dataset.read("incident_responses")
    )


def arrival_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize ingestion-to-broker lag per feed and time band."""
    dataset = open_source(spark, source)
    return audits.summarize_arrival_lags(
        dataset.read("flow_readings"), dataset.read("incident_sightings")
    )


def message_schema_census(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the schema ids seen on each feed's topic. The id is null for messages without a valid header."""
    return audits.summarize_schema_ids(
        open_source(spark, source).read("topic_messages")
    )


def _create_broker(spark: SparkSession, work_dir: str | None) -> FolderBroker:
    return FolderBroker(spark, f"{resolve_job_folder(spark, work_dir)}/topics")


def _quarantine_rejects(parsed: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected rows to separate partitions in one pass, then read back the accepted rows."""
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    stored = save_table(
        parsed.withColumn("status", status), path, partition_by=["status"]
    )
    return records(stored.filter(F.col("status") == "accepted")).drop(
        "msg_key", "status"
    )


def _publish(responses: DataFrame, feed: Feed, broker: FolderBroker) -> DataFrame:
    publish_responses(responses, feed, broker)
    published = messages.decode_messages(
        broker.read(feed.topic), feed, keep=["topic", "msg_key", "msg_value"]
    )
    value_hex = F.hex("msg_value").alias("value_hex")
    return published.select(
        "topic", F.col("msg_key").cast("string"), "ingested_at", value_hex
    )
