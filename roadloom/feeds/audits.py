"""Health audits for API polls and topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.feeds.messages import FLOW, INCIDENTS, schema_id
from roadloom.feeds.responses import with_poll_outcome
from roadloom.functions.common import inner_gap_lengths, single_bit
from roadloom.functions.times import hour_from_timestamp, time_band, utc_date
from roadloom.operators.percentiles import (
    nearest_rank_percentile,
    with_cumulative_counts,
)
from roadloom.sources.storage import materialize

LAG_PERCENTILES = (50, 95, 99)
_LAG_BUCKET_BITS = 14

_PARTITION_KEYS = ["topic", "partition_no"]

# Each bitmask covers 2^6 offsets, and masks are merged in blocks of 2^20 offsets.
_MASK_BITS = 6
_BLOCK_BITS = 20


def summarize_poll_outcomes(
    flow_responses: DataFrame, incident_responses: DataFrame
) -> DataFrame:
    """Count poll outcomes per feed and day, with each outcome's share of the feed's daily total."""
    flow, incidents = (
        with_poll_outcome(responses, feed).select(
            F.lit(feed.name).alias("feed"),
            utc_date().alias("poll_date"),
            "outcome",
            F.col(feed.source).alias("source"),
        )
        for feed, responses in ((FLOW, flow_responses), (INCIDENTS, incident_responses))
    )
    return (
        flow.unionByName(incidents)
        .groupBy("feed", "poll_date", "outcome")
        .agg(
            F.count("*").alias("responses"), F.count_distinct("source").alias("sources")
        )
        .withColumn(
            "share",
            F.col("responses")
            / F.sum("responses").over(Window.partitionBy("feed", "poll_date")),
        )
    )


def summarize_arrival_lags(readings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Summarize ingestion-to-broker lag in whole seconds, per feed and time band.

    Use the upper percentiles during peak hours to choose a watermark.
    """
    lag = F.floor((F.unix_millis("broker_time") - F.col("ingested_at")) / 1000).alias(
        "lag"
    )
    flow, incidents = (
        records.select(
            F.lit(feed.name).alias("feed"),
            time_band(hour_from_timestamp("broker_time")).alias("time_band"),
            lag,
        )
        for feed, records in ((FLOW, readings), (INCIDENTS, sightings))
    )
    group_cols = ["feed", "time_band"]
    count = F.col("count")
    cumulative_count = F.col("rows_up_to")
    histogram = flow.unionByName(incidents).groupBy(*group_cols, "lag").count()
    histogram = materialize(
        histogram.withColumn("bucket", F.shiftright("lag", _LAG_BUCKET_BITS)), "lags"
    )

    # Lags can span the entire history, so sort only the coarse buckets that contain a target rank.
    buckets = histogram.groupBy(*group_cols, "bucket").agg(F.sum(count).alias("count"))
    ranks = F.array(
        *(F.col("group_rows") * (percent / 100) for percent in (*LAG_PERCENTILES, 100))
    )
    target_buckets = (
        with_cumulative_counts(buckets, group_cols, "bucket")
        .filter(
            F.exists(
                ranks,
                lambda rank: rank.between(cumulative_count - count, cumulative_count),
            )
        )
        .select(
            *group_cols,
            "bucket",
            (cumulative_count - count).alias("rows_before"),
            F.col("group_rows").alias("records"),
        )
    )
    return (
        with_cumulative_counts(
            histogram.join(target_buckets, [*group_cols, "bucket"]),
            [*group_cols, "bucket"],
            "lag",
        )
        .withColumns(
            {
                "rows_up_to": cumulative_count + F.col("rows_before"),
                "group_rows": F.col("records"),
            }
        )
        .groupBy(*group_cols, "records")
        .agg(
            *(
                nearest_rank_percentile("lag", p / 100).alias(f"p{p}_seconds")
                for p in LAG_PERCENTILES
            ),
            F.max("lag").alias("max_seconds"),
        )
    )


def summarize_schema_ids(messages: DataFrame) -> DataFrame:
    """Summarize the schema ids on each feed's topic, including when each was first and last seen.

    Decoding ignores the id, so a new id is the only sign that a producer's schema may have changed.
    """
    return (
        messages.filter(F.col("topic").isin(FLOW.topic, INCIDENTS.topic))
        .groupBy("topic", schema_id().alias("schema_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.length("msg_value")).alias("avg_value_bytes"),
            F.min("broker_time").alias("first_at"),
            F.max("broker_time").alias("last_at"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count missing and redelivered messages per topic partition.

    Individual offsets are never sorted. They are aggregated into bitmasks before the shuffle, and the
    mask summaries are merged in two stages, so even a skewed partition is distributed across the cluster.
    """
    offset = F.col("msg_offset")
    masks = messages.groupBy(*_PARTITION_KEYS, F.shiftright(offset, _MASK_BITS)).agg(
        F.count("*").alias("row_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.bit_or(single_bit(offset.bitwiseAND(2**_MASK_BITS - 1))).alias("mask"),
    )
    offset_ranges = masks.withColumn(
        "gaps", inner_gap_lengths(F.bin("mask"))
    ).withColumns(
        {
            "block": F.shiftright("first_offset", _BLOCK_BITS),
            "messages": F.bit_count("mask"),
            "gap_count": F.size("gaps"),
            "largest_gap": F.coalesce(F.array_max("gaps"), F.lit(0)),
        }
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(offset_ranges, [*_PARTITION_KEYS, "block"]),
        _PARTITION_KEYS,
    ).select(
        *_PARTITION_KEYS,
        "row_count",
        "messages",
        (F.col("row_count") - F.col("messages")).alias("redelivered"),
        "first_offset",
        "last_offset",
        "gap_count",
        (F.col("last_offset") - F.col("first_offset") - F.col("messages") + 1).alias(
            "missing_offsets"
        ),
        "largest_gap",
    )


def _merge_offset_ranges(
    offset_ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the summaries of disjoint offset ranges, counting the gaps between them."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    return (
        offset_ranges.withColumn("gap_before", F.col("first_offset") - previous_end - 1)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + F.count_if(F.col("gap_before") > 0)).alias(
                "gap_count"
            ),
            F.max(F.greatest("largest_gap", "gap_before")).alias("largest_gap"),
        )
    )
