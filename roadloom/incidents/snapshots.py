"""Deduplicate and aggregate sightings into incidents.

Every poll reports each incident again, once per bounding box containing it, and the feed has no incident ID.
An *incident* is the group of sightings with the same `INCIDENT_KEY_COLUMNS` values, using null-safe equality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.common import descending, first_match
from roadloom.functions.incidents import GRADED_MAGNITUDES
from roadloom.functions.times import event_time, slot_from_millis, slot_start

INCIDENT_KEY_COLUMNS = (
    "category",
    "from_location",
    "to_location",
    "start_time",
    "lat",
    "lon",
)

# Fields of the struct returned by `latest_sighting`.
LATEST_COLUMNS = (
    "ingested_at",
    "bbox_name",
    "magnitude",
    "delay_seconds",
    "length_meters",
)


def latest_slot(sightings: DataFrame) -> Column:
    """Return the 15-minute slot of the latest sighting as a scalar subquery."""
    return sightings.agg(slot_from_millis(F.max("ingested_at"))).scalar()


def latest_sighting() -> Column:
    """Return an aggregate expression that selects the latest sighting.

    Ties are broken by ascending box name, then by descending magnitude, delay and length.
    """
    sort_keys = [
        name if name == "bbox_name" else descending(name) for name in LATEST_COLUMNS
    ]
    return F.min_by(F.struct(*LATEST_COLUMNS), F.struct(*sort_keys))


def _latest_magnitude(sort_key: Column) -> Column:
    """Return an aggregate expression for the magnitude at the maximum `sort_key`, taking the highest on ties.

    Both values are packed into one decimal, because comparing structs would make Spark sort all sightings.
    """
    return F.max_by(
        "magnitude", sort_key.cast("decimal(19, 0)") * 2**32 + F.col("magnitude")
    )


def dedupe_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the latest sighting per incident and 15-minute slot, with counts of `sightings` and distinct `boxes`."""
    return (
        sightings.groupBy(
            *INCIDENT_KEY_COLUMNS, slot_start(slot_from_millis()).alias("slot_start")
        )
        .agg(
            latest_sighting().alias("latest"),
            F.count("*").alias("sightings"),
            F.count_distinct("bbox_name").alias("boxes"),
        )
        .select(*INCIDENT_KEY_COLUMNS, "slot_start", "latest.*", "sightings", "boxes")
    )


def aggregate_by_incident(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per incident. Select only the columns you need so Spark can prune unused aggregates."""
    return sightings.groupBy(*INCIDENT_KEY_COLUMNS).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("*").alias("sightings"),
        F.count_distinct(slot_from_millis()).alias("slots_seen"),
        F.count_distinct("bbox_name").alias("boxes"),
        F.max("delay_seconds").alias("peak_delay_seconds"),
        F.max("length_meters").alias("peak_length_meters"),
        _latest_magnitude(descending("ingested_at")).alias("first_magnitude"),
        _latest_magnitude(F.col("ingested_at")).alias("last_magnitude"),
    )


def build_lifecycles(sightings: DataFrame) -> DataFrame:
    """Summarize each incident's first and last seen times, peak impact, and whether it appears in the latest slot."""
    incidents = aggregate_by_incident(sightings)
    ingestion_time_columns = ("first_ingested_at", "last_ingested_at")
    return incidents.select(
        *INCIDENT_KEY_COLUMNS,
        event_time("first_ingested_at").alias("first_seen"),
        event_time("last_ingested_at").alias("last_seen"),
        *(
            name
            for name in incidents.columns
            if name not in INCIDENT_KEY_COLUMNS + ingestion_time_columns
        ),
        (slot_from_millis("last_ingested_at") == latest_slot(sightings)).alias(
            "is_ongoing"
        ),
    )


def build_change_log(sightings: DataFrame) -> DataFrame:
    """Convert incident snapshots to change events: `appeared`, `escalated`, `eased`, `regraded` or `cleared`."""
    incident_window = Window.partitionBy(*INCIDENT_KEY_COLUMNS).orderBy("slot")
    slot = F.col("slot")
    old = F.col("old_magnitude")
    new = F.col("new_magnitude")
    both_graded = old.between(*GRADED_MAGNITUDES) & new.between(*GRADED_MAGNITUDES)
    change_conditions = {
        "appeared": old.isNull(),
        "escalated": both_graded & (new > old),
        "eased": both_graded & (new < old),
        "regraded": new != old,
    }

    def build_event(
        event_slot: Column, change_kind: Column, before: Column, after: Column
    ) -> Column:
        field_names = ("slot_start", "change_kind", "old_magnitude", "new_magnitude")
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(
                    field_names, (slot_start(event_slot), change_kind, before, after)
                )
            )
        )

    events = F.array(
        build_event(slot, first_match(change_conditions), old, new),
        build_event(
            slot + 1, F.when(F.col("is_gone"), "cleared"), new, F.lit(None).cast("int")
        ),
    )
    return (
        sightings.groupBy(*INCIDENT_KEY_COLUMNS, slot_from_millis().alias("slot"))
        .agg(_latest_magnitude(F.col("ingested_at")).alias("new_magnitude"))
        .withColumns(
            {
                "old_magnitude": F.lag(new).over(incident_window),
                "is_last": F.lead(slot).over(incident_window).isNull(),
            }
        )
        .withColumn("is_gone", F.col("is_last") & (slot < latest_slot(sightings)))
        .select(*INCIDENT_KEY_COLUMNS, F.inline(events))
        .filter(F.isnotnull("change_kind"))
    )
