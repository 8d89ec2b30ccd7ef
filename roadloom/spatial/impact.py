"""Measure the impact of incidents on nearby traffic flow and the propagation of congestion between points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.flow import is_congested
from roadloom.functions.incidents import is_road_closure
from roadloom.functions.times import (
    SLOT_MINUTES,
    SLOTS_PER_HOUR,
    slot_from_timestamp,
    slot_from_millis,
)
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS, aggregate_by_incident
from roadloom.operators.proximity import as_sites, join_within

# Time range joins are binned into blocks of this many 15-minute slots.
_BLOCK_SLOTS = 6 * SLOTS_PER_HOUR


def _block(slot: Column) -> Column:
    return F.floor(slot / _BLOCK_SLOTS)


def slots_with_incident(
    sightings: DataFrame, points: DataFrame, radius_m: float, slack_slots: int = 0
) -> DataFrame:
    """Return the distinct (`location_name`, `slot`) pairs with a sighting within `radius_m` and +/- `slack_slots`."""
    events = sightings.select("lat", "lon", slot_from_millis().alias("slot")).distinct()
    nearby_slots = F.explode(
        F.sequence(F.col("slot") - slack_slots, F.col("slot") + slack_slots)
    )
    pairs = join_within(events, as_sites(points, "location_name"), radius_m)
    return pairs.select("location_name", nearby_slots.alias("slot")).distinct()


def flow_around_incidents(
    sightings: DataFrame,
    windows: DataFrame,
    points: DataFrame,
    radius_m: float = 500,
    margin_slots: int = SLOTS_PER_HOUR,
) -> DataFrame:
    """Compute mean speed ratios before, during and after each incident, for each nearby point polled during it."""
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    slot = F.col("slot")
    ratio = F.col("avg_congestion_ratio")
    incidents = aggregate_by_incident(sightings).select(
        *INCIDENT_KEY_COLUMNS,
        slot_from_millis("first_ingested_at").alias("first_slot"),
        slot_from_millis("last_ingested_at").alias("last_slot"),
    )
    pairs = join_within(
        incidents, as_sites(points, "location_name"), radius_m
    ).withColumn(
        "block",
        F.explode(
            F.sequence(
                _block(first_slot - margin_slots), _block(last_slot + margin_slots)
            )
        ),
    )
    flow_series = windows.withColumn("slot", slot_from_timestamp()).select(
        "location_name", slot, _block(slot).alias("block"), "sample_count", ratio
    )
    period_conditions = {
        "before": slot < first_slot,
        "during": slot.between(first_slot, last_slot),
        "after": slot > last_slot,
    }
    sample_counts = {
        name: F.when(condition, F.col("sample_count"))
        for name, condition in period_conditions.items()
    }
    return (
        pairs.join(flow_series, ["location_name", "block"])
        .filter(slot.between(first_slot - margin_slots, last_slot + margin_slots))
        .groupBy(*INCIDENT_KEY_COLUMNS, "location_name", "distance_m")
        .agg(
            *(
                (F.sum(count * ratio) / F.sum(count)).alias(f"ratio_{name}")
                for name, count in sample_counts.items()
            ),
            F.sum(sample_counts["during"]).alias("readings_during"),
        )
        .filter(F.isnotnull("readings_during"))
    )


def explain_congestion(
    windows: DataFrame, sightings: DataFrame, points: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Count each point's congested windows with and without a nearby incident. Reported jams do not count as causes."""
    causes = slots_with_incident(
        sightings.filter(F.col("category") != "Jam"), points, radius_m, slack_slots=1
    )
    unexplained_count = F.count_if(F.isnull("has_cause"))
    return (
        windows.filter(is_congested())
        .withColumn("slot", slot_from_timestamp())
        .join(
            causes.withColumn("has_cause", F.lit(True)),
            ["location_name", "slot"],
            "left",
        )
        .groupBy("location_name")
        .agg(
            F.count("*").alias("congested_windows"),
            F.count("has_cause").alias("explained_windows"),
            unexplained_count.alias("unexplained_windows"),
            (unexplained_count / F.count("*")).alias("unexplained_share"),
        )
        .join(points.select("location_name"), "location_name")
    )


def compare_closures(
    readings: DataFrame, sightings: DataFrame, points: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Count each point's polled slots with any road closure in both feeds, the flow feed only or the incident feed only."""
    closure_slots = slots_with_incident(
        sightings.filter(is_road_closure()), points, radius_m
    )
    is_flagged = F.col("is_flagged")
    is_reported = F.isnotnull("is_reported")
    return (
        readings.groupBy("location_name", slot_from_millis().alias("slot"))
        .agg(F.bool_or("road_closed").alias("is_flagged"))
        .join(
            closure_slots.withColumn("is_reported", F.lit(True)),
            ["location_name", "slot"],
            "left",
        )
        .filter(is_flagged | is_reported)
        .groupBy("location_name")
        .agg(
            F.count_if(is_flagged & is_reported).alias("confirmed_windows"),
            F.count_if(~is_reported).alias("flow_only_windows"),
            F.count_if(~is_flagged).alias("incident_only_windows"),
        )
        .join(points.select("location_name"), "location_name")
    )


def compute_lagged_correlations(
    windows: DataFrame,
    points: DataFrame,
    radius_m: float = 1000,
    max_lag_slots: int = 4,
    min_pairs: int = 12,
) -> DataFrame:
    """Correlate each point's speed ratio with each neighbour's ratio 0 to `max_lag_slots` slots later.

    Time series are packed into six-hour arrays, so the joins shuffle one row per pair and block rather than
    one per pair, window and lag. The arrays are not exploded until just before the aggregation.
    """
    lags = range(max_lag_slots + 1)
    leaders = points.selectExpr("location_name AS leader", "lat", "lon")
    followers = as_sites(points, F.col("location_name").alias("follower"))
    neighbours = join_within(
        leaders, followers, radius_m, where=F.col("leader") != F.col("follower")
    )

    # Each block overlaps the next by `max_lag_slots`, so its last windows can be compared at every lag.
    slot = F.col("slot")
    pivot_exprs = (
        f"max(if(place = {offset}, avg_congestion_ratio, NULL))"
        for offset in range(_BLOCK_SLOTS + max_lag_slots)
    )
    blocks = (
        windows.withColumn("slot", slot_from_timestamp())
        .withColumn(
            "block", F.explode(F.sequence(_block(slot - max_lag_slots), _block(slot)))
        )
        .withColumn("place", slot - F.col("block") * _BLOCK_SLOTS)
        .repartition("location_name", "block")
        .groupBy("location_name", "block")
        .agg(F.expr(f"array({', '.join(pivot_exprs)})"))
    )
    aligned = (
        neighbours.join(blocks.toDF("leader", "block", "leading"), "leader")
        .join(blocks.toDF("follower", "block", "following"), ["follower", "block"])
        .select(
            "*",
            F.posexplode(F.slice("leading", 1, _BLOCK_SLOTS)).alias(
                "position", "ratio"
            ),
        )
        .filter(F.isnotnull("ratio"))
        .withColumns(
            {f"echo_{lag}": F.get("following", F.col("position") + lag) for lag in lags}
        )
    )
    return (
        aligned.groupBy("leader", "follower", "distance_m")
        .agg(F.array(*(_correlation_at(lag) for lag in lags)).alias("lags"))
        .select("leader", "follower", "distance_m", F.inline("lags"))
        .filter(F.col("paired_windows") >= min_pairs)
        .select(
            "leader",
            "follower",
            "lag_minutes",
            "distance_m",
            "paired_windows",
            "correlation",
        )
    )


def _correlation_at(lag: int) -> Column:
    follower_ratio = F.col(f"echo_{lag}")
    leader_ratio = F.when(follower_ratio.isNotNull(), F.col("ratio"))
    # Floating-point error can give a constant series a tiny variance, so detect constants by comparing min and max.
    both_vary = (F.min(leader_ratio) < F.max(leader_ratio)) & (
        F.min(follower_ratio) < F.max(follower_ratio)
    )
    pearson = F.try_divide(
        F.covar_pop(leader_ratio, follower_ratio),
        F.stddev_pop(leader_ratio) * F.stddev_pop(follower_ratio),
    )
    return F.struct(
        F.lit(lag * SLOT_MINUTES).alias("lag_minutes"),
        F.count(follower_ratio).alias("paired_windows"),
        F.when(both_vary, pearson).alias("correlation"),
    )
