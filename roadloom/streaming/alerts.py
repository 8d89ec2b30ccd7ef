"""Congestion alerts, raised on the third consecutive slow poll and cleared on the first recovered poll.

The rule needs each location's polls in order. To avoid loading them all into one task, it runs in two
passes. The first pass runs within each time block and collapses consecutive polls into *steps*: runs that
can be treated as a single weighted poll. Only steps up to a block's first recovery or after its last can
depend on other blocks, so the second pass combines only those few steps across blocks.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roadloom.functions.flow import RECOVERY_THRESHOLD, ratio_or_free_flow, is_congested
from roadloom.functions.times import POLL_BLOCK_MS
from roadloom.operators.joins import join_lookup
from roadloom.schemas import build_schema
from roadloom.streaming.tracking import Tracker

# An episode covers a location's polls up to and including a recovery, and contains at most one alert.
_EPISODE_SCHEMA = build_schema(
    location_name="string",
    raised_at="bigint?",
    cleared_at="bigint?",
    alert_polls="bigint?",
    lowest_ratio="double?",
    last_at="bigint",
    slow_streak="int",
)


class CongestionAlerts(Tracker):
    """Stores each alert when it is raised and sets `cleared_at` when it clears.

    Polls at or before the latest timestamp processed for their location in an earlier batch are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, block_ms: int = POLL_BLOCK_MS):
        super().__init__(spark, path, _EPISODE_SCHEMA)
        self._block_ms = block_ms

    def step(self, batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        polls = (
            join_lookup(
                batch_df, pending_df.select("location_name", "last_at"), "location_name"
            )
            .filter(F.isnull("last_at") | (F.col("ingested_at") > F.col("last_at")))
            .groupBy("location_name", F.col("ingested_at").alias("at"))
            .agg(F.min(ratio_or_free_flow()).alias("ratio"))
        )
        steps = _polls_to_steps(polls, self._block_ms)
        return _build_episodes(
            steps.unionByName(_pending_to_steps(pending_df), allowMissingColumns=True)
        )

    def report(self) -> DataFrame:
        return (
            self.rows().filter(F.isnotnull("raised_at")).drop("last_at", "slow_streak")
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _apply_alert_rule(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Set `in_alert` on the third consecutive slow step and forward-fill it until the next recovery."""
    is_slow = F.col("is_slow")
    should_alert = F.col("in_alert") | (
        is_slow
        & F.lag(is_slow, 1, False).over(window)
        & F.lag(is_slow, 2, False).over(window)
    )
    transition = F.when(F.col("is_recovered"), False).when(should_alert, True)
    alert_state = F.last("switch", ignorenulls=True).over(_cumulative_window(window))
    return steps.withColumn("switch", transition).withColumn(
        "in_alert", F.coalesce(alert_state, F.lit(False))
    )


def _polls_to_steps(polls: DataFrame, block_ms: int) -> DataFrame:
    ordered_window = Window.partitionBy("location_name", "block").orderBy("at")
    block_window = Window.partitionBy("location_name", "block")
    derived_columns = {
        "block": F.floor(F.col("at") / block_ms),
        "is_slow": is_congested("ratio"),
        "is_recovered": F.col("ratio") >= RECOVERY_THRESHOLD,
        "in_alert": F.lit(False),
    }
    # Keep a block's first two and last two polls as separate steps, since a slow streak may cross the boundary.
    is_step_start = (
        F.lag("at", 3).over(ordered_window).isNull()
        | F.lead("at", 2).over(ordered_window).isNull()
    )
    for state_column in ("in_alert", "is_recovered"):
        is_step_start |= F.col(state_column) != F.lag(state_column).over(ordered_window)
    recovered_at = F.when(F.col("is_recovered"), F.col("at"))
    is_block_local = (F.col("at") > F.min(recovered_at).over(block_window)) & (
        F.col("at") <= F.max(recovered_at).over(block_window)
    )
    return (
        _apply_alert_rule(polls.withColumns(derived_columns), ordered_window)
        .withColumn("starts_step", is_step_start)
        .withColumn(
            "step", F.count_if("starts_step").over(_cumulative_window(ordered_window))
        )
        .groupBy("location_name", "block", "step", "in_alert", "is_recovered")
        .agg(
            F.min("at").alias("at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("polls"),
            F.min("ratio").alias("ratio"),
            F.bool_and("is_slow").alias("is_slow"),
        )
        .withColumn("lane", F.when(is_block_local, F.col("block")))
        .drop("block", "step")
    )


def _pending_to_steps(pending_df: DataFrame) -> DataFrame:
    """Convert each location's pending episode into two synthetic steps that restore its alert state."""
    steps_expr = """inline(array(
        struct(coalesce(raised_at, cleared_at - 1, last_at - 1) AS at, raised_at IS NOT NULL AS in_alert,
               false AS is_recovered, slow_streak >= 2 AS is_slow, alert_polls AS polls),
        struct(coalesce(cleared_at, last_at) AS at, false AS in_alert,
               cleared_at IS NOT NULL AS is_recovered, slow_streak >= 1 AS is_slow, 0L AS polls)
    ))"""
    return pending_df.selectExpr(
        "location_name", "last_at", "lowest_ratio AS ratio", steps_expr
    )


def _build_episodes(steps: DataFrame) -> DataFrame:
    """Return the episodes that contain an alert, plus each location's latest episode, which stays pending."""
    window = Window.partitionBy("location_name", "lane").orderBy("at")
    is_slow = F.col("is_slow")
    in_alert = F.col("in_alert")
    is_recovered = F.col("is_recovered")
    window_columns = {
        "spell": F.count_if(is_recovered).over(_cumulative_window(window))
        - is_recovered.cast("int"),
        "slow_streak": F.when(~is_slow, 0)
        .when(F.lag(is_slow).over(window), 2)
        .otherwise(1),
        "is_followed": F.isnotnull("lane") | F.lead("at").over(window).isNotNull(),
    }
    return (
        _apply_alert_rule(steps.withColumns(window_columns), window)
        .groupBy("location_name", "lane", "spell")
        .agg(
            F.min(F.when(in_alert, F.col("at"))).alias("raised_at"),
            F.min(F.when(is_recovered, F.col("at"))).alias("cleared_at"),
            F.sum(F.when(in_alert, F.col("polls"))).alias("alert_polls"),
            F.min(F.when(in_alert, F.col("ratio"))).alias("lowest_ratio"),
            F.max("last_at").alias("last_at"),
            F.max_by("slow_streak", "at").alias("slow_streak"),
            F.bool_and("is_followed").alias("is_settled"),
        )
        .filter(F.isnotnull("raised_at") | ~F.col("is_settled"))
    )
