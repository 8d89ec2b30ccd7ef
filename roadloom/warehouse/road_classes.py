"""Keep the location dimension's road classes in sync with the flow feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.common import descending
from roadloom.functions.flow import ROAD_CLASS_LABELS
from roadloom.functions.times import utc_date
from roadloom.operators.numbering import get_max_key, with_global_row_number
from roadloom.schemas import INPUT_TABLES, LOCATION_ATTRIBUTES
from roadloom.warehouse.locations import current_versions


def get_reported_road_classes(readings: DataFrame) -> DataFrame:
    """Return each location's latest `reported_frc`, with one row per polled `day` since it last changed.

    The daily class is the most frequent known code in that day's readings, so isolated outliers are ignored.
    """
    latest_first_window = Window.partitionBy("location_name").orderBy(F.desc("day"))
    daily_classes = (
        readings.filter(F.col("frc").isin(*ROAD_CLASS_LABELS))
        .groupBy("location_name", utc_date().alias("day"), "frc")
        .count()
        .groupBy("location_name", "day")
        .agg(F.min(F.struct(descending("count"), "frc"))["frc"].alias("frc"))
    )
    return (
        daily_classes.withColumn(
            "has_held",
            F.min("frc").over(latest_first_window)
            == F.max("frc").over(latest_first_window),
        )
        .filter("has_held")
        .selectExpr("location_name AS location_key", "frc AS reported_frc", "day")
    )


def propose_edits(
    readings: DataFrame,
    versions: DataFrame,
    pending_changes: DataFrame,
    min_days: int = 2,
) -> DataFrame:
    """Return `location_changes` rows where the reported and current class differ for at least `min_days` polled days.

    Only days after the current version's `valid_from` count, and the first of them becomes the effective date.
    Change IDs continue from the highest ID in `pending_changes`.
    """
    current_df = current_versions(versions, *LOCATION_ATTRIBUTES.names, "valid_from")
    is_mismatch = (F.col("day") > F.col("valid_from")) & ~F.col("frc").eqNullSafe(
        F.col("reported_frc")
    )
    changes = (
        current_df.join(get_reported_road_classes(readings), "location_key")
        .filter(is_mismatch)
        .withColumn("frc", F.col("reported_frc"))
        .groupBy("location_key", *LOCATION_ATTRIBUTES.names)
        .agg(F.min("day").alias("effective_date"), F.count("*").alias("days"))
        .filter(F.col("days") >= min_days)
    )
    changes_with_ids = with_global_row_number(
        changes,
        "change_id",
        ["location_key"],
        after=get_max_key(pending_changes, "change_id"),
    )
    return changes_with_ids.select(*INPUT_TABLES["location_changes"].names)
