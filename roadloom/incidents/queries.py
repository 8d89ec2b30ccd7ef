"""Entry points that build incident reports from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadloom.incidents import reports, snapshots
from roadloom.sources.dataset import Source, open_source


def dedupe_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate to one sighting per incident and 15-minute slot, so overlapping boxes do not double-count."""
    return snapshots.dedupe_sightings(
        open_source(spark, source).read("incident_sightings")
    )


def incident_lifecycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per incident with its first and last seen times, peak impact and ongoing status."""
    return snapshots.build_lifecycles(
        open_source(spark, source).read("incident_sightings")
    )


def incident_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return change events recording when each incident appeared, changed magnitude and cleared."""
    return snapshots.build_change_log(
        open_source(spark, source).read("incident_sightings")
    )


def active_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the incidents that are active in the latest 15-minute slot."""
    dataset = open_source(spark, source)
    return reports.get_active_incidents(
        dataset.read("incident_sightings"), dataset.read("incident_categories")
    )


def incident_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize incident counts, delay and length by category and magnitude."""
    dataset = open_source(spark, source)
    return reports.summarize_by_category_and_magnitude(
        dataset.read("incident_sightings"), dataset.read("incident_categories")
    )


def incident_clearance_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute incident clearance time statistics per category."""
    return reports.compute_clearance_times(
        open_source(spark, source).read("incident_sightings")
    )


def announced_end_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the accuracy of announced end times per category."""
    return reports.compute_end_time_accuracy(
        open_source(spark, source).read("incident_sightings")
    )


def road_number_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize incidents, closures and delay by road number."""
    return reports.compute_road_impact(
        open_source(spark, source).read("incident_sightings")
    )


def box_redundancy_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each bounding box's incidents that other boxes also report."""
    return reports.compute_box_redundancy(
        open_source(spark, source).read("incident_sightings")
    )


def incident_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate incidents by grid cell at three zoom levels."""
    return reports.build_heatmap(open_source(spark, source).read("incident_sightings"))


def approx_distinct_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct incident counts per city, by day and overall."""
    dataset = open_source(spark, source)
    return reports.estimate_distinct_incidents(
        dataset.read("incident_sightings"), dataset.read("monitored_boxes")
    )
