"""Spatial analyses over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadloom.lake.flow import flow_windows
from roadloom.sources.dataset import Dataset, Source, open_source
from roadloom.spatial import clusters, followers, impact, matching


def incidents_in_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Match each incident to every monitored bounding box that contains it."""
    dataset = open_source(spark, source)
    return matching.find_containing_boxes(
        dataset.read("incident_sightings"), dataset.read("monitored_boxes")
    )


def point_box_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well the incident bounding boxes cover each city's monitored points."""
    dataset = open_source(spark, source)
    return matching.compute_box_coverage(
        dataset.read("monitored_points"), dataset.read("monitored_boxes")
    )


def incidents_within_radius(spark: SparkSession, source: Source) -> DataFrame:
    """Match each incident to every current location within one kilometre."""
    dataset = open_source(spark, source)
    return matching.find_locations_within(
        dataset.read("incident_sightings"), dataset.read("location_versions")
    )


def nearest_location(spark: SparkSession, source: Source) -> DataFrame:
    """Match each incident to its nearest current location within two kilometres, if any."""
    dataset = open_source(spark, source)
    return matching.find_nearest_locations(
        dataset.read("incident_sightings"), dataset.read("location_versions")
    )


def daily_location_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate incidents and delay by day and nearest current location."""
    dataset = open_source(spark, source)
    return matching.daily_incidents_by_location(
        dataset.read("incident_sightings"), dataset.read("location_versions")
    )


def monitoring_blind_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Find grid cells containing incidents that have no monitored point nearby."""
    dataset = open_source(spark, source)
    return matching.find_blind_spots(
        dataset.read("incident_sightings"), dataset.read("monitored_points")
    )


def secondary_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the incidents that appear within 500 metres of each accident and up to one hour after it."""
    return followers.find_secondary_incidents(
        open_source(spark, source).read("incident_sightings")
    )


def incident_flow_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare traffic flow at nearby points before, during and after each incident."""
    dataset = open_source(spark, source)
    return impact.flow_around_incidents(
        dataset.read("incident_sightings"),
        _read_flow_windows(dataset),
        dataset.read("monitored_points"),
    )


def unexplained_congestion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each point's congestion that no reported incident explains."""
    dataset = open_source(spark, source)
    return impact.explain_congestion(
        _read_flow_windows(dataset),
        dataset.read("incident_sightings"),
        dataset.read("monitored_points"),
    )


def closure_cross_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the flow feed's closure flag with the reported road closures at each point."""
    dataset = open_source(spark, source)
    return impact.compare_closures(
        *map(dataset.read, ("flow_readings", "incident_sightings", "monitored_points"))
    )


def congestion_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate congestion between neighbouring points at lags of up to one hour."""
    dataset = open_source(spark, source)
    return impact.compute_lagged_correlations(
        _read_flow_windows(dataset), dataset.read("monitored_points")
    )


def incident_hotspot_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster adjacent grid cells with high incident density into hotspots of arbitrary shape."""
    return clusters.find_hotspots(open_source(spark, source).read("incident_sightings"))


def congestion_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster congestion into traffic jams across neighbouring points and consecutive 15-minute slots."""
    dataset = open_source(spark, source)
    return clusters.cluster_congestion(
        _read_flow_windows(dataset), dataset.read("monitored_points")
    )


def incident_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Track incidents across polls, even when their midpoints move."""
    return clusters.build_incident_tracks(
        open_source(spark, source).read("incident_sightings")
    )


def _read_flow_windows(dataset: Dataset) -> DataFrame:
    return flow_windows(dataset.read("flow_readings"))
