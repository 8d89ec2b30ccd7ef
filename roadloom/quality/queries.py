"""Data quality checks. Checks that persist failing rows write them to `work_dir`."""

from pyspark.sql import DataFrame, SparkSession

from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS
from roadloom.quality import flow, keys, locations
from roadloom.sources.dataset import Source, open_source
from roadloom.sources.storage import resolve_job_folder
from roadloom.sources.versioned import save_table


def check_row_constraints(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Quarantine candidate facts that violate warehouse constraints and return them with their violations."""
    dataset = open_source(spark, source)
    _, rejected = keys.split_valid_and_rejected(
        dataset.read("flow_readings"), dataset.read("incident_sightings")
    )
    quarantined = save_table(
        rejected, f"{resolve_job_folder(spark, work_dir)}/quarantine/candidate_facts"
    )
    return quarantined.select(
        "fact_table", "source_name", "window_start_utc", "broken_rules"
    )


def check_unique_keys(
    spark: SparkSession, source: Source, work_dir: str | None = None
) -> DataFrame:
    """Save unique key violations and return a summary for each check."""
    dataset = open_source(spark, source)
    versions = dataset.read("location_versions")
    checks = {
        "reading": (dataset.read("flow_readings"), ["location_name", "ingested_at"]),
        "sighting": (
            dataset.read("incident_sightings"),
            ["bbox_name", "ingested_at", *INCIDENT_KEY_COLUMNS],
        ),
        "location_version": (versions, ["location_key", "version_number"]),
        "current_location": (versions.filter("is_current"), ["location_key"]),
    }
    conflicts = save_table(
        keys.key_conflicts(checks),
        f"{resolve_job_folder(spark, work_dir)}/key_conflicts",
    )
    return keys.summarize_key_checks(checks, conflicts)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed dates, locations and categories that are missing from the dimensions."""
    tables = (
        "flow_readings",
        "incident_sightings",
        "location_versions",
        "incident_categories",
    )
    return keys.find_missing_dimension_keys(
        *map(open_source(spark, source).read, tables)
    )


def location_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report SCD Type 2 history violations in the location dimension."""
    return locations.find_history_violations(
        open_source(spark, source).read("location_versions")
    )


def location_config_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report drift between the poller's configured points, the location dimension and the readings."""
    tables = ("monitored_points", "location_versions", "flow_readings")
    return locations.detect_configuration_drift(
        *map(open_source(spark, source).read, tables)
    )


def flow_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily flow feed quality metrics for each location."""
    return flow.profile_feed(open_source(spark, source).read("flow_readings"))


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily reading counts across the Bronze, Silver and Gold layers."""
    dataset = open_source(spark, source)
    return flow.reconcile_layers(
        dataset.read("flow_readings"), dataset.read("location_versions")
    )


def watermark_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the late readings that the watermark drops, and how many it would drop with longer delays."""
    return flow.simulate_watermark_drops(
        open_source(spark, source).read("flow_readings")
    )
