"""DuckDB SQL that computes the control totals of the end-to-end jobs."""

from roadloom.feeds.sql import FLOW_RECORDS, INCIDENT_RECORDS
from roadloom.lake.sql import ENRICHED, silver_flow
from roadloom.sql import READINGS, SIGHTINGS, readings_cte, sightings_cte, statement
from roadloom.warehouse.sql import FLOW_CTES, INCIDENT_CTES, flow_facts

_ALL_FACTS = """
facts(fact_table, date_key, location_sk, amount, is_closed, is_finite) AS (
    SELECT 'fact_traffic_flow', date_key, location_sk, sample_count::INT, road_closed_flag,
           isfinite(avg_congestion_ratio) AND isfinite(avg_confidence) FROM flow_facts
    UNION ALL SELECT 'fact_incidents', date_key, location_sk, delay_seconds, is_road_closure,
                     isfinite(coalesce(lat, 0)) AND isfinite(coalesce(lon, 0)) FROM incident_facts)"""

WAREHOUSE_DATABASE_LOAD = statement(
    READINGS,
    SIGHTINGS,
    *FLOW_CTES,
    *INCIDENT_CTES,
    _ALL_FACTS,
    """
SELECT fact_table, date_key, count(*) AS row_count, count(location_sk) AS located_rows,
       count(DISTINCT location_sk) AS locations, sum(amount)::BIGINT AS control_total
FROM facts WHERE is_finite GROUP BY ALL""",
)

RESPONSE_BACKFILL_TO_GOLD = statement(
    FLOW_RECORDS,
    INCIDENT_RECORDS,
    "valid_flow AS MATERIALIZED (FROM flow_records)",
    "valid_incidents AS MATERIALIZED (SELECT *, epoch_ms(ingested_at) AS broker_time FROM incident_records)",
    readings_cte("valid_flow"),
    sightings_cte("valid_incidents"),
    *INCIDENT_CTES,
    ENRICHED,
    silver_flow(),
    flow_facts("true"),
    _ALL_FACTS,
    """
SELECT fact_table, date_key, location_sk, count(*) AS row_count, sum(amount)::BIGINT AS control_total,
       count(*) FILTER (is_closed) AS closed_rows
FROM facts GROUP BY ALL""",
)
