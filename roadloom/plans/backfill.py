"""Backfill the lake's history and the warehouse from archived API responses in one batch run."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.feeds.dead_letters import to_dead_letters
from roadloom.feeds.messages import FLOW, INCIDENTS, Feed
from roadloom.feeds.responses import parse_responses, records, select_rejects
from roadloom.functions.times import date_key, utc_date
from roadloom.lake.bronze import with_day_partitions
from roadloom.lake.cities import windows_with_city
from roadloom.lake.flow import flow_windows
from roadloom.lake.incidents import enrich_sightings
from roadloom.lake.layout import BRONZE, DEAD_LETTERS, SILVER, Lake
from roadloom.session import run_concurrently
from roadloom.sources.storage import computed_once
from roadloom.warehouse.facts import FactLoader, new_restatement


@dataclass(frozen=True)
class Backfill:
    """Backfill job configuration. There is no watermark and every window is final, so input must cover whole days."""

    lake: Lake
    points: DataFrame
    boxes: DataFrame
    loader: FactLoader

    def run(self, flow_responses: DataFrame, incident_responses: DataFrame) -> None:
        """Overwrite the days covered by each feed's responses in every layer, so reruns leave counts unchanged."""
        loader = self.loader
        run_concurrently(
            self.lake.spark,
            lambda: self._run_feed(
                FLOW, flow_responses, self._flow_silver, loader.load_flow
            ),
            lambda: self._run_feed(
                INCIDENTS,
                incident_responses,
                self._incident_silver,
                loader.load_incidents,
            ),
        )

    def _flow_silver(self, readings: DataFrame) -> DataFrame:
        return windows_with_city(flow_windows(readings), self.points)

    def _incident_silver(self, sightings: DataFrame) -> DataFrame:
        return enrich_sightings(sightings, self.boxes)

    def _run_feed(
        self,
        feed: Feed,
        responses: DataFrame,
        to_silver: Callable[[DataFrame], DataFrame],
        load_facts: Callable[..., None],
    ) -> None:
        days = [
            day
            for (day,) in responses.select(date_key(utc_date())).distinct().collect()
        ]
        with computed_once(parse_responses(responses, feed), "records") as parsed:
            accepted = records(parsed).withColumn(
                "broker_time", F.timestamp_millis("ingested_at")
            )
            self.lake.replace_history(
                BRONZE[feed.name], with_day_partitions(accepted), days
            )
            self.lake.replace_history(
                DEAD_LETTERS[feed.name], to_dead_letters(select_rejects(parsed)), days
            )
            with computed_once(to_silver(accepted), "silver") as silver:
                self.lake.replace_history(SILVER[feed.name], silver, days)
                load_facts(silver, new_restatement(), restate=True, days=days)
