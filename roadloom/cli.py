"""Command-line interface with one subcommand per operational job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadloom import catalog
from roadloom.feeds.dead_letters import replay_dead_letters
from roadloom.feeds.messages import DEAD_LETTER_TOPIC, FEEDS
from roadloom.feeds.publisher import start_publishing
from roadloom.lake.compaction import compact_bronze
from roadloom.lake.dataset import DateRange, LakeDataset
from roadloom.lake.layout import BRONZE, Lake
from roadloom.plans.backfill import Backfill
from roadloom.plans.medallion import MedallionJob
from roadloom.plans.reprocess import rebuild_silver, restate_gold
from roadloom.session import build_session
from roadloom.sources.avro import avro_schema
from roadloom.sources.brokers import Broker, FolderBroker, KafkaBroker, kafka_options
from roadloom.sources.dataset import Dataset
from roadloom.sources.storage import Folder
from roadloom.sources.versioned import save_table
from roadloom.streaming.runner import (
    LIVE_INTERVAL,
    WATERMARK,
    LateDataListener,
    await_queries,
)
from roadloom.warehouse import maintenance
from roadloom.warehouse.bootstrap import bootstrap
from roadloom.warehouse.calendar import Calendar
from roadloom.warehouse.database import SETTINGS_PREFIX, DatabaseWarehouse
from roadloom.warehouse.facts import FactLoader
from roadloom.warehouse.integrity import integrity_findings
from roadloom.warehouse.model import DIM_DATE, FACTS
from roadloom.warehouse.seeds import Network
from roadloom.warehouse.stores import ParquetWarehouse, Warehouse, register_views

_KAFKA_SCHEME = "kafka://"

_OPTIONS = {
    "name": {"help": "the query, as shown by `list`"},
    "statement": {"help": "a Spark SQL query over the dimension and fact tables"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are printed"
    },
    "--work-dir": {
        "help": "where a job keeps its outputs and progress; default: scratch space"
    },
    "--from-lake": {
        "help": "take readings and sightings from this lake's Bronze instead of from --data"
    },
    "--every": {"help": "keep a streaming monitor running, with a batch this often"},
    "--broker": {
        "required": True,
        "help": f"{_KAFKA_SCHEME}HOST:PORT, or a folder of messages",
    },
    "--lake": {
        "required": True,
        "help": "root folder of the lake and of the checkpoints",
    },
    "--warehouse": {
        "help": f"folder of a Parquet warehouse; for a database set {SETTINGS_PREFIX}url instead"
    },
    "--network": {
        "help": "folder of the tables that describe the road network; default: Cairo and Alexandria"
    },
    "--calendar-until": {
        "type": date.fromisoformat,
        "help": "last day of the calendar; default: the end of next year",
    },
    "--interval": {
        "default": LIVE_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "take in what is there, then stop"},
    "--watermark": {
        "default": WATERMARK,
        "help": "how long windows wait for late readings (default: %(default)s)",
    },
    "--starting-offsets": {
        "default": KafkaBroker.starting_offsets,
        "help": "where a first Kafka subscription starts",
    },
    "--max-rows-per-batch": {
        "type": int,
        "help": "upper bound on the messages in one batch",
    },
    "--schema-ids": {
        "type": int,
        "nargs": len(FEEDS),
        "default": [feed.schema_id for feed in FEEDS],
        "help": "the ids under which the flow and the incident schema are registered",
    },
    "--catchment-m": {
        "type": float,
        "help": "key incidents to the nearest location within this many metres",
    },
    "--first-day": {"type": date.fromisoformat, "help": "first day of Bronze to read"},
    "--last-day": {"type": date.fromisoformat, "help": "last day of Bronze to read"},
    "--since": {
        "type": date.fromisoformat,
        "help": "first day to compact; default: all days",
    },
    "--quarantine": {"help": "folder for the location edits that are left out"},
}


@dataclass
class Context:
    """Resources configured by the CLI options, initialized lazily."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"roadloom {self.options.command}")

    @cached_property
    def data(self) -> Dataset:
        if lake_path := getattr(self.options, "from_lake", None):
            if not Folder(self.spark, lake_path).exists():
                raise SystemExit(f"there is no lake at {lake_path}")
            return LakeDataset(
                self.spark, self.options.data, Lake(self.spark, lake_path), self.days
            )
        if self.days != DateRange():
            raise SystemExit("--first-day and --last-day need --from-lake")
        return Dataset(self.spark, self.options.data)

    @property
    def days(self) -> DateRange:
        return DateRange(
            getattr(self.options, "first_day", None),
            getattr(self.options, "last_day", None),
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(
            last_day=getattr(self.options, "calendar_until", None)
            or date(date.today().year + 1, 12, 31)
        )

    @cached_property
    def network(self) -> Network:
        if self.options.network:
            return Network.from_dataset(Dataset(self.spark, self.options.network))
        return Network.cairo_and_alexandria(self.spark, self.calendar)

    @cached_property
    def broker(self) -> Broker:
        address = self.options.broker
        max_rows = self.options.max_rows_per_batch
        if not address.startswith(_KAFKA_SCHEME):
            return FolderBroker(self.spark, address, max_rows)
        starting_offsets = getattr(
            self.options, "starting_offsets", KafkaBroker.starting_offsets
        )
        servers = address.removeprefix(_KAFKA_SCHEME)
        options = kafka_options(self.spark)
        return KafkaBroker(
            self.spark,
            servers,
            starting_offsets,
            max_rows_per_batch=max_rows,
            options=options,
        )

    @cached_property
    def optional_warehouse(self) -> Warehouse | None:
        path = self.options.warehouse
        return (
            ParquetWarehouse(self.spark, path)
            if path
            else DatabaseWarehouse.from_settings(self.spark)
        )

    @property
    def named_warehouse(self) -> Warehouse:
        if not self.optional_warehouse:
            raise SystemExit(f"give --warehouse or set {SETTINGS_PREFIX}url")
        return self.optional_warehouse

    @cached_property
    def warehouse(self) -> Warehouse:
        # With an empty date dimension, every fact row would be rejected.
        if self.named_warehouse.read(DIM_DATE).isEmpty():
            raise SystemExit("the warehouse has not been set up; run `bootstrap` first")
        return self.named_warehouse

    @property
    def loader(self) -> FactLoader:
        catchment_m = getattr(self.options, "catchment_m", None)
        return FactLoader(
            self.warehouse, f"{self.lake.root}/quarantine", catchment_m=catchment_m
        )

    @property
    def interval(self) -> str | None:
        return None if self.options.once else self.options.interval

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)


def _list(context: Context) -> None:
    """List the named queries."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _schemas(context: Context) -> None:
    """Print the Avro schema of each feed's topic."""
    for feed in FEEDS:
        print(feed.topic, avro_schema(feed.name, feed.record))


def _query(context: Context) -> None:
    """Run a named query."""
    query = catalog.get_all_queries().get(context.options.name)
    if not query:
        raise SystemExit(f"there is no query named {context.options.name}")
    optional_args = {
        "work_dir": context.options.work_dir,
        "interval": context.options.every,
    }
    query_kwargs = {name: value for name, value in optional_args.items() if value}
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{context.options.name} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    context.deliver(query(context.spark, context.data, **query_kwargs))


def _sql(context: Context) -> None:
    """Run SQL on the star schema."""
    register_views(context.warehouse)
    context.deliver(context.spark.sql(context.options.statement))


def _bootstrap(context: Context) -> bool:
    """Create the star schema and populate its dimensions."""
    return bool(bootstrap(context.named_warehouse, context.network, context.calendar))


def _publish(context: Context) -> None:
    """Publish API responses to their topics as they are stored."""
    queries = []
    for feed, schema_id, table in zip(
        FEEDS, context.options.schema_ids, ("flow_responses", "incident_responses")
    ):
        registered_feed = replace(feed, schema_id=schema_id)
        progress = context.lake.progress(f"publish_{feed.name}", context.interval)
        queries.append(
            start_publishing(
                context.data.stream(table), registered_feed, context.broker, progress
            )
        )
    await_queries(*queries)


def _stream(context: Context) -> None:
    """Stream the feeds into Bronze, Silver and, if a warehouse is configured, Gold."""
    points = context.network.monitored_points
    boxes = context.network.monitored_boxes
    loader = context.loader if context.optional_warehouse else None
    job = MedallionJob(
        context.lake,
        points,
        boxes,
        loader,
        context.interval,
        watermark=context.options.watermark,
    )
    late_data_listener = LateDataListener()
    context.spark.streams.addListener(late_data_listener)
    try:
        job.run(context.broker)
    finally:
        context.spark.streams.removeListener(late_data_listener)


def _backfill(context: Context) -> None:
    """Load archived API responses into the lake's history and the warehouse."""
    job = Backfill(
        context.lake,
        context.network.monitored_points,
        context.network.monitored_boxes,
        context.loader,
    )
    job.run(
        context.data.read("flow_responses"), context.data.read("incident_responses")
    )


def _rebuild_silver(context: Context) -> None:
    """Recompute Silver's history from all of Bronze, including late-arriving readings."""
    rebuild_silver(
        context.lake, context.network.monitored_points, context.network.monitored_boxes
    )


def _restate_gold(context: Context) -> None:
    """Recompute facts from Bronze for a date range and overwrite the stored rows."""
    points = context.network.monitored_points
    boxes = context.network.monitored_boxes
    job = MedallionJob(
        context.lake, points, boxes, context.loader, watermark=context.options.watermark
    )
    restate_gold(job, context.days)


def _repair_gold(context: Context) -> None:
    """Backfill missing foreign keys and recover quarantined facts after new dimension rows arrive."""
    for table in FACTS:
        context.loader.repair_keys(table)
        context.loader.recover(table)


def _compact(context: Context) -> None:
    """Compact small files in the Bronze tables."""
    for table in BRONZE.values():
        compact_bronze(context.lake, table, context.options.since)


def _compact_facts(context: Context) -> None:
    """Compact small files in a Parquet warehouse's fact tables and list the unused folders."""
    if not isinstance(context.warehouse, ParquetWarehouse):
        raise SystemExit("a database looks after its own storage")
    for table in FACTS:
        context.warehouse.compact(table)
        for folder in context.warehouse.unused_folders(table):
            print(folder)


def _replay(context: Context) -> None:
    """Republish dead-letter messages that contain valid records."""
    replay_log = replay_dead_letters(
        context.broker.read(DEAD_LETTER_TOPIC),
        context.broker,
        f"{context.lake.root}/replayed",
    )
    replay_log.groupBy("outcome").count().show()


def _update_dimensions(context: Context) -> None:
    """Update the dimensions with location changes, new categories and calendar periods."""
    data, warehouse = context.data, context.warehouse
    maintenance.update_calendar(warehouse, data.read("calendar_periods"))
    maintenance.extend_categories(warehouse, data.read("incident_sightings"))
    stale_changes = maintenance.edit_locations(warehouse, data.read("location_changes"))
    if context.options.quarantine:
        save_table(stale_changes, context.options.quarantine)
    print(
        f"{stale_changes.count()} location edits were not newer than the stored version and were left out"
    )


def _check(context: Context) -> bool:
    """Run integrity checks on the warehouse; exit with status 1 if any fail."""
    violations = integrity_findings(context.warehouse).collect()
    for violation in violations:
        print(*violation)
    return bool(violations)


_BROKER_OPTIONS = ("--broker", "--max-rows-per-batch")
_SCHEDULE_OPTIONS = ("--interval", "--once")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_INPUT_OPTIONS = ("--data", "--from-lake", *_DATE_RANGE_OPTIONS)
_LAYER_OPTIONS = ("--lake", "--warehouse", "--network", "--catchment-m")
_COMMANDS = {
    "list": (_list, ()),
    "schemas": (_schemas, ()),
    "query": (_query, ("name", *_INPUT_OPTIONS, "--work-dir", "--every", "--output")),
    "sql": (_sql, ("statement", "--warehouse", "--output")),
    "bootstrap": (_bootstrap, ("--warehouse", "--network", "--calendar-until")),
    "publish": (
        _publish,
        ("--data", "--lake", *_BROKER_OPTIONS, *_SCHEDULE_OPTIONS, "--schema-ids"),
    ),
    "stream": (
        _stream,
        (
            *_LAYER_OPTIONS,
            *_BROKER_OPTIONS,
            *_SCHEDULE_OPTIONS,
            "--starting-offsets",
            "--watermark",
        ),
    ),
    "backfill": (_backfill, ("--data", *_LAYER_OPTIONS)),
    "rebuild-silver": (_rebuild_silver, ("--lake", "--network")),
    "restate-gold": (
        _restate_gold,
        (*_LAYER_OPTIONS, *_DATE_RANGE_OPTIONS, "--watermark"),
    ),
    "repair-gold": (_repair_gold, ("--lake", "--warehouse")),
    "compact": (_compact, ("--lake", "--since")),
    "compact-facts": (_compact_facts, ("--warehouse",)),
    "replay-dead-letters": (_replay, ("--lake", *_BROKER_OPTIONS)),
    "update-dimensions": (
        _update_dimensions,
        (*_INPUT_OPTIONS, "--warehouse", "--quarantine"),
    ),
    "check": (_check, ("--warehouse",)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="roadloom", description="Road-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    has_errors = options.run(Context(options))
    return 1 if has_errors else 0
