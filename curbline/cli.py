"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit code is 0 on success, 1 if the job fails, and 3 if it ran but a data quality check failed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import astuple
from datetime import datetime
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.jobs import (
    checking,
    compacting,
    dictionary,
    incremental,
    layers,
    marts,
    publishing,
)
from curbline.jobs.bronze import BRONZE_CHECKS, BRONZE_LAYER, Bronze
from curbline.jobs.comparing import compare_tables
from curbline.jobs.load import LoadError, load_file, load_text
from curbline.jobs.refresh import Refresh
from curbline.operators.checks import declare
from curbline.operators.sql_checks import SqlCheck
from curbline.plans import restatements, trips
from curbline.plans.feed import FEED_SCHEMA, MANIFEST_SCHEMA
from curbline.queries.catalogue import QUERIES
from curbline.session import build_session
from curbline.sources.descriptions import Descriptions
from curbline.sources.files import follow_files, read_file
from curbline.sources.literals import create_small_dataframe
from curbline.sources.text_files import TEXT_FORMATS
from curbline.sources.warehouse import BuildError, Warehouse
from curbline.streaming import deliveries, landing
from curbline.streaming.closing import HourlyWindowFinalizer
from curbline.streaming.metrics import MeteredLoad, progress_logged
from curbline.streaming.overdue import OverdueBatchMonitor
from curbline.streaming.recent import HORIZON, RecentDeliveries
from curbline.streaming.running import Runner, wait_for
from curbline.streaming.unmended import DELAY_HOURS, GRACE_HOURS, RejectWatch

log = logging.getLogger("curbline")

JOB_FAILED = 1
CHECK_FAILED = 3


class Commands:
    """Each public method is a subcommand. Returning a failed check report sets the exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def refresh(self) -> checking.CheckReport | None:
        """Load a trip file, rebuild the bronze tables from it and run their checks."""
        options = self.options
        job = Refresh(
            self._warehouse(),
            options.file,
            run_id=options.run_id,
            layer=options.layer,
            quarantine=options.quarantine,
        )
        log.info("to resume this run after a stop, pass --run-id %s", job.run_id)
        if options.stop_after:
            return job.build(options.stop_after)
        return job.run().checks

    def refresh_all(self) -> checking.CheckReport:
        """Rebuild every layer from a trip file, and log the check results and table sizes."""
        options = self.options
        run_id = self.options.run_id or uuid.uuid4().hex
        log.info("to resume this run after a stop, pass --run-id %s", run_id)
        lookups = self._read(options.zones), self._read(options.codes)
        kwargs = {
            "run_id": run_id,
            "layer": options.layer,
            "quarantine": options.quarantine,
        }
        return layers.refresh_all(
            self._warehouse(), options.file, *lookups, **kwargs
        ).checks

    def offer(self) -> publishing.OfferReport:
        """Write, audit and publish a file's bronze tables. SQL check errors block publishing."""
        name = self.options.name
        source_df = self._read(self.options.file)
        try:
            return publishing.offer(
                self._bronze(), name, source_df, *self._sql_checks()
            )
        except publishing.OfferBlocked as error:
            log.error("%s", error)
            return error.report

    def audit(self) -> publishing.OfferReport:
        """Run the pre-publish SQL checks against the currently published tables."""
        return publishing.audit(self._bronze(), *self._sql_checks())

    def withdraw(self) -> None:
        """Roll back the named publish and restore the previous tables."""
        publishing.withdraw(self._bronze(), self.options.name)

    def load(self) -> None:
        """Overwrite a raw table from a trip file, quarantining malformed CSV or JSON records."""
        warehouse = self._warehouse()
        options = self.options
        if options.format in TEXT_FORMATS:
            schema = (
                StructType.fromDDL(options.schema)
                if options.schema
                else trips.FILE_SCHEMA
            )
            report = load_text(
                warehouse, options.file, options.format, schema, options.table
            )
        else:
            report = load_file(warehouse, options.file, options.table)
        print("read {} rows, loaded {}, set {} aside".format(*astuple(report)))

    def bronze(self) -> None:
        """Rebuild the staged, clean and rejected tables from a raw table or any catalog table."""
        bronze = self._bronze()
        bronze.build_from_table(self.options.table)
        bronze.sizes().show(truncate=False)

    def check(self) -> checking.CheckReport:
        """Run the default bronze checks, or the checks declared in a JSON file."""
        path = self.options.checks
        checks = (
            [*map(declare, json.loads(path.read_text()))] if path else BRONZE_CHECKS
        )
        return self._bronze().check(checks)

    def dedupe(self) -> checking.CheckReport:
        """Deduplicate the clean trips by trip id and store the result."""
        bronze = self._bronze()
        return bronze.build_distinct(bronze.clean.read())

    def log_run(self) -> None:
        """Record the staged table's row counts and duplicate keys in the monitoring layer."""
        bronze = self._bronze()
        checking.log_run(bronze.warehouse, self.options.name, bronze.staged.read())

    def append(self) -> None:
        """Append a file's new trips to the bronze tables and update the daily totals."""
        source_df = self._read(self.options.file)
        appended_df = incremental.append_file(
            self._bronze(), source_df, self.options.quarantine
        )
        print(f"appended {appended_df.count()} rows")

    def merge(self) -> None:
        """Merge late-arriving trips and corrections into the bronze tables and daily totals."""
        feed = self._read(self.options.feed)
        incremental.merge_feed(self._bronze(), feed, self.options.quarantine)

    def replay(self) -> None:
        """Move only the rejected trips that the feed has corrected to the clean table."""
        feed = self._read(self.options.feed)
        corrected_df = incremental.replay_rejected(
            self._bronze(), feed, self.options.quarantine
        )
        print(f"moved {corrected_df.count()} trips")

    def backfill(self) -> None:
        """Load or reload one source of the history table."""
        history = incremental.history_table(self._warehouse())
        options = self.options
        incremental.backfill(
            history, options.name, self._read(options.file), options.rescue
        )

    def versions(self) -> None:
        """Rebuild the version history table, with every delivered version of each trip."""
        incremental.build_version_history(
            self._warehouse(), self._read(self.options.feed)
        )

    def as_of(self) -> None:
        """Show point-in-time snapshots of the delivered trips at the given wall-clock times."""
        cutoffs = create_small_dataframe(
            self.spark, zip(self.options.at), "as_of timestamp_ntz"
        )
        self._deliver(
            restatements.get_trips_as_of(self._read(self.options.feed), cutoffs)
        )

    def marts(self) -> None:
        """Rebuild the silver and gold tables from the stored clean table."""
        bronze, options = self._bronze(), self.options
        lookups = self._read(options.zones), self._read(options.codes)
        inputs = marts.MartInputs(bronze.clean.read(), *lookups)
        marts.build_marts(bronze.warehouse, options.only or list(marts.MARTS), inputs)

    def follow_files(self) -> None:
        """Stream trip files into the bronze tables, and track duplicate keys and zone demand."""
        runner = self._runner()
        stream_df = self._follow(self.options.folder, trips.FILE_SCHEMA)
        wait_for(
            *landing.stage_and_split_trips(runner, stream_df, self._bronze()),
            landing.check_unique_keys(runner, stream_df),
            landing.aggregate_zone_demand(
                runner, stream_df, self._read(self.options.zones)
            ),
        )

    def follow_feed(self) -> None:
        """Stream updates to deliveries, current trips, feed health, batches and finalized hours."""
        runner = self._runner()
        feed = self._follow(self.options.feed, FEED_SCHEMA)
        manifests = self._follow(self.options.notices, MANIFEST_SCHEMA)
        wait_for(
            deliveries.dedupe_deliveries(runner, feed),
            deliveries.upsert_trips(runner, feed),
            deliveries.monitor_feed_health(runner, feed),
            deliveries.track_completed_batches(runner, feed, manifests),
            HourlyWindowFinalizer(runner.warehouse).start(runner, self.options.feed),
        )

    def follow_metered(self) -> None:
        """Stream trip files, log micro-batch metrics and reconcile them with the bronze tables."""
        job = MeteredLoad(self._bronze())
        wait_for(
            job.start(
                self._runner(), self._follow(self.options.folder, trips.FILE_SCHEMA)
            )
        )
        job.reconciliation().show(truncate=False)

    def follow_recent(self) -> None:
        """Deduplicate deliveries with bounded state, then reprocess late arrivals."""
        job = RecentDeliveries(self._warehouse(), self.options.horizon)
        wait_for(
            job.start(self._runner(), self._follow(self.options.feed, FEED_SCHEMA))
        )
        print(f"readmitted {job.readmit()} late deliveries")

    def follow_overdue(self) -> None:
        """Alert on each batch that is still incomplete a day after it was first seen."""
        monitor = OverdueBatchMonitor(self._warehouse())
        wait_for(monitor.start(self._runner(), self.options.feed, self.options.notices))

    def follow_rejects(self) -> None:
        """Alert on each rejected trip that gets no valid correction within the grace period."""
        monitor = RejectWatch(self._warehouse(), self.options.grace, self.options.delay)
        wait_for(monitor.start(self._runner(), self.options.feed))

    def describe(self) -> None:
        """Create the layers, apply descriptions from a JSON file and show the data dictionary."""
        warehouse = self._warehouse()
        path = self.options.descriptions
        dictionary.describe(
            warehouse, Descriptions.from_json(path.read_text() if path else "{}")
        )
        dictionary_df = dictionary.build_data_dictionary(warehouse)
        dictionary_df.show(dictionary_df.count(), truncate=False)

    def diff(self) -> None:
        """List the rows added and removed between two tables, counting duplicates."""
        comparison = compare_tables(
            self._warehouse(), self.options.old, self.options.new
        )
        print(f"{comparison.rows_gained} rows gained, {comparison.rows_lost} lost")
        self._deliver(comparison.differences)

    def compact(self) -> None:
        """Compact a table's small files without changing its rows."""
        target_bytes = self.options.megabytes * 2**20
        report = compacting.compact(self._warehouse(), self.options.name, target_bytes)
        print(f"{report.files_before} files became {report.files_after}")

    def superseded(self) -> None:
        """List a table's superseded build and partition directories, which can be deleted."""
        for directory in self._warehouse().table(self.options.name).superseded():
            print(directory)

    def query(self) -> None:
        """Run a job or report on a directory of input files, outside the warehouse."""
        self._deliver(QUERIES[self.options.query](self.spark, self.options.folder))

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()

    def _sql_checks(self) -> tuple[Sequence[SqlCheck], dict[str, DataFrame]]:
        """Return the declared or standard checks and the lookup tables available to them."""
        path = self.options.checks
        lookups = {publishing.ZONES_TABLE: self._read(self.options.zones)}
        if path is None:
            return publishing.STANDARD_CHECKS, lookups
        return [*map(SqlCheck.declare, json.loads(path.read_text()))], lookups

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _bronze(self) -> Bronze:
        return Bronze(self._warehouse(), self.options.layer)

    def _runner(self) -> Runner:
        return Runner(self._warehouse(), self.options.every)

    def _read(self, path: str) -> DataFrame:
        return read_file(self.spark, path)

    def _follow(self, path: str, schema: StructType) -> DataFrame:
        return follow_files(self.spark, path, schema)


_ARGUMENTS = {
    "file": {"help": "a Parquet file of trips, or a folder of such files"},
    "feed": {"help": "a Parquet file or folder of deliveries"},
    "folder": {"help": "the folder with the input files"},
    "name": {},
    "old": {"help": "a table of the warehouse or the catalog"},
    "new": {"help": "a table with the same columns"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "--warehouse": {"required": True, "help": "the root folder of the tables"},
    "--layer": {"default": BRONZE_LAYER, "help": "the layer of the bronze tables"},
    "--table": {
        "default": trips.RAW_TABLE,
        "help": "a raw table, or any table as SQL names it",
    },
    "--format": {"choices": ["parquet", *TEXT_FORMATS], "default": "parquet"},
    "--schema": {
        "help": "the columns of a text file, as 'name type, ...', if not the usual ones"
    },
    "--run-id": {"help": "the id of a stopped run to resume, or of a new one"},
    "--stop-after": {"metavar": "TABLE", "help": "build no table after this one"},
    "--quarantine": {"action": "store_true", "help": "set oversized trips aside"},
    "--rescue": {
        "action": "store_true",
        "help": "keep undeclared columns in extra_columns",
    },
    "--at": {
        "nargs": "+",
        "required": True,
        "type": datetime.fromisoformat,
        "metavar": "TIME",
    },
    "--megabytes": {"type": int, "default": 128, "help": "the size of file to aim at"},
    "--checks": {"type": Path, "help": "a JSON list of check declarations"},
    "--descriptions": {
        "type": Path,
        "help": "a JSON object of layers, tables and columns",
    },
    "--zones": {"required": True, "help": "the Parquet file of zones"},
    "--codes": {"required": True, "help": "the Parquet file of code labels"},
    "--notices": {"required": True, "help": "the folder in which batch notices land"},
    "--only": {"nargs": "+", "choices": list(marts.MARTS), "metavar": "TABLE"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--horizon": {"default": HORIZON, "help": "for how long deliveries are remembered"},
    "--grace": {
        "type": int,
        "default": GRACE_HOURS,
        "help": "hours for a trip to be mended",
    },
    "--delay": {
        "type": int,
        "default": DELAY_HOURS,
        "help": "hours that a delivery may land late",
    },
    "--progress": {
        "action": "store_true",
        "help": "log micro-batches in the monitoring layer",
    },
    "--output": {"help": "write the result to this new Parquet folder"},
}

_COMMANDS: dict[Callable, str] = {
    Commands.refresh: "file --warehouse --layer --run-id --stop-after --quarantine",
    Commands.refresh_all: "file --warehouse --layer --zones --codes --run-id --quarantine",
    Commands.offer: "name file --warehouse --layer --zones --checks",
    Commands.audit: "--warehouse --layer --zones --checks",
    Commands.withdraw: "name --warehouse --layer",
    Commands.load: "file --warehouse --table --format --schema",
    Commands.bronze: "--warehouse --layer --table",
    Commands.check: "--warehouse --layer --checks",
    Commands.dedupe: "--warehouse --layer",
    Commands.log_run: "name --warehouse --layer",
    Commands.append: "file --warehouse --layer --quarantine",
    Commands.merge: "feed --warehouse --layer --quarantine",
    Commands.replay: "feed --warehouse --layer --quarantine",
    Commands.backfill: "name file --warehouse --rescue",
    Commands.versions: "feed --warehouse",
    Commands.as_of: "feed --at --output",
    Commands.marts: "--warehouse --layer --zones --codes --only",
    Commands.follow_files: "folder --warehouse --layer --zones --every --progress",
    Commands.follow_feed: "feed --warehouse --notices --every --progress",
    Commands.follow_metered: "folder --warehouse --layer --every --progress",
    Commands.follow_recent: "feed --warehouse --horizon --every --progress",
    Commands.follow_overdue: "feed --warehouse --notices --every --progress",
    Commands.follow_rejects: "feed --warehouse --grace --delay --every --progress",
    Commands.describe: "--warehouse --descriptions",
    Commands.diff: "old new --warehouse --output",
    Commands.compact: "name --warehouse --megabytes",
    Commands.superseded: "name --warehouse",
    Commands.query: "query folder --output",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, progress=False)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    try:
        with ExitStack() as listeners:
            if options.progress:
                listeners.enter_context(
                    progress_logged(Warehouse(spark, options.warehouse))
                )
            report = options.command(Commands(spark, options))
    except (
        BuildError,
        LoadError,
        LookupError,
        OSError,
        ValueError,
        PySparkException,
    ) as error:
        log.error("%s", error)
        return JOB_FAILED
    if report is None:
        return 0
    report.to_frame(spark).show(len(report.verdicts), truncate=False)
    return 0 if report.passed else CHECK_FAILED
