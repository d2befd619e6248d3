"""Command-line interface. Run `python -m tillhouse`, or pass `__main__.py` to `spark-submit`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.plans.cleaning.quarantine import REJECTED_RECORDS_TABLE
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import integrity
from tillhouse.plans.warehouse.audit import BatchOutcome
from tillhouse.plans.warehouse.backlog import load_backlog
from tillhouse.plans.warehouse.drops import TESTING_AREA, load_drop
from tillhouse.plans.warehouse.incremental import catch_up
from tillhouse.plans.warehouse.progress import LoadPreconditionError, LoadProgress
from tillhouse.plans.warehouse.repair import repair_unknown_members
from tillhouse.plans.warehouse.reports import REPORTS, publish_reports
from tillhouse.plans.warehouse.schema import FACT, create_warehouse
from tillhouse.session import build_session
from tillhouse.sources.csv_folder import BrokenFile
from tillhouse.sources.load_types import LoadType
from tillhouse.sources.lookups import NAME_DICTIONARY_SCHEMA
from tillhouse.sources.staging import LANDING_FILES, Staging
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore
from tillhouse.streaming.jobs import STATE_PARTITIONS, STATEFUL_STREAMS, STREAMS

log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when stored rows violate a constraint or invariant."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (BrokenFile, CheckFailed, FileNotFoundError, LoadPreconditionError) as error:
        log.error("%s", error)
        return 1
    return 0


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create an empty star, in place of an existing one. Both logs keep their history."""
    create_warehouse(TableStore(spark, options.location))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Stage, clean and load one folder of CSV files."""
    names_df = options.names and spark.read.csv(
        options.names, NAME_DICTIONARY_SCHEMA, header=True
    )
    report = load_drop(
        spark,
        options.folder,
        options.type,
        options.run_time,
        options.location,
        options=_load_options(spark, options, afresh=options.type == LoadType.INITIAL),
        name_dictionary=names_df,
        skip_broken=options.skip_broken,
    )
    if report.outcome:
        _log_outcome(report.outcome)
    if options.type == LoadType.TESTING:
        rejected_df = TableStore(spark, f"{options.location}/{TESTING_AREA}").read(
            REJECTED_RECORDS_TABLE
        )
        summary_df = rejected_df.groupBy("table_name", "error_reason").count()
        summary_df.orderBy("table_name", "error_reason").show(100, truncate=False)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load all batches of a folder of staged Parquet tables that the warehouse lacks."""
    staging = Staging.from_folder(spark, options.folder)
    store = TableStore(spark, options.location)
    for outcome in catch_up(store, staging, _load_options(spark, options)):
        _log_outcome(outcome)


def _backlog(spark: SparkSession, options: Namespace) -> None:
    """Load all incremental drops of a folder's table of landed files in one run."""
    staging = Staging.from_folder(spark, options.folder)
    outcome = load_backlog(
        _open_existing_store(spark, options),
        staging.table(LANDING_FILES),
        options.run_time,
        _load_options(spark, options),
        name_dictionary=staging.name_dictionary,
    )
    _log_outcome(outcome)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Move sales from unknown members to master data that has arrived since."""
    log.info(
        repair_unknown_members(
            _open_existing_store(spark, options), options.run_time
        ).message
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from Parquet files as they arrive in a folder."""
    store = TableStore(spark, options.location)
    kwargs = {}
    if options.name in STATEFUL_STREAMS:
        kwargs["state_partitions"] = options.state_partitions
    elif options.name == "warehouse":
        kwargs["options"] = _load_options(spark, options)
    STREAMS[options.name](
        options.folder, store, options.every, **kwargs
    ).awaitTermination()


def _check(spark: SparkSession, options: Namespace) -> None:
    """List the constraints and invariants that stored rows break, and fail if there are any."""
    store = _open_existing_store(spark, options)
    checks_df = integrity.check_constraints(store).unionByName(
        integrity.check_invariants(store)
    )
    violations_df = materialize(checks_df.filter("violations > 0"))
    _write_or_show(violations_df, options)
    if not violations_df.isEmpty():
        raise CheckFailed(f"{violations_df.count()} rules are broken")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a sales report over the stored warehouse."""
    _write_or_show(REPORTS[options.name](_open_existing_store(spark, options)), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Store the four sales analyses as tables of the warehouse, in place of earlier ones."""
    publish_reports(_open_existing_store(spark, options))


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    _open_existing_store(spark, options).create_views()
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the library's queries over a folder of staged Parquet tables."""
    _write_or_show(QUERIES[options.name](spark, options.folder), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table as evenly sized files, and print the folders that are no longer used."""
    store = _open_existing_store(spark, options)
    # Retrying an unfinished run requires the directories of the previous snapshot.
    LoadProgress.of(store).require_finished()
    store.compact(options.table)
    print(*store.unused_folders(), sep="\n")


def _load_options(
    spark: SparkSession, options: Namespace, afresh: bool = False
) -> LoadOptions:
    """Apply CLI flag overrides to the last run's options, or to the defaults if `afresh`."""
    overrides = {
        option.name: getattr(options, option.name) for option in fields(LoadOptions)
    }
    base = (
        DEFAULT_OPTIONS
        if afresh
        else LoadOptions.of(TableStore(spark, options.location))
    )
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _log_outcome(outcome: BatchOutcome) -> None:
    template = "batch %d of %s: %s (%d stored tickets absent)"
    log.info(template, *outcome.batch, outcome.message, outcome.absent_tickets)


def _open_existing_store(spark: SparkSession, options: Namespace) -> TableStore:
    store = TableStore(spark, options.location)
    if not store.tables:
        raise FileNotFoundError(f"there are no tables at {options.location}")
    return store


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Build and query a retail star schema."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    store_args = ArgumentParser(add_help=False)
    store_args.add_argument("location", help="the folder of the stored tables")
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument("folder", help="the folder of the input")
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )
    run_time_args = ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the local time that names the run, by default now; give it again to retry the run",
    )
    load_args = ArgumentParser(add_help=False, parents=[store_args, source_args])
    for option in fields(LoadOptions):
        flag = f"--{option.name.replace('_', '-')}"
        load_args.add_argument(
            flag, action=BooleanOptionalAction, help=option.metadata["purpose"]
        )

    def register(
        name: str, func: Callable[..., None], *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = func.__doc__
        subparser = commands.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=func)
        return subparser

    register("create", _create, store_args)
    load_parser = register("load", _load, load_args, run_time_args)
    load_parser.add_argument(
        "--type",
        required=True,
        choices=list(LoadType),
        help="f: first, i: incremental, t: testing",
    )
    load_parser.add_argument(
        "--names", help="a CSV name dictionary: entry_no, name_key, gender"
    )
    load_parser.add_argument(
        "--skip-broken", action="store_true", help="treat broken files as absent"
    )
    register("catch-up", _catch_up, load_args)
    register("backlog", _backlog, load_args, run_time_args)
    register("repair", _repair, store_args, run_time_args)
    stream_parser = register("stream", _stream, load_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help=f"for {' and '.join(STATEFUL_STREAMS)}; fixed by a stream's first start",
    )
    register("publish", _publish, store_args)
    register("check", _check, store_args, output_args)
    register("report", _report, store_args, output_args).add_argument(
        "name", choices=REPORTS
    )
    register("sql", _sql, store_args, output_args).add_argument("statement")
    query_parser = register("query", _query, source_args, output_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    register("compact", _compact, store_args).add_argument("--table", default=FACT)
    return parser
