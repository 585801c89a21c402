"""Command-line interface with one subcommand per job. Results are printed as JSON lines."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.definitions import get_snapshot_queries
from playtally.functions.times import RETENTION_DAYS
from playtally.operators.cleanup import RetentionMode
from playtally.plans import (
    catalog_load,
    deletes,
    in_database,
    nightly,
    playback_load,
    repairs,
)
from playtally.plans.archive import archive_logs, rebuild_playbacks
from playtally.plans.bootstrap import import_snapshot
from playtally.plans.client_totals import correct_day, merge_client_totals
from playtally.plans.erasure import erase_clients
from playtally.plans.ingest import ingest_logs, split_manifests
from playtally.plans.statements import export_statements, monthly_statements
from playtally.plans.summary import run_summary, summary_json
from playtally.session import build_session
from playtally.sources.database import Database
from playtally.sources.feeds import LogFeeds, stream_table
from playtally.sources.objects import ObjectFolder, ObjectStore, ObjectTable
from playtally.sources.snapshot import Snapshot, scan_table
from playtally.sources.tables import empty_dataframe
from playtally.sources.warehouse import Warehouse
from playtally.streaming.bursts import start_segment_bursts
from playtally.streaming.catalog import start_catalog_refresh
from playtally.streaming.charts import start_hourly_chart
from playtally.streaming.failed_starts import start_failed_starts
from playtally.streaming.playbacks import start_playbacks
from playtally.streaming.segment_dedup import start_segment_dedup
from playtally.streaming.segment_load import start_segment_load

CommandHandler = Callable[[SparkSession, Namespace], None]
OptionAdder = Callable[[ArgumentParser], object]

_STREAM_NAMES = ("playbacks", "chart", "alerts", "load", "dedup", "bursts")
_COMMANDS: dict[str, tuple[CommandHandler, tuple[OptionAdder, ...]]] = {}


def _register_command(
    name: str, *options: OptionAdder
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: object) -> OptionAdder:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _path(flag: str, help_text: str) -> OptionAdder:
    return _option(flag, help_text, required=True, metavar="PATH")


def _date_option(flag: str, help_text: str) -> OptionAdder:
    return _option(
        flag, help_text, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _flag_option(flag: str, help_text: str) -> OptionAdder:
    return _option(flag, help_text, action="store_true")


def _add_warehouse_options(parser: ArgumentParser) -> None:
    _path("--warehouse", "the folder of the stored tables")(parser)
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table kept elsewhere",
    )


def _add_document_options(parser: ArgumentParser) -> None:
    _path("--routes", "the Parquet table of channel routes")(parser)
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--object-root", metavar="URI", help="the folder that holds the buckets"
    )
    store_group.add_argument(
        "--object-table", metavar="PATH", help="a Parquet table of the objects"
    )


def _add_stream_source_options(parser: ArgumentParser) -> None:
    _path("--manifests", "where manifest requests are delivered as Parquet")(parser)
    _path("--segments", "where segment requests are delivered as Parquet")(parser)


def _add_database_options(parser: ArgumentParser) -> None:
    _path(
        "--connection", "a JSON file with the JDBC 'url' and any connection properties"
    )(parser)
    parser.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="NAME=TABLE",
        help="a table's own name",
    )
    parser.add_argument(
        "--split-on", metavar="COLUMN", help="a numeric column to split reads on"
    )


def _add_retention_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retention-days", type=int, default=RETENTION_DAYS, metavar="N"
    )
    parser.add_argument(
        "--retention",
        type=RetentionMode,
        choices=RetentionMode,
        default=RetentionMode.EXACT,
    )


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="take a backlog in steps"
    )


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, dict(entry.split("=", 1) for entry in args.table)
    )


def _load_document_sources(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, ObjectStore]:
    routes = scan_table(spark, args.routes, schemas.ROUTES, verify=True)
    if args.object_root:
        return routes, ObjectFolder(args.object_root)
    return routes, ObjectTable(
        scan_table(spark, args.object_table, schemas.OBJECTS, verify=True)
    )


def _open_database_tables(
    spark: SparkSession, args: Namespace
) -> in_database.DatabaseTables:
    properties = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    table_names = dict(entry.split("=", 1) for entry in args.source)
    database = Database(spark, properties.pop("url"), properties)
    return in_database.DatabaseTables(database, **table_names, split_on=args.split_on)


def _print_json(**metrics: object) -> None:
    print(json.dumps(metrics))


def _print_rows(df: DataFrame, order_by: str) -> None:
    for row in df.orderBy(order_by).toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


@_register_command(
    "import", _add_warehouse_options, _path("--snapshot", "the folder to copy from")
)
def _import_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a snapshot's logs, catalog and playbacks."""
    import_snapshot(Snapshot(spark, args.snapshot), _warehouse(spark, args))


@_register_command("import-database", _add_warehouse_options, _add_database_options)
def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a relational database's logs, catalog and playbacks."""
    in_database.import_database(
        _open_database_tables(spark, args), _warehouse(spark, args)
    )


@_register_command("ingest", _add_warehouse_options, _add_stream_source_options)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest log files that haven't been loaded yet."""
    ingest_logs(_warehouse(spark, args), args.manifests, args.segments)


@_register_command(
    "nightly",
    _add_warehouse_options,
    _add_document_options,
    _add_retention_options,
    _date_option("--run-date", "the night to run; it rolls up the day before"),
    _flag_option(
        "--strict", "load all content or none, fail on a bad length, and append"
    ),
    _flag_option("--force", "run even if the day's segments have expired"),
)
def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly job and print its report, even if the run fails."""
    policy = (
        nightly.STRICT if args.strict else replace(nightly.REPEATABLE, force=args.force)
    )
    policy = replace(
        policy, retention=args.retention, retention_days=args.retention_days
    )
    routes, store = _load_document_sources(spark, args)
    run = nightly.NightlyRun(
        _warehouse(spark, args), routes, store, args.run_date, policy
    )
    try:
        run.run_and_report()
    finally:
        if run.report is not None:
            print(run.report.first().report)


@_register_command(
    "catch-up",
    _add_warehouse_options,
    _add_document_options,
    _add_retention_options,
    _date_option("--first", "the first missed run date"),
    _date_option("--last", "the last missed run date"),
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly job for each missed date in order, skipping completed runs."""
    policy = nightly.RunPolicy(
        retention=args.retention, retention_days=args.retention_days
    )
    routes, store = _load_document_sources(spark, args)
    audit = nightly.catch_up(
        _warehouse(spark, args), routes, store, args.first, args.last, policy
    )
    _print_rows(audit, "run_date")


@_register_command(
    "backfill",
    _add_warehouse_options,
    _date_option("--first", "the first day to rebuild"),
    _date_option("--last", "the last day to rebuild"),
    _flag_option("--force", "rebuild even days whose segments have expired"),
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild playbacks for a date range."""
    warehouse = _warehouse(spark, args)
    inputs = (
        warehouse.manifests.read(),
        warehouse.segments.read(),
        warehouse.catalog.read(),
    )
    results = playback_load.backfill(
        *inputs, warehouse.playbacks, args.first, args.last, args.force
    )
    _print_rows(results, "target_date")


@_register_command(
    "expire-segments",
    _add_warehouse_options,
    _add_retention_options,
    _date_option("--run-date", "today's date"),
)
def _expire_segments(spark: SparkSession, args: Namespace) -> None:
    """Delete segments that are past the retention period."""
    segments_table = _warehouse(spark, args).segments
    deleted_count = deletes.expire_segments(
        segments_table, args.run_date, args.retention_days, args.retention
    )
    _print_json(segments_deleted=deleted_count)


@_register_command(
    "delete-orphans", _add_warehouse_options, _date_option("--day", "the day to clean")
)
def _delete_orphans(spark: SparkSession, args: Namespace) -> None:
    """Delete a day's manifests that have no matching segment."""
    warehouse = _warehouse(spark, args)
    result = deletes.delete_orphans(
        warehouse.manifests, warehouse.segments.read(), args.day
    )
    _print_json(manifests_found=result.found, manifests_deleted=result.deleted)


@_register_command(
    "validate",
    _add_warehouse_options,
    _path("--routes", "the Parquet table of channel routes"),
)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the manifest log into valid and invalid rows."""
    warehouse = _warehouse(spark, args)
    routes = scan_table(spark, args.routes, schemas.ROUTES, verify=True)
    valid_table, invalid_table = split_manifests(
        warehouse, warehouse.manifests.read(), routes
    )
    _print_json(usable=valid_table.read().count(), faulty=invalid_table.read().count())


@_register_command(
    "refresh-catalog",
    _add_warehouse_options,
    _add_document_options,
    _flag_option("--strict", "load all missing content or none"),
)
def _refresh_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load requested content that is missing from the catalog."""
    warehouse = _warehouse(spark, args)
    on_error = (
        catalog_load.OnError.ABORT if args.strict else catalog_load.OnError.QUARANTINE
    )
    result = catalog_load.refresh_catalog(
        warehouse,
        warehouse.manifests.read(),
        *_load_document_sources(spark, args),
        on_error,
    )
    _print_json(
        missing=result.sought,
        loaded=result.loaded,
        rejects=result.rejects,
        error=result.error,
    )


@_register_command("upsert-catalog", _add_warehouse_options, _add_document_options)
def _upsert_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert the current documents into the catalog."""
    warehouse = _warehouse(spark, args)
    manifests = warehouse.manifests.read()
    actions = catalog_load.upsert_catalog(
        warehouse, manifests, *_load_document_sources(spark, args)
    )
    _print_json(**dict(actions.groupBy("action").count().collect()))


@_register_command("repair-metadata", _add_warehouse_options)
def _repair_metadata(spark: SparkSession, args: Namespace) -> None:
    """Backfill metadata for playbacks written before their content was added to the catalog."""
    warehouse = _warehouse(spark, args)
    _print_json(
        repaired=repairs.repair_metadata(warehouse.playbacks, warehouse.catalog.read())
    )


@_register_command("repair-reruns", _add_warehouse_options)
def _repair_reruns(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate days that were appended more than once, and list duplicated and skipped days."""
    daily_loads = repairs.repair_reruns(_warehouse(spark, args).playbacks)
    _print_rows(daily_loads.filter("loads != 1"), "event_date")


@_register_command(
    "merge-totals",
    _add_warehouse_options,
    _option(
        "--day",
        "the one stored day to merge",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    ),
)
def _merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge the playbacks of one stored day, or all days, into the client lifetime totals."""
    warehouse = _warehouse(spark, args)
    playbacks = warehouse.playbacks.read(args.day and [(args.day,)])
    _print_json(merged=merge_client_totals(warehouse, playbacks, args.day))


@_register_command(
    "correct-day",
    _add_warehouse_options,
    _date_option("--day", "the stored day to correct"),
    _option(
        "--playbacks",
        "its new rows as Parquet; without, it is withdrawn",
        metavar="PATH",
    ),
)
def _correct_day(spark: SparkSession, args: Namespace) -> None:
    """Replace or delete a day's playbacks, and correct the client lifetime totals."""
    playbacks = empty_dataframe(spark, schemas.PLAYBACKS)
    if args.playbacks:
        playbacks = scan_table(spark, args.playbacks, schemas.PLAYBACKS, verify=True)
    _print_json(
        totals_changed=correct_day(_warehouse(spark, args), args.day, playbacks)
    )


@_register_command(
    "erase-clients",
    _add_warehouse_options,
    _path("--clients", "a Parquet table of client_id"),
)
def _erase_clients(spark: SparkSession, args: Namespace) -> None:
    """Erase clients from the logs, archive, totals and playbacks, preserving watch time."""
    clients = scan_table(
        spark, args.clients, schemas.build_schema("client_id"), verify=True
    )
    erased_counts = erase_clients(_warehouse(spark, args), clients)
    _print_json(
        **dict(erased_counts.groupBy("table_name").sum("rows_erased").collect())
    )


@_register_command(
    "archive",
    _add_warehouse_options,
    _date_option("--run-date", "today's date"),
    _option(
        "--retention-days",
        "days to keep",
        type=int,
        default=RETENTION_DAYS,
        metavar="N",
    ),
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive manifest and segment logs that are past the retention period."""
    _print_json(
        **archive_logs(_warehouse(spark, args), args.run_date, args.retention_days)
    )


@_register_command(
    "rebuild-day",
    _add_warehouse_options,
    _date_option("--day", "the day to rebuild"),
    _path("--output", "a new folder for its playbacks"),
)
def _rebuild_day(spark: SparkSession, args: Namespace) -> None:
    """Rebuild an archived day's playbacks from the archive and remaining logs, as Parquet."""
    warehouse = _warehouse(spark, args)
    rebuild_playbacks(warehouse, warehouse.catalog.read(), args.day).write.parquet(
        args.output
    )


@_register_command(
    "export-statements",
    _add_warehouse_options,
    _path("--output", "the folder to export to"),
)
def _export_statements(spark: SparkSession, args: Namespace) -> None:
    """Export each channel's monthly statements as CSV."""
    export_statements(
        monthly_statements(_warehouse(spark, args).playbacks.read()), args.output
    )


@_register_command(
    "load-database",
    _add_database_options,
    _date_option("--day", "the day to roll up"),
    _flag_option("--strict", "fail on a segment length that is no integer"),
)
def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Append a day's playbacks to the relational database that holds the logs."""
    written_count = in_database.load_playbacks(
        _open_database_tables(spark, args), args.day, args.strict
    )
    _print_json(playbacks_written=written_count)


@_register_command(
    "nightly-database",
    _add_database_options,
    _add_document_options,
    _date_option("--run-date", "the night to run; it rolls up the day before"),
    _flag_option("--strict", "load all content or none, and fail on a bad length"),
)
def _run_nightly_database(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly job against a relational database and print its report."""
    tables = _open_database_tables(spark, args)
    result = in_database.run_night(
        tables, *_load_document_sources(spark, args), args.run_date, args.strict
    )
    summary = run_summary(spark, result, tables.sizes(), list_ids=args.strict)
    print(summary_json(summary, result).first().report)


@_register_command(
    "stream",
    _option("job", "what to keep current", choices=_STREAM_NAMES),
    _add_warehouse_options,
    _add_stream_source_options,
    _add_trigger_options,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming logs."""
    warehouse = _warehouse(spark, args)
    feeds = LogFeeds(spark, args.manifests, args.segments, args.files_per_batch)
    manifests = feeds.manifests
    segments = feeds.segments
    read_catalog = warehouse.catalog.read
    match args.job:
        case "playbacks":
            query = start_playbacks(
                warehouse, manifests, segments, read_catalog, args.every
            )
        case "chart":
            query = start_hourly_chart(warehouse, manifests, read_catalog, args.every)
        case "alerts":
            query = start_failed_starts(warehouse, manifests, segments, args.every)
        case "load":
            query = start_segment_load(warehouse, segments, args.every)
        case "dedup":
            query = start_segment_dedup(warehouse, segments, args.every)
        case _:
            query = start_segment_bursts(warehouse, segments, args.every)
    query.awaitTermination()


@_register_command(
    "stream-catalog",
    _add_warehouse_options,
    _add_document_options,
    _path("--manifests", "where manifest requests are delivered as Parquet"),
    _add_trigger_options,
)
def _stream_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load missing content into the catalog as manifest requests arrive."""
    warehouse = _warehouse(spark, args)
    manifests = stream_table(
        spark, args.manifests, schemas.MANIFESTS, args.files_per_batch
    )
    query = start_catalog_refresh(
        warehouse, manifests, *_load_document_sources(spark, args), args.every
    )
    query.awaitTermination()


@_register_command(
    "query",
    _option(
        "name",
        "one of %(choices)s",
        choices=sorted(get_snapshot_queries()),
        metavar="NAME",
    ),
    _path("--snapshot", "the snapshot or warehouse folder to read"),
    _path("--output", "a new folder for the result"),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, model or dry run on a snapshot and write the result as Parquet."""
    get_snapshot_queries()[args.name](spark, args.snapshot).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the subcommand in the active Spark session, or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
