"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage
from tallyhouse.dictionary.export import export_dictionary
from tallyhouse.plans.archive import archive_snapshots
from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.quarantine import load_with_quarantine
from tallyhouse.plans.retention import Deleter, Fate, not_dated, purge
from tallyhouse.plans.sync import Status, Sync, utc_now
from tallyhouse.plans.vacuum import find_unreferenced_files
from tallyhouse.registry import discover_queries
from tallyhouse.schemas import CATALOG_SCHEMA, ENTITY_TABLES, SYNCED_TABLES, entity
from tallyhouse.session import build_session
from tallyhouse.sources.bucket import Bucket
from tallyhouse.sources.catalog import filter_by_database, read_session_catalog
from tallyhouse.warehouse.base import Warehouse
from tallyhouse.warehouse.jdbc import JdbcWarehouse
from tallyhouse.warehouse.loading import load_log
from tallyhouse.warehouse.namespace import CatalogWarehouse
from tallyhouse.warehouse.parquet import ParquetWarehouse
from tallyhouse.warehouse.table import ParquetTable

# Read database credentials from environment variables so they never appear in the process list.
_CREDENTIAL_VARIABLES = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}


class CommandResult(NamedTuple):
    """A command's output message, optional result rows and exit code."""

    message: str
    rows: DataFrame | None = None
    exit_code: int = 0


def main(argv: Sequence[str] | None = None) -> int:
    options = parse(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = options.command(build_session(), options)
    print(result.message)
    if result.rows is not None:
        result.rows.show(n=40, truncate=80)
    return result.exit_code


def execute(spark: SparkSession, argv: Sequence[str]) -> CommandResult:
    """Run a command in an existing Spark session and return its result without printing it."""
    options = parse(argv)
    return options.command(spark, options)


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    table_names = [spec.name for spec in ENTITY_TABLES]
    bucket_args = argparse.ArgumentParser(add_help=False)
    bucket_args.add_argument(
        "--bucket", required=True, help="root of the snapshot folders"
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="a folder, or a JDBC URL"
    )
    warehouse_args.add_argument(
        "--in-catalog",
        action="store_true",
        help="keep the folder's tables in the metastore",
    )
    warehouse_args.add_argument(
        "--namespace", default="finance", help="database schema or metastore namespace"
    )
    warehouse_args.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        default=[spec.name for spec in SYNCED_TABLES],
    )

    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=_parse_utc_time,
        help="ISO format, in UTC unless it has an offset; default now",
    )

    deleter_args = argparse.ArgumentParser(add_help=False)
    deleter_args.add_argument(
        "--deleter",
        type=_resolve_function,
        metavar="MODULE:FUNCTION",
        help="without it nothing is deleted",
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Keep a billing warehouse current."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    sync_parser = add_command(
        "sync", _sync, bucket_args, warehouse_args, run_time_args, deleter_args
    )
    sync_parser.add_argument(
        "--guarded",
        action="store_true",
        help="retry skipped tables; keep what may be needed",
    )
    sync_parser.add_argument(
        "--one-at-a-time", action="store_true", help="load the tables in order"
    )

    backfill_parser = add_command(
        "backfill", _backfill, bucket_args, warehouse_args, run_time_args
    )
    backfill_parser.add_argument(
        "--quarantine", help="load faulty batches too, and put their bad rows here"
    )

    add_command("create-schema", _create_schema, warehouse_args)

    archive_parser = add_command("archive", _archive, bucket_args, run_time_args)
    archive_parser.add_argument("--to", required=True, help="the archive's folder")

    purge_parser = add_command("purge", _purge, bucket_args)
    purge_parser.add_argument(
        "--manifest", required=True, help="where purge_guarded_plan wrote its manifest"
    )
    purge_parser.add_argument(
        "--deleter", required=True, type=_resolve_function, metavar="MODULE:FUNCTION"
    )

    vacuum_parser = add_command("vacuum", _vacuum, run_time_args, deleter_args)
    vacuum_parser.add_argument(
        "--root",
        required=True,
        help="a warehouse folder, or any other that holds tables",
    )
    vacuum_parser.add_argument(
        "--keep-hours",
        type=float,
        default=24,
        help="longer than any read or write takes",
    )

    scan_parser = add_command("scan", _scan, bucket_args)
    scan_parser.add_argument("--folder", required=True)
    scan_parser.add_argument("--table", required=True, choices=table_names)

    dictionary_parser = add_command("dictionary", _dictionary)
    dictionary_parser.add_argument("--database", required=True)
    dictionary_parser.add_argument(
        "--output", required=True, help="the CSV file to write"
    )
    dictionary_parser.add_argument(
        "--catalog", help="a Parquet table of metadata; the default is the metastore"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("--data", required=True, help="the data folder")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    query_parser.add_argument(
        "--keep-at",
        help="where the query keeps the table, model or files that it writes",
    )
    return parser.parse_args(argv)


def build_sync(spark: SparkSession, options: argparse.Namespace) -> Sync:
    """Build a ``Sync`` job from the parsed options of the ``sync`` command."""
    bucket = Bucket(spark, options.bucket)
    warehouse = _build_warehouse(spark, options)
    return Sync(
        bucket, warehouse, options.guarded, options.deleter, options.one_at_a_time
    )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _resolve_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    tables = [entity(name) for name in options.tables]
    if options.warehouse.startswith("jdbc:"):
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        return JdbcWarehouse(
            spark,
            options.warehouse,
            tables,
            namespace=options.namespace,
            properties=credentials,
        )
    if options.in_catalog:
        return CatalogWarehouse(spark, options.warehouse, tables, options.namespace)
    return ParquetWarehouse(spark, options.warehouse, tables)


def _sync(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the newest complete snapshot, record it, and expire old folders."""
    run = build_sync(spark, options).run(options.run_time or utc_now())
    summary = {
        "status": [run.status],
        "snapshot": [run.folder],
        "expired": run.expired,
        "purged": run.purged,
    }
    message = "\n".join(
        f"{name}: {' '.join(filter(None, values)) or 'none'}"
        for name, values in summary.items()
    )
    message += (
        f"\nkeys refused by the purge: {run.refused_keys}" if run.refused_keys else ""
    )
    failed = run.status is Status.INCOMPLETE or bool(run.broken) or run.refused_keys > 0
    return CommandResult(message, load_log(spark, run.folder, run.loads), int(failed))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load every complete snapshot that is newer than the ledger."""
    bucket = Bucket(spark, options.bucket)
    warehouse = _build_warehouse(spark, options)
    run_time = options.run_time or utc_now()
    if options.quarantine:
        return CommandResult(
            "Pending batches:",
            load_with_quarantine(bucket, warehouse, options.quarantine, run_time),
        )
    return CommandResult("Pending batches:", backfill(bucket, warehouse, run_time))


def _create_schema(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Create the warehouse's tables, staging tables and ledger."""
    _build_warehouse(spark, options).create()
    return CommandResult(f"The warehouse has the tables {', '.join(options.tables)}.")


def _archive(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Copy the complete snapshots of other days, with all their columns, into an archive, and verify them."""
    bucket = Bucket(spark, options.bucket)
    expiring_folders = bucket.complete_snapshots().where(
        not_dated(options.run_time or utc_now())
    )
    snapshots_by_table = {
        spec.name: bucket.snapshot_rows(spec, expiring_folders, all_columns=True)
        for spec in ENTITY_TABLES
    }
    return CommandResult(
        "Archived batches:",
        archive_snapshots(snapshots_by_table, expiring_folders, options.to),
    )


def _purge(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Hand the objects of a written manifest to the deleter."""
    return _delete_and_report(
        options.bucket,
        ParquetTable.open(spark, options.manifest).read(),
        options.deleter,
    )


def _delete_and_report(
    root: str, files_to_delete: DataFrame, deleter: Deleter
) -> CommandResult:
    counts_by_outcome = purge(root, files_to_delete, deleter)
    message = ", ".join(
        f"{counts.total()} {outcome}"
        for outcome, counts in counts_by_outcome.items()
        if counts
    )
    return CommandResult(
        f"Files: {message or 'none to delete'}",
        exit_code=int(bool(counts_by_outcome[Fate.REFUSED])),
    )


def _vacuum(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """List the files that only old versions of tables use, and hand them to the deleter if there is one."""
    retention_cutoff = (options.run_time or utc_now()) - timedelta(
        hours=options.keep_hours
    )
    unreferenced_files = find_unreferenced_files(spark, options.root, retention_cutoff)
    if options.deleter is None:
        return CommandResult(
            f"{unreferenced_files.count()} unused files", unreferenced_files
        )
    return _delete_and_report(options.root, unreferenced_files, options.deleter)


def _scan(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Show one table of one snapshot as it was delivered."""
    df = Bucket(spark, options.bucket).scan(options.folder, options.table)
    return CommandResult(f"{df.count()} rows", df)


def _dictionary(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Export a database's data dictionary as CSV."""
    if options.catalog:
        catalog = spark.read.schema(CATALOG_SCHEMA).parquet(
            storage.literal_pattern(options.catalog)
        )
    else:
        catalog = read_session_catalog(spark, options.database)
    if filter_by_database(catalog, options.database).isEmpty():
        return CommandResult(
            f"The database {options.database} has no tables; nothing was written",
            exit_code=1,
        )
    dictionary = export_dictionary(catalog, options.database, options.output)
    return CommandResult(f"Wrote {dictionary.count()} columns to {options.output}")


def _query(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a named audit, report or model on a data folder."""
    query = discover_queries()[options.name]
    if options.keep_at and "output" not in inspect.signature(query).parameters:
        return CommandResult(
            f"{options.name} writes nothing that --keep-at could place", exit_code=2
        )
    result_df = query(
        spark, options.data, **({"output": options.keep_at} if options.keep_at else {})
    )
    if options.output is None:
        return CommandResult(options.name, result_df)
    result_df.write.parquet(options.output)
    return CommandResult(f"Wrote {options.name} to {options.output}")
