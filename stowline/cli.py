"""Command-line interface. Run with ``python -m stowline <job> ...`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stowline.operators import labels
from stowline.plans import workbench
from stowline.plans.accounts import backup, relational, restore, retain
from stowline.plans.quality import audits
from stowline.plans.storage import ingest, merge_split
from stowline.plans.storage.payloads import DEFAULT_LABELS
from stowline.session import build_session
from stowline.sources import catalog
from stowline.sources.database import Database
from stowline.sources.json_lines import read_lines
from stowline.sources.store import TableStore
from stowline.sources.tables import ACCOUNT_SCHEMAS, read_table, read_tables
from stowline.streaming import monitoring, requests, runner, settings

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_DOMAINS = (
    "storage",
    "inventory",
    "lineage",
    "accounts",
    "quality",
    "shop",
    "learning",
)

# Stream name -> (source table, start function, whether it needs the inventory).
_STREAMS = {
    "ingest": ("storage_requests", requests.start_ingest, True),
    "merge-split": ("merge_split_requests", requests.start_merge_split, True),
    "hourly-validation": ("storage_requests", monitoring.start_hourly_validation, True),
    "upload-sessions": ("storage_requests", monitoring.start_upload_activity, False),
    "settings": ("resource_settings", settings.start_settings_upsert, False),
}


def get_named_queries() -> dict[str, Query]:
    """Return all queries that run over a data folder, keyed by name."""
    modules = (
        import_module(f"stowline.plans.{domain}.queries") for domain in _QUERY_DOMAINS
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"stowline {options.job}")
    options.run(spark, options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    result_df = get_named_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        # Some results contain passwords and keys, so print only the row count and schema.
        print(f"{result_df.count()} rows of {result_df.schema.simpleString()}")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an ad hoc SQL statement over a data folder, with named parameters bound as :name."""
    workbench.register_folder_views(spark, options.data)
    result_df = spark.sql(options.statement, args=options.values)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _clone(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy every table of a catalog database into a new one, and verify the copy."""
    catalog.clone_database(spark, options.source, options.target, options.output)
    audit_df = audits.verify_clone(spark, options.source, options.target)
    if not audit_df.filter("differing_rows > 0").isEmpty():
        raise SystemExit(f"{options.target} differs from {options.source}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest storages from the request table, or from a landing folder of JSON Lines files."""
    store = TableStore(spark, options.store)
    inventory_df = read_table(spark, options.data, "storage_inventory")
    ingest_kwargs = {
        "labels": _load_labels(spark, options),
        "load_time": options.load_time,
    }
    if options.landing:
        ingest.ingest_folder(options.landing, inventory_df, store, **ingest_kwargs)
    else:
        requests_df = read_table(spark, options.data, "storage_requests")
        ingest.ingest(requests_df, inventory_df, store, **ingest_kwargs)
    _show_outcome_counts(store.read(ingest.OUTCOMES), "status", "rule")


def _merge_split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the merge and split requests."""
    store = TableStore(spark, options.store)
    merge_split.initialize_lineage(
        read_table(spark, options.data, "storage_relationship"), store
    )
    merge_split.apply(
        read_table(spark, options.data, "merge_split_requests"),
        read_table(spark, options.data, "storage_inventory"),
        store,
        labels=_load_labels(spark, options),
        load_time=options.load_time,
    )
    _show_outcome_counts(store.read(merge_split.OUTCOMES), "status", "rule")


def _revert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Revert the merges and splits whose request ids are listed in a text file."""
    lines_df = read_lines(spark, options.request_ids).filter("line RLIKE '[0-9]'")
    request_ids_df = lines_df.selectExpr("bigint(line) AS request_id")
    removed_df = merge_split.revert(request_ids_df, TableStore(spark, options.store))
    print(f"Removed {removed_df.count()} storages")


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Back up the users on the retain list, from a data folder or the configured database."""
    if options.data:
        tables = read_tables(spark, options.data, ACCOUNT_SCHEMAS)
        backup.create_backup(options.retain_list, tables, options.output)
    else:
        relational.back_up_from(
            Database.from_settings(spark), options.retain_list, options.output
        )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore a backup into a table store if one is given, otherwise the configured database."""
    restore_kwargs = {
        "load_time": options.load_time,
        "remap_inviters": options.remap_inviters,
    }
    if options.store:
        store = TableStore(spark, options.store)
        if options.data:
            store.commit(
                "accounts", replace=read_tables(spark, options.data, ACCOUNT_SCHEMAS)
            )
        run_name = options.name or options.backup
        restore.restore(options.backup, store, run_name, **restore_kwargs)
        outcomes_df = restore.added_rows(store, run_name, restore.OUTCOMES)
    else:
        database = Database.from_settings(spark)
        outcomes_df = relational.restore_into(
            database, options.backup, **restore_kwargs
        ).outcomes
    _show_outcome_counts(outcomes_df, "outcome")


def _convert_backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a backup of single-object files to JSON Lines."""
    if not backup.convert_to_json_lines(
        spark, options.backup, options.output
    ).isEmpty():
        raise SystemExit(f"The backup is damaged; see {options.output}/problems")


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the user tables, excluding users who are not on the retain list."""
    tables = read_tables(spark, options.data, retain.OWNER_COLUMNS)
    lines_df = read_lines(spark, options.retain_list)
    retain.purge_unretained(lines_df, tables, TableStore(spark, options.store))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the Parquet files that arrive in a landing folder."""
    table, start_fn, needs_inventory = _STREAMS[options.name]
    if needs_inventory and not options.data:
        raise SystemExit(f"The {options.name} stream needs --data for the inventory")
    inputs = [runner.read_stream(spark, options.landing, table)]
    if needs_inventory:
        inputs.append(read_table(spark, options.data, "storage_inventory"))
    start_fn(
        *inputs, TableStore(spark, options.store), every=options.every
    ).awaitTermination()


def _load_labels(spark: SparkSession, options: argparse.Namespace) -> labels.Labels:
    if options.labels:
        return labels.from_table(spark.read.parquet(options.labels))
    return DEFAULT_LABELS


def _show_outcome_counts(outcomes_df: DataFrame, *group_cols: str) -> None:
    outcomes_df.groupBy(*group_cols).count().orderBy(*group_cols).show()


def _build_parser() -> argparse.ArgumentParser:
    flag_specs = {
        "data": {"help": "folder that holds <table>.parquet for each input table"},
        "store": {"help": "folder of the table store that receives the changes"},
        "output": {"help": "folder to create for the result"},
        "landing": {"help": "folder in which input files arrive"},
        "retain-list": {"help": "text file with one email per line"},
        "request-ids": {"help": "text file with one request id per line"},
        "backup": {"help": "folder of a backup"},
        "name": {
            "help": "name under which the restore resumes; by default the backup's folder"
        },
        "labels": {
            "help": "Parquet table of (domain, label, ordinal), instead of the defaults"
        },
        "load-time": {
            "help": "ISO time for new rows; by default now",
            "type": datetime.fromisoformat,
        },
        "remap-inviters": {
            "help": "point inviters at the target's ids",
            "action": "store_true",
        },
        "values": {"help": "JSON object of the values to bind", "type": json.loads},
        "source": {"help": "database to copy"},
        "target": {"help": "database to create"},
        "every": {"help": "keep running, with a batch per interval such as '1 minute'"},
    }
    parser = argparse.ArgumentParser(prog="stowline")
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required.split():
            subparser.add_argument(f"--{flag}", required=True, **flag_specs[flag])
        for flag in optional.split():
            subparser.add_argument(f"--{flag}", **flag_specs[flag])
        return subparser

    add_job("query", _query, "data", "output").add_argument(
        "name", choices=sorted(get_named_queries())
    )
    add_job("sql", _sql, "data", "values output").add_argument("statement")
    add_job("clone", _clone, "source target output")
    add_job("ingest", _ingest, "data store", "landing labels load-time")
    add_job("merge-split", _merge_split, "data store", "labels load-time")
    add_job("revert", _revert, "store request-ids")
    add_job("backup", _backup, "retain-list output", "data")
    add_job("restore", _restore, "backup", "store data name load-time remap-inviters")
    add_job("convert-backup", _convert_backup, "backup output")
    add_job("purge", _purge, "data retain-list store")
    add_job("stream", _stream, "landing store", "data every").add_argument(
        "name", choices=_STREAMS
    )
    return parser
