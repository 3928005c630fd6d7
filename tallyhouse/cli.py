"""Clean election and indicator files, load them into a warehouse, and analyse them."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.charsets import DECLARABLE_ENCODINGS
from tallyhouse.jobs import JOBS
from tallyhouse.plans.clean_folder import CleanFolder, clean_directory
from tallyhouse.plans.cleaning import OK
from tallyhouse.plans.database_load import OWN_NAMES, copy_to_database, table_contents
from tallyhouse.plans.folder_load import (
    DECLARED_FILES,
    INDICATOR_CONFLICTS,
    load_clean_folder,
)
from tallyhouse.plans.layouts import MUNICIPAL, PRESIDENTIAL
from tallyhouse.plans.warehouse import refresh_warehouse, warehouse_report
from tallyhouse.quality.load import dropped_columns
from tallyhouse.session import build_session
from tallyhouse.sinks.csv_files import export_csv
from tallyhouse.sinks.database import Database
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.batches import arriving_rows
from tallyhouse.streaming.cleaner import clean_arriving_files
from tallyhouse.streaming.loader import load_arriving_lines
from tallyhouse.streaming.progress import keep_hourly_progress
from tallyhouse.streaming.totals import keep_live_totals

_MAX_DISPLAY_ROWS = 40

# Each stream's source table and job.
_STREAMS = {
    "files": ("raw_files", clean_arriving_files),
    "totals": ("presidential_lines", keep_live_totals),
    "progress": ("presidential_lines", keep_hourly_progress),
}
_FACT_STREAMS = {"presidential-facts": PRESIDENTIAL, "municipal-facts": MUNICIPAL}

_ARGUMENTS = {
    "raw": {"help": "folder of delivered CSV and Excel files"},
    "clean": {"help": "folder of clean CSV files"},
    "lists": {"help": "folder with the register, the overrides and the manifests"},
    "source": {"help": "folder of source tables"},
    "store": {"help": "folder of published tables"},
    "output": {"help": "folder for CSV parts"},
    "table": {"help": "name of a published table"},
    "url": {"help": "JDBC URL"},
    "job": {"choices": JOBS, "metavar": "job", "help": "a name that `jobs` lists"},
    "stream": {"choices": [*_STREAMS, *_FACT_STREAMS]},
    "inbox": {
        "help": "folder in which Parquet files of the stream's source table arrive"
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the outputs that earlier runs finished",
    },
    "--charset": {
        "type": str.lower,
        "choices": DECLARABLE_ENCODINGS,
        "help": "of CSV files without a byte-order mark",
    },
    "--sniff": {
        "action": "store_true",
        "help": "also recognise tabs and pipes as delimiters",
    },
    "--zone": {"help": "load the indicators of this employment zone only"},
    "--properties": {
        "type": Path,
        "help": "JSON file with the user, password and other settings",
    },
    "--tables": {
        "nargs": 5,
        "metavar": tuple(OWN_NAMES),
        "default": OWN_NAMES,
        "help": "the database's names",
    },
    "--connections": {
        "type": int,
        "default": 4,
        "help": "parallel connections per table",
    },
    "--target": {"help": "folder for what the job writes; a scratch folder by default"},
    "--save": {"help": "new folder for the whole result, as Parquet"},
    "--lists": {
        "help": "for facts: folder with the register, the overrides and the manifest"
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is processed",
    },
}


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of files into one UTF-8 CSV file each."""
    report = clean_directory(
        spark, args.raw, args.clean, args.resume, args.sniff, args.charset
    )
    _show(report.orderBy(report.status == OK, "file_path"))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace the five warehouse tables from a clean folder, and show what was left out."""
    folder = CleanFolder(spark, args.clean)
    store = TableStore(spark, args.store)
    load_clean_folder(folder, args.lists, store, args.zone)
    _show(store.read(INDICATOR_CONFLICTS))
    declared = store.read(DECLARED_FILES)
    _show(declared.orderBy(declared.status == OK, "load_no"))
    dropped = dropped_columns(folder.records(), args.lists)
    _show(store.replace("dropped_columns", dropped).orderBy("votes", ascending=False))
    _show(warehouse_report(store))


def _clean_and_load(spark: SparkSession, args: Namespace) -> None:
    """Run `clean` and then `load`."""
    _clean(spark, args)
    _load(spark, args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the five warehouse tables from source tables, continuing a failed load."""
    _show(refresh_warehouse(spark, args.source, args.store))


def _export_to_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the five tables of a relational database by the published ones."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.url, properties, args.connections)
    names = dict(zip(OWN_NAMES, args.tables))
    copy_to_database(TableStore(spark, args.store), database, names, args.zone)
    _show(table_contents(database, names))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a published table as CSV that Excel can open."""
    export_csv(
        TableStore(spark, args.store).read(args.table),
        args.output,
        byte_order_mark=True,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process files or result lines as they arrive, from where the stream last stopped."""
    if args.stream in _STREAMS:
        table, job = _STREAMS[args.stream]
    elif args.lists is None:
        raise SystemExit(f"{args.stream} needs --lists")
    else:
        election = _FACT_STREAMS[args.stream]
        table = election.lines
        job = partial(load_arriving_lines, lists=args.lists, election=election)
    writer = job(
        arriving_rows(spark, args.inbox, SCHEMAS[table]), TableStore(spark, args.store)
    )
    (
        writer.trigger(availableNow=True) if args.once else writer
    ).start().awaitTermination()


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run one of the `jobs` on a folder of source tables."""
    job = JOBS[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} writes nothing of its own; use --save")
    result = (
        job(spark, args.source, target=args.target)
        if args.target
        else job(spark, args.source)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


_COMMANDS = {
    "clean": (_clean, "raw clean --resume --sniff --charset"),
    "load": (_load, "clean lists store --zone"),
    "clean-and-load": (
        _clean_and_load,
        "raw clean lists store --resume --sniff --charset --zone",
    ),
    "refresh": (_refresh, "source store"),
    "to-database": (
        _export_to_database,
        "store url --tables --zone --properties --connections",
    ),
    "export": (_export, "store table output"),
    "stream": (_stream, "stream inbox store --lists --once"),
    "run": (_run_job, "job source --target --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` knows.")
    for name, (action, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    action, _ = _COMMANDS[args.command]
    action(build_session(args.master), args)
