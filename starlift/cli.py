"""The command line, for schedulers: `python -m starlift <command>`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from starlift.functions.text import STAGING_PREFIX
from starlift.landing.cleaning import CleaningOptions
from starlift.landing.load import FAILED, OK, Load, run_load
from starlift.landing.planning import Targets
from starlift.reports.refresh import refresh_report
from starlift.session import build_session
from starlift.sources.drop_folder import DropFolder
from starlift.sources.store import TableStore
from starlift.streaming.loads import FolderStream
from starlift.warehouse.staged import sync_staging
from starlift.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

_Settings = TypeVar("_Settings", CleaningOptions, Targets)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starlift").setLevel(logging.INFO)
    return arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _create(spark: SparkSession, arguments: Namespace) -> int:
    """Create a warehouse, empty or on top of an existing star."""
    store = TableStore(spark, arguments.warehouse)
    if store.commits() and not arguments.reset:
        log.error(
            "%s is a warehouse already; pass --reset to start it again", store.root
        )
        return FAILED
    if arguments.adopt:
        Warehouse.adopt(store, arguments.adopt)
    else:
        Warehouse.reset(store)
    return OK


def _load(spark: SparkSession, arguments: Namespace) -> int:
    """Load a drop folder. Exits with 0 if no file failed, 2 if some did and 1 if all did."""
    cleaning = _settings_from_args(CleaningOptions, arguments)
    targets = _settings_from_args(Targets, arguments)
    return run_load(
        spark,
        arguments.folder,
        arguments.warehouse,
        cleaning,
        targets,
        **_get_folder_options(arguments),
    )


def _watch(spark: SparkSession, arguments: Namespace) -> int:
    """Load the files of a drop folder as they arrive, until stopped."""
    warehouse = Warehouse(TableStore(spark, arguments.warehouse))
    warehouse.check()
    folder = DropFolder(spark, arguments.folder, **_get_folder_options(arguments))
    cleaning = _settings_from_args(CleaningOptions, arguments)
    targets = _settings_from_args(Targets, arguments)
    job = FolderStream(Load(folder, warehouse, cleaning, targets=targets))
    job.watch(arguments.every, keep_going=lambda: not arguments.once)
    return OK


def _sync(spark: SparkSession, arguments: Namespace) -> int:
    """Load the star from staging tables that are already written."""
    warehouse = Warehouse(TableStore(spark, arguments.warehouse))
    warehouse.check()
    staging = TableStore(spark, arguments.staging or arguments.warehouse)
    sync_staging(warehouse, staging, arguments.prefix)
    return OK


def _report(spark: SparkSession, arguments: Namespace) -> int:
    """Refresh the management report."""
    warehouse = Warehouse(TableStore(spark, arguments.warehouse))
    refresh_report(warehouse.tables(), TableStore(spark, arguments.report))
    return OK


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starlift")
    choices = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for run in (_create, _load, _watch, _sync, _report):
        name = run.__name__.lstrip("_")
        commands[name] = choices.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        commands[name].add_argument("warehouse", help="the warehouse's root folder")
        commands[name].set_defaults(run=run)
    commands["create"].add_argument(
        "--adopt", metavar="DATA_DIR", help="the star to start from"
    )
    commands["create"].add_argument(
        "--reset", action="store_true", help="even if it exists"
    )
    commands["report"].add_argument("report", help="the report's root folder")
    commands["sync"].add_argument(
        "--staging", metavar="ROOT", help="if not in the warehouse"
    )
    commands["sync"].add_argument(
        "--prefix", default="", help="only tables that start with it"
    )
    commands["watch"].add_argument("--every", type=float, default=60, metavar="SECONDS")
    commands["watch"].add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    for name in ("load", "watch"):
        add = commands[name].add_argument
        add("folder", help="the drop folder")
        add(
            "--prefix",
            default=STAGING_PREFIX,
            help="starts the names of staging tables",
        )
        add(
            "--replace-archived",
            action="store_true",
            help="keep only the last file of a name",
        )
        add("--stage-only", action="store_true", help="leave the star as it is")
        add(
            "--fixed-columns", action="store_true", help="refuse files with new columns"
        )
        add(
            "--longest-title", type=int, help="refuse to sync files with a longer title"
        )
        for option in fields(CleaningOptions):
            add(
                f"--{option.name.replace('_', '-')}",
                action=BooleanOptionalAction,
                default=option.default,
            )
    return parser


def _settings_from_args(kind: type[_Settings], arguments: Namespace) -> _Settings:
    return kind(*(getattr(arguments, setting.name) for setting in fields(kind)))


def _get_folder_options(arguments: Namespace) -> dict[str, Any]:
    return {"prefix": arguments.prefix, "replace_archived": arguments.replace_archived}
