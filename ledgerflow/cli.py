"""The command line. Arguments are checked before a session starts, so a bad one writes nothing."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

from ledgerflow import commands
from ledgerflow.catalog import named_queries
from ledgerflow.days import DayRange, parse_day
from ledgerflow.domain import FIRST_BUSINESS_DAY
from ledgerflow.plans.daily import RETRY_DELAY_SECONDS
from ledgerflow.schema import DDS_OPERATIONS
from ledgerflow.session import build_session, local_session


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as fault:
        raise argparse.ArgumentTypeError(str(fault)) from fault


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--archive": {"required": True, "help": "root folder of the archive"},
    "--contents": {
        "help": "another warehouse, or a folder of Parquet tables, to copy the five tables from"
    },
    "--source": {
        "required": True,
        "help": "a JDBC URL, or a folder of Parquet source tables",
    },
    "--source-schema": {
        "default": "public",
        "help": "database schema of the source tables",
    },
    "--connection": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "database connections per table",
    },
    "--day": {"required": True, "type": _day, "help": "yyyy-MM-dd"},
    "--first-day": {
        "type": _day,
        "default": FIRST_BUSINESS_DAY,
        "help": "default: %(default)s",
    },
    "--last-day": {"type": _day, "default": date.max, "help": "default: no end"},
    "--via-files": {
        "action": "store_true",
        "help": "keep each extracted day as hand-off files",
    },
    "--retry-delay": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "help": "seconds before a layer's retry",
    },
    "--feed": {"required": True, "choices": list(commands.FEEDS_BY_NAME)},
    "--path": {"required": True, "help": "a file, or a folder of files"},
    "--table": {"default": DDS_OPERATIONS.name, "choices": list(commands.TABLES)},
    "--as-of": {
        "required": True,
        "type": _day,
        "help": "the day from which ages are counted",
    },
    "--local": {
        "type": int,
        "metavar": "CORES",
        "help": "run on this machine, with settings for small tables",
    },
    "--model-path": {
        "required": True,
        "help": "folder of the stored model; training needs a new one",
    },
    "--output": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
    "--inbox": {"required": True, "help": "the folder in which new files appear"},
    "--every": {
        "help": "an interval such as '1 minute'; without it the job ends when the inbox is used up"
    },
    "--max-files": {"type": int, "help": "the most files in one batch"},
    "--max-loads": {
        "type": int,
        "help": "work off a backlog in batches of so many whole loads",
    },
    "--compact": {
        "action": "store_true",
        "help": "also merge each operation's stored entries",
    },
}
_SOURCE_OPTIONS = ("--source", "--source-schema", "--connection", "--connections")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="Load and query a payments warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[..., None], *options: str, names: Iterable[str] = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if names:
            command.add_argument("name", choices=list(names))
        for option in (*options, "--local"):
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(commands.create, "--warehouse", "--contents")
    add(
        commands.run_day,
        "--warehouse",
        *_SOURCE_OPTIONS,
        "--day",
        "--via-files",
        "--retry-delay",
    )
    add(
        commands.backfill,
        "--warehouse",
        *_SOURCE_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        "--via-files",
        "--retry-delay",
    )
    add(
        commands.stage,
        "--warehouse",
        *_SOURCE_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        "--via-files",
    )
    for job in (
        commands.cleanse,
        commands.refresh_mart,
        commands.reprocess_late,
        commands.apply_corrections,
    ):
        add(job, "--warehouse", *_DATE_RANGE_OPTIONS)
    export = add(commands.export, *_SOURCE_OPTIONS, *_DATE_RANGE_OPTIONS, "--feed")
    export.add_argument("--output", required=True, help="root folder of the files")
    add(commands.load_files, "--warehouse", "--feed", "--path")
    add(commands.append, "--warehouse", "--path", names=commands.KEYED_TABLES)
    add(commands.replay_rejects, "--warehouse", "--feed")

    for job in (commands.resume, commands.summarize, commands.purge_staging):
        add(job, "--warehouse")
    add(commands.update_state, "--warehouse", "--compact")
    appended = [*commands.TABLES, *commands.STREAM_TABLES]
    add(commands.consolidate, "--warehouse").add_argument(
        "--table", default=DDS_OPERATIONS.name, choices=appended
    )
    add(commands.compact, "--warehouse", "--table", "--as-of")
    add(commands.age, "--warehouse", "--as-of")
    add(commands.archive, "--warehouse", "--archive", "--day")
    add(commands.restore, "--warehouse", "--archive", *_DATE_RANGE_OPTIONS)
    add(commands.roll_back, "--warehouse", "--day")
    add(commands.list_unused, "--warehouse")

    add(
        commands.stream_files,
        "--warehouse",
        "--feed",
        "--inbox",
        "--every",
        "--max-files",
    )
    add(
        commands.stream,
        "--warehouse",
        "--inbox",
        "--every",
        "--max-loads",
        names=commands.STREAMS,
    )
    add(commands.train, "--warehouse", "--day", "--model-path", names=commands.MODELS)
    add(
        commands.score,
        "--warehouse",
        "--day",
        "--model-path",
        "--output",
        names=commands.MODELS,
    )

    add(commands.sql, "--warehouse", *_DATE_RANGE_OPTIONS, "--output").add_argument(
        "statement"
    )
    query = add(commands.query, "--output")
    query.add_argument(
        "name", choices=list(named_queries()), metavar="name", help="see below"
    )
    query.add_argument(
        "--tables", required=True, help="a warehouse, or a folder of Parquet tables"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{each.__doc__.splitlines()[0]}"
        for name, each in named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "first_day" in args:
        if args.first_day > args.last_day:
            parser.error("--first-day is after --last-day")
        args.days = DayRange(args.first_day, args.last_day)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    args.job(local_session(args.local) if args.local else build_session(), args)
