"""Load, build, inspect and repair the warehouse that a settings file describes."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException

from smeltery.cli import commands
from smeltery.cli.analyses import ANALYSES
from smeltery.cli.streams import STREAMS
from smeltery.functions.times import utc_now
from smeltery.lake.releases import PublishConflict
from smeltery.lake.warehouse import LAYERS, MAIN_BRANCH
from smeltery.model import TABLES
from smeltery.plans.load import FULL_LOOKBACK
from smeltery.quality.gate import AuditFailed
from smeltery.session import build_session
from smeltery.settings import Settings, SettingsError

# Errors that the user can act on from their message alone.
EXPECTED_ERRORS = (
    AnalysisException,
    AuditFailed,
    FileExistsError,
    FileNotFoundError,
    LookupError,
    PermissionError,
    PublishConflict,
    SettingsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        args.settings = Settings.load(args.settings)
        warehouse = args.settings.open_warehouse(
            build_session(args.settings.spark), args.branch
        )
        if args.branch != MAIN_BRANCH and not warehouse.releases.latest():
            raise LookupError(f"there is no branch {args.branch}")
        return args.command(warehouse, args) or 0
    except EXPECTED_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise ValueError("stamps have no time zone")
    return parsed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--settings",
        default="smeltery.toml",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--branch",
        default=MAIN_BRANCH,
        help="the branch to work on (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared_options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared_options
        )
        added.set_defaults(command=run)
        return added

    _add_pipeline_commands(command)
    _add_inspection_commands(command)
    _add_maintenance_commands(command)
    return parser


def _add_pipeline_commands(command: Callable[..., ArgumentParser]) -> None:
    loading = ArgumentParser(add_help=False)
    loading.add_argument(
        "--stamp",
        type=moment,
        default=utc_now(),
        help="repeat a stopped run's stamp to finish it",
    )
    reach = loading.add_mutually_exclusive_group()
    reach.add_argument(
        "--look-back",
        type=days,
        metavar="DAYS",
        help="reread this far back to catch late rows",
    )
    reach.add_argument(
        "--catch-up",
        dest="look_back",
        action="store_const",
        const=FULL_LOOKBACK,
        help="compare all rows with bronze",
    )

    building = ArgumentParser(add_help=False)
    building.add_argument(
        "--newest-versions",
        action="store_true",
        help="count each id once, in its newest version",
    )
    building.add_argument(
        "--audit",
        action="store_true",
        help="stop rather than publish a table with a repeated key",
    )

    streaming = ArgumentParser(add_help=False)
    streaming.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    command(commands.run, loading, building)
    command(commands.load, loading).add_argument(
        "--table", action="append", help="only this table; may be repeated"
    )
    command(commands.preview)

    build = command(commands.build, building)
    build.add_argument("--run-id", help="repeat a stopped build's id to finish it")
    build.add_argument(
        "--without-deleted",
        action="store_true",
        help="leave out the ids that mark-deletes has found",
    )
    build.add_argument(
        "--corrected",
        action="store_true",
        help="use the tables that correct has stored",
    )
    command(commands.refresh)

    ingest = command(commands.ingest, streaming)
    ingest.add_argument("table", choices=TABLES)
    ingest.add_argument("folder")

    stream = command(commands.stream, streaming)
    stream.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="one of %(choices)s"
    )
    stream.add_argument("folders", nargs="+", metavar="FOLDER")

    adopt = command(commands.adopt)
    adopt.add_argument("table")
    adopt.add_argument("location")

    declare = command(commands.declare)
    declare.add_argument("name", metavar="LAYER.TABLE")
    declare.add_argument(
        "columns", help='such as "product_id string, price decimal(10,2)"'
    )


def _add_inspection_commands(command: Callable[..., ArgumentParser]) -> None:
    showing = ArgumentParser(add_help=False)
    showing.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )

    sql = command(commands.sql, showing)
    text = sql.add_mutually_exclusive_group(required=True)
    text.add_argument("statement", nargs="?")
    text.add_argument("--file", help="a script of statements, separated by semicolons")
    sql.add_argument(
        "--layer",
        choices=LAYERS,
        default="gold",
        help="where unqualified names are looked up",
    )
    sql.add_argument(
        "--into",
        metavar="LAYER.TABLE",
        help="store the result in this table instead of printing it",
    )
    sql.add_argument(
        "--mode",
        choices=commands.WRITE_MODES,
        default="create",
        help="default: %(default)s",
    )
    command(commands.tables)

    analyse = command(commands.analyse, showing)
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="one of %(choices)s"
    )
    analyse.add_argument(
        "--day",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today",
    )
    command(commands.quarantine)

    sample = command(commands.sample)
    sample.add_argument(
        "--fraction", type=float, default=0.1, help="default: %(default)s"
    )
    sample.add_argument("--seed", type=int, default=0, help="default: %(default)s")
    command(commands.releases, showing)


def _add_maintenance_commands(command: Callable[..., ArgumentParser]) -> None:
    command(commands.branch).add_argument("name")
    command(commands.merge).add_argument("name")
    command(commands.restore).add_argument("release", type=int)
    command(commands.roll_back).add_argument("moment", type=moment)
    command(commands.remove_repeats).add_argument("table")
    command(commands.mark_deletes).add_argument("table", choices=TABLES)
    command(commands.correct).add_argument("table", choices=TABLES)
    command(commands.compact)

    unused = command(commands.unused)
    unused.add_argument(
        "--keep-releases",
        type=int,
        default=100,
        metavar="COUNT",
        help="default: %(default)s",
    )
    unused.add_argument(
        "--min-age", type=float, default=7, metavar="DAYS", help="default: %(default)s"
    )
