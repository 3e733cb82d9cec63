"""Command-line interface. Run ``python -m firmroll --help`` to list the commands."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from firmroll.errors import ConfigurationError, FirmrollError, SourceError
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.profiles import build_current_companies
from firmroll.operators.tagging import tag_rows
from firmroll.plans.catalog import PLANS
from firmroll.publishing.bulk_package import write_package
from firmroll.publishing.database_stages import StagingTables
from firmroll.publishing.file_target import FileTarget
from firmroll.publishing.refresh import open_register, refresh, roll_out_dictionary
from firmroll.session import build_session
from firmroll.sources.csv_export import import_register
from firmroll.sources.deliveries import audit_delivery, audit_parts
from firmroll.sources.dictionaries import FILE_PATTERN, load_dictionary
from firmroll.sources.extract import extract_register
from firmroll.sources.jdbc import Database
from firmroll.sources.store import TableStore


def _parse_table_rename(text: str) -> tuple[str, str]:
    logical_name, physical_name = text.split("=", 1)
    return logical_name, physical_name


def _resolve_location(
    text: str | None, role: str, renames: Sequence[tuple[str, str]]
) -> str | Database:
    if not text:
        raise ConfigurationError(f"give --{role} or set FIRMROLL_{role.upper()}")
    if not text.startswith("jdbc:"):
        return text
    return Database(text, table_names=dict(renames))


def _database(
    text: str | None, role: str, renames: Sequence[tuple[str, str]]
) -> Database:
    location = _resolve_location(text, role, renames)
    if not isinstance(location, Database):
        raise ConfigurationError(f"the {role} of this command must be a JDBC URL")
    return location


def _run_refresh(args: argparse.Namespace) -> None:
    source = _resolve_location(args.source, "source", args.table)
    target = _resolve_location(args.target, "target", args.table)
    load = refresh(
        build_session(),
        source,
        target,
        args.country,
        args.dictionary,
        args.dictionaries,
        allow_empty=args.allow_empty,
        pattern=args.pattern,
    )
    print(
        f"batch {load.batch_id}: {load.company_count} companies are live in slot {load.slot}"
    )


def _run_retag(args: argparse.Namespace) -> None:
    target = _resolve_location(args.target, "target", args.table)
    roll_out_dictionary(
        build_session(), target, args.dictionaries, args.pattern, args.country
    )


def _run_import(args: argparse.Namespace) -> None:
    register = import_register(args.exports, TableStore(build_session(), args.output))
    for name, df in register.tables().items():
        print(f"{name}: {df.count()} rows")


def _run_extract(args: argparse.Namespace) -> None:
    source = _database(args.source, "source", args.table)
    register = extract_register(source, TableStore(build_session(), args.output))
    for name, df in register.tables().items():
        print(f"{name}: {df.count()} rows")


def _run_audit(args: argparse.Namespace) -> None:
    parts_df = audit_parts(audit_delivery(build_session(), args.source))
    invalid_parts = (
        parts_df.filter("status != 'ok'").orderBy("table_name", "part").collect()
    )
    for part in invalid_parts:
        print(f"{part.table_name}/{part.part}: {part.status}", *part.bad_columns)
    if invalid_parts:
        raise SourceError(f"a refresh would refuse {args.source}")


def _run_package(args: argparse.Namespace) -> None:
    source = _resolve_location(args.source, "source", args.table)
    spark = build_session()
    dictionary_dir = args.dictionaries or (source if isinstance(source, str) else None)
    dictionary = load_dictionary(
        spark, dictionary_dir, args.country, args.dictionary, args.pattern
    )
    tagged_df = tag_rows(
        build_current_companies(open_register(spark, source)), dictionary
    )
    package = write_package(tagged_df, args.output, dict(args.table), args.allow_empty)
    print(f"{package.company_count} companies are packed in {args.output}")


def _run_stages(args: argparse.Namespace) -> None:
    staging_tables = StagingTables(
        build_session(), _database(args.target, "target", args.table)
    )
    for stage_id in args.abandon:
        staging_tables.abandon(stage_id)
    for stage in staging_tables.listed():
        status = "incomplete" if stage.n_rows is None else f"{stage.n_rows} rows"
        print(
            f"{stage.stage_id} {stage.kind} opened {stage.opened_at:%Y-%m-%d %H:%M}: {status}"
        )


def _run_status(args: argparse.Namespace) -> None:
    target = FileTarget(build_session(), args.target)
    if args.superseded:
        print(*target.store.superseded_folders(), sep="\n")
    else:
        target.status().show(truncate=False)


def _run(args: argparse.Namespace) -> None:
    plan = PLANS[args.plan]
    options = {
        "output": args.output,
        "country": args.country,
        "run_time": datetime.now(UTC),
    }
    options |= {"allow_empty": args.allow_empty}
    options |= {
        "target": args.target and _resolve_location(args.target, "target", args.table)
    }
    plan_params = inspect.signature(plan).parameters
    plan_kwargs = {
        name: value for name, value in options.items() if value and name in plan_params
    }
    result_df = plan(build_session(args.plan), args.tables, **plan_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:28} {plan.__doc__.splitlines()[0]}")


def _add_refresh_options(add: Callable) -> None:
    add("--dictionaries", help="folder of dictionaries, if not the source")
    add("--country", default=DEFAULT_COUNTRY, help="which of them to use")
    add("--pattern", help=f"how their files are named, if not {FILE_PATTERN}")
    add("--dictionary", help="a dictionary file to use instead")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_rename,
        help="NAME=name in the database",
    )
    add(
        "--allow-empty",
        action="store_true",
        help="publish even a load without companies",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmroll")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add = add_command(
        "refresh", _run_refresh, "consolidate and tag the register, and publish it"
    )
    # JDBC URLs can contain passwords, so both locations can be set through environment variables.
    add(
        "--source", default=os.environ.get("FIRMROLL_SOURCE"), help="folder or JDBC URL"
    )
    add(
        "--target", default=os.environ.get("FIRMROLL_TARGET"), help="folder or JDBC URL"
    )
    _add_refresh_options(add)

    add = add_command(
        "retag",
        _run_retag,
        "put a revised dictionary live without reading the register",
    )
    add(
        "--target", default=os.environ.get("FIRMROLL_TARGET"), help="folder or JDBC URL"
    )
    add("--dictionaries", required=True, help="folder of dictionaries")
    add("--country", default=DEFAULT_COUNTRY, help="which of them to use")
    add("--pattern", help=f"how their files are named, if not {FILE_PATTERN}")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_rename,
        help="NAME=name in the database",
    )

    add = add_command(
        "import", _run_import, "store CSV exports of the register as typed tables"
    )
    add("--exports", required=True, help="folder with one NAME.csv per table")
    add(
        "--output",
        required=True,
        help="folder to store them in; usable as a refresh's source",
    )

    add = add_command(
        "extract", _run_extract, "store one consistent state of a source database"
    )
    add("--source", default=os.environ.get("FIRMROLL_SOURCE"), help="JDBC URL")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_rename,
        help="NAME=name in the database",
    )
    add(
        "--output",
        required=True,
        help="folder to store it in; usable as a refresh's source",
    )

    add = add_command(
        "audit",
        _run_audit,
        "name the parts of a Parquet register that have faulty files",
    )
    add("--source", required=True, help="folder with one NAME.parquet per table")

    add = add_command(
        "package", _run_package, "write a refresh as bulk-load files and a psql script"
    )
    add(
        "--source", default=os.environ.get("FIRMROLL_SOURCE"), help="folder or JDBC URL"
    )
    add("--output", required=True, help="new folder for the package")
    _add_refresh_options(add)

    add = add_command(
        "stages", _run_stages, "list the open stages in a target database"
    )
    add("--target", default=os.environ.get("FIRMROLL_TARGET"), help="JDBC URL")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_rename,
        help="NAME=name in the database",
    )
    add(
        "--abandon",
        action="append",
        default=[],
        metavar="ID",
        help="drop a stopped run's stage",
    )

    add = add_command("status", _run_status, "show both slots of a file target")
    add("--target", required=True)
    add(
        "--superseded",
        action="store_true",
        help="list unused folders over a week old instead",
    )

    add = add_command("run", _run, "run one job or report")
    add("plan", choices=PLANS, metavar="PLAN")
    add("--tables", required=True, help="folder with one NAME.parquet per table")
    add("--country", help="the dictionary to use")
    add("--target", help="report on the live slot of this folder or JDBC URL")
    add(
        "--table",
        action="append",
        default=[],
        type=_parse_table_rename,
        help="NAME=name in the database",
    )
    add(
        "--allow-empty",
        action="store_true",
        help="publish even a load without companies",
    )
    add("--output", help="where a job keeps its tables between runs")
    add(
        "--result",
        help="new folder for the returned rows; without it, the first are shown",
    )

    add_command("list", _list, "list the jobs and reports")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmroll").setLevel(logging.INFO)
    try:
        args.action(args)
    except FirmrollError as exc:
        print(f"firmroll: {exc}", file=sys.stderr)
        return 1
    return 0
