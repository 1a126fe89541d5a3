"""CLI for the dataflow and warehouse jobs, file loads, table copies and named queries."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from typing import get_args

from tallyhouse.plans.datasets import load
from tallyhouse.plans.full_runs.dataflow import run_dataflow
from tallyhouse.plans.full_runs.warehouse import WarehouseInputs, run_warehouse
from tallyhouse.plans.questions.queries import TARGET_TAG
from tallyhouse.plans.registry import get_named_queries
from tallyhouse.session import build_session
from tallyhouse.sources.csv_lines import read_csv_lines
from tallyhouse.sources.json_lines import read_json_lines
from tallyhouse.tables.copies import WriteMode, copy_tables, move_tables
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.filters import Bounds
from tallyhouse.tables.layout import LOAD_ID
from tallyhouse.tables.loads import LoadTarget
from tallyhouse.tables.reads import read_table

READERS = {"json": read_json_lines, "csv": read_csv_lines}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (TableError, FileExistsError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    dataflow_parser = add_command("dataflow", _run_dataflow)
    dataflow_parser.add_argument(
        "--text", required=True, help="a text file, folder or glob"
    )
    dataflow_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )

    warehouse_parser = add_command("warehouse", _run_warehouse)
    warehouse_parser.add_argument(
        "--database", required=True, help="created if it is missing"
    )
    warehouse_parser.add_argument(
        "--tag", default=TARGET_TAG, help="the tag of the top question"
    )
    warehouse_parser.add_argument(
        "--keep", action="store_true", help="do not clean up at the end"
    )
    warehouse_parser.add_argument("--location", help="the folder of a new database")

    for subparser in (query_parser, dataflow_parser, warehouse_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder of raw Parquet inputs"
        )

    load_parser = add_command("load", _load_files)
    load_parser.add_argument("format", choices=READERS)
    load_parser.add_argument("path", metavar="PATH", help="a file, folder or glob")
    load_parser.add_argument(
        "table", metavar="TABLE", help="of any layout; created if it is missing"
    )
    load_parser.add_argument(
        "--schema", required=True, help='such as "name string, age bigint"'
    )
    load_parser.add_argument(
        "--load-id", required=True, help="loading under it again doubles nothing"
    )

    copy_parser = add_command("copy", _copy_tables)
    move_parser = add_command("move", _move_tables)
    copy_parser.add_argument("--mode", choices=get_args(WriteMode), default="empty")
    for subparser in (copy_parser, move_parser):
        subparser.add_argument("sources", nargs="+", metavar="SOURCE")
        subparser.add_argument("destination", metavar="DESTINATION")
        subparser.add_argument(
            "--strict", action="store_true", help="fail if a source is missing"
        )
    return parser


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query, and show or save its result."""
    result_df = get_named_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=80)


def _run_dataflow(options: argparse.Namespace) -> None:
    """Write all text outputs from text files, contacts and marks."""
    spark = build_session()
    emails_df, phones_df, marks_df = (
        load(spark, options.data, name)
        for name in ("contact_emails", "contact_phones", "student_marks")
    )
    run_dataflow(options.text, emails_df, phones_df, marks_df, options.output).show(
        truncate=False
    )


def _run_warehouse(options: argparse.Namespace) -> None:
    """Build all warehouse tables."""
    inputs = WarehouseInputs.read(build_session(), options.data)
    table_sizes_df = run_warehouse(
        inputs,
        options.database,
        options.tag,
        clean_up=not options.keep,
        location=options.location,
    )
    table_sizes_df.show(truncate=False)


def _load_files(options: argparse.Namespace) -> None:
    """Load JSON or CSV files into a table and quarantine invalid lines."""
    spark = build_session()
    lines = READERS[options.format](spark, options.path, options.schema)
    target = LoadTarget.create(spark, options.table, options.schema)
    target.load(lines, options.format, options.load_id)
    load_id_filter = {LOAD_ID: Bounds(exact=options.load_id)}
    for table in (target.table, target.quarantine):
        if table.layout.by_load:
            print(f"{table.name}: {read_table(table, load_id_filter).count()} rows")
        else:
            print(f"{table.name}: {table.scan().count()} rows in all")


def _copy_tables(options: argparse.Namespace) -> None:
    """Copy catalog tables into one destination."""
    report = copy_tables(
        build_session(),
        options.sources,
        options.destination,
        mode=options.mode,
        missing_ok=not options.strict,
    )
    report.raise_on_failure()
    print("Copied." if report.copied else "Nothing to copy.")


def _move_tables(options: argparse.Namespace) -> None:
    """Move catalog tables into one destination."""
    report = move_tables(
        build_session(),
        options.sources,
        options.destination,
        missing_ok=not options.strict,
    )
    report.raise_on_failure()
    print("Moved." if report.copied else "Nothing left to move.")
