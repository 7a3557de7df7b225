"""The command line: the monthly run, its lists as sheets, and any ready-made query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from quire.plans.archive import ExtractArchive
from quire.plans.delivery import read_dated_extracts
from quire.plans.edits import merge_sheets
from quire.plans.lists import MergePolicy
from quire.plans.monthly import extract_from_files, run_month, read_stored_extract
from quire.queries.index import all_queries
from quire.session import build_session
from quire.sources.files import Location
from quire.sources.lines import read_dump, recompress_dump
from quire.sources.lists import read_lists, write_sheets
from quire.sources.outputs import check_inputs_not_overwritten
from quire.sources.scratch import stage


def _run_monthly(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    lists_df = run_month(
        spark,
        dump=arguments.dump,
        blocklist=arguments.blocklist,
        lists=arguments.lists,
        output=arguments.output,
        run_date=arguments.run_date,
        policy=MergePolicy(keep_unmatched=arguments.keep_unmatched),
    )
    if arguments.archive:
        extract_df = read_stored_extract(spark, arguments.output)
        ExtractArchive(spark, arguments.archive).replace_date(
            extract_df, arguments.run_date
        )
    lists_df.groupBy("collection", "digi").count().orderBy("collection", "digi").show()


def _run_extract(arguments: argparse.Namespace) -> None:
    paths = arguments.exports, arguments.blocklist, arguments.output
    extract_df = extract_from_files(
        build_session(arguments.master), *paths, arguments.run_date
    )
    extract_df.groupBy("collection").count().orderBy("collection").show()


def _run_sheets(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    if Location(spark, arguments.output).exists():
        raise SystemExit(
            f"{arguments.output} exists and may hold edited sheets; name a new folder"
        )
    write_sheets(read_lists(spark, arguments.lists), arguments.output)


def _run_merge_sheets(arguments: argparse.Namespace) -> None:
    paths = arguments.base, arguments.edited, arguments.current, arguments.output
    report_df = merge_sheets(build_session(arguments.master), *paths)
    if arguments.report:
        report_df.write.parquet(arguments.report)
    report_df.groupBy("outcome").count().orderBy("outcome").show()
    report_df.filter("outcome NOT IN ('applied', 'added', 'already')").show(truncate=40)


def _run_archive(arguments: argparse.Namespace) -> None:
    archive = ExtractArchive(build_session(arguments.master), arguments.archive)
    if arguments.restore is not None:
        archive.restore(arguments.restore)
    if arguments.add_delivered:
        archive.add(read_dated_extracts(archive.spark, arguments.add_delivered))
    if arguments.compact:
        archive.compact()
    if arguments.audit:
        failures_df = stage(archive.audit().filter("status IN ('damaged', 'lost')"))
        if not failures_df.isEmpty():
            failures_df.orderBy("snapshot_date", "collection", "copy").show()
            raise SystemExit(
                f"{failures_df.count()} stored extracts are not as they were written"
            )
    archive.inventory().orderBy("snapshot_date", "collection", ascending=False).show()
    print("version", archive.version())
    for folder in archive.unused_folders():
        print("not needed by it:", folder)


def _run_repack(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    check_inputs_not_overwritten(
        spark, [Location(spark, arguments.dump).uri()], arguments.output
    )
    print(
        recompress_dump(read_dump(spark, arguments.dump), arguments.output).count(),
        "lines",
    )


def _run_query(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    cli_options = {"output": arguments.output, "run_date": arguments.run_date}
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in query_params
    }
    result_df = query(build_session(arguments.master), arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    monthly = subparsers.add_parser(
        "monthly", help="go from a dump to extracts and updated lists"
    )
    monthly.add_argument("--dump", required=True, help="text files or a table of lines")
    monthly.add_argument(
        "--blocklist", required=True, help="a text file or a table of lines"
    )
    monthly.add_argument(
        "--lists", required=True, help="a folder of CSV sheets or a Parquet table"
    )
    monthly.add_argument("--output", required=True, help="the folder for all results")
    monthly.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    monthly.add_argument(
        "--keep-unmatched",
        action="store_true",
        help="let rows that left the extract keep their catalogue columns",
    )
    monthly.add_argument(
        "--archive", help="an archive that the extracts are also added to"
    )
    monthly.set_defaults(run=_run_monthly)

    extract = subparsers.add_parser(
        "extract", help="build the extracts from flat export files"
    )
    extract.add_argument(
        "--exports", required=True, help="a folder of title and copy files"
    )
    extract.add_argument(
        "--blocklist", required=True, help="a text file or a table of lines"
    )
    extract.add_argument("--output", required=True, help="the folder for all results")
    extract.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    extract.set_defaults(run=_run_extract)

    sheets = subparsers.add_parser(
        "sheets", help="write merged lists as CSV sheets for editing"
    )
    sheets.add_argument(
        "--lists", required=True, help="the lists of a run, such as lists/latest"
    )
    sheets.add_argument("--output", required=True, help="a new folder for the sheets")
    sheets.set_defaults(run=_run_sheets)

    merge = subparsers.add_parser(
        "merge-sheets", help="carry edits from a copy into the sheets"
    )
    merge.add_argument(
        "--base", required=True, help="the sheets that both copies started from"
    )
    merge.add_argument(
        "--edited", required=True, help="the copy whose edits are carried over"
    )
    merge.add_argument("--current", required=True, help="the copy that wins a conflict")
    merge.add_argument(
        "--output", required=True, help="a new folder for the merged sheets"
    )
    merge.add_argument("--report", help="a new path for the table of all edited cells")
    merge.set_defaults(run=_run_merge_sheets)

    archive = subparsers.add_parser(
        "archive", help="show, fill or roll back an archive of extracts"
    )
    archive.add_argument("archive", help="its folder")
    archive.add_argument("--restore", type=int, help="an earlier version to go back to")
    archive.add_argument(
        "--add-delivered", help="a delivery folder whose dated extracts to add"
    )
    archive.add_argument("--compact", action="store_true", help="join small files")
    archive.add_argument(
        "--audit", action="store_true", help="fail if an extract is damaged"
    )
    archive.set_defaults(run=_run_archive)

    repack = subparsers.add_parser(
        "repack", help="store a dump so that many tasks can read it"
    )
    repack.add_argument("--dump", required=True, help="text files or a table of lines")
    repack.add_argument(
        "--output", required=True, help="the folder for the bzip2 files"
    )
    repack.set_defaults(run=_run_repack)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument("name", choices=list(all_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    query.add_argument(
        "--output", help="the folder for the files that the query writes"
    )
    query.add_argument("--run-date", type=date.fromisoformat)
    query.add_argument(
        "--save", help="a new path for the result, which is otherwise shown"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quire").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
