"""Import SQLite modules into clean tables, and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from modulelake.jobs import all_jobs
from modulelake.plans.importing import ModuleImport, summarize_versions
from modulelake.plans.preparing import prepare_data_folder
from modulelake.session import build_session
from modulelake.sources.mirrors import fetch_live
from modulelake.store import Store


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:35} {inspect.getdoc(job).splitlines()[0]}")


def _prepare(options: argparse.Namespace) -> None:
    source_paths = options.modules, options.documents, options.denylist
    prepare_data_folder(build_session(), options.data_dir, *source_paths)


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    if options.store and "store_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores nothing, so it takes no --store")
    store_kwargs = {"store_dir": options.store} if options.store else {}
    _write_or_show(job(build_session(), options.data_dir, **store_kwargs), options)


def _run_import(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store)
    fetcher = (
        partial(fetch_live, connections=options.connections) if options.live else None
    )
    bible_import = ModuleImport(
        store, options.data_dir, "bible", options.version, fetcher, options.batch_size
    )
    if options.dictionaries:
        replace(bible_import, mtype="dictionary").run()
    _write_or_show(summarize_versions(bible_import.run()), options)


def _run_sql(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store)
    store.create_views()
    _write_or_show(store.spark.sql(options.statement), options)


def _compact_table(options: argparse.Namespace) -> None:
    Store(build_session(), options.store).compact(options.table)


def _list_unused_folders(options: argparse.Namespace) -> None:
    for folder in Store(build_session(), options.store).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    parser = argparse.ArgumentParser("modulelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, action, summary, parents=()):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "list the jobs")

    prepare_parser = add_command(
        "prepare", _prepare, "build a new data folder from real files"
    )
    prepare_parser.add_argument("data_dir")
    prepare_parser.add_argument("--modules", help="a folder of SQLite module files")
    prepare_parser.add_argument(
        "--documents", help="a folder of registry documents named by version"
    )
    prepare_parser.add_argument(
        "--denylist", help="a text file with one module name on each line"
    )

    run_parser = add_command(
        "run", _run, "run one job on a data folder", [output_parser]
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--store", help="where ledgers and published tables are kept between runs"
    )

    import_parser = add_command(
        "import", _run_import, "run or resume the whole import", [output_parser]
    )
    import_parser.add_argument("data_dir")
    import_parser.add_argument("store")
    import_parser.add_argument(
        "--live", action="store_true", help="fetch over HTTP, not from mirror_files"
    )
    import_parser.add_argument(
        "--connections", type=int, help="live transfers at a time"
    )
    import_parser.add_argument(
        "--batch-size", type=int, help="transfers or files between two commits"
    )
    import_parser.add_argument(
        "--version", type=int, help="import only this registry version"
    )
    import_parser.add_argument(
        "--dictionaries", action="store_true", help="publish the dictionaries too"
    )

    sql_parser = add_command(
        "sql",
        _run_sql,
        "query a store, where bible.verses is called bible_verses",
        [output_parser],
    )
    sql_parser.add_argument("store")
    sql_parser.add_argument("statement")

    compact_parser = add_command(
        "compact", _compact_table, "rewrite a table after many appends or merges"
    )
    compact_parser.add_argument("store")
    compact_parser.add_argument("table")

    unused_parser = add_command(
        "unused", _list_unused_folders, "list the folders that no table needs any more"
    )
    unused_parser.add_argument("store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("modulelake").setLevel(logging.INFO)
    options.action(options)
