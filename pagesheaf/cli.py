"""Command-line interface with one subcommand per job, plus one for running named queries."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagesheaf import defaults
from pagesheaf import schemas
from pagesheaf.files import SharedPath
from pagesheaf.jobs import exchange, split
from pagesheaf.jobs.crawl import CrawlJob
from pagesheaf.jobs.curate import Curation
from pagesheaf.jobs.page_sources import ArchivePageSource, LiveWeb
from pagesheaf.jobs.refresh import RefreshJob
from pagesheaf.operators.quality import QualityGate
from pagesheaf.plans import (
    classification,
    crawling,
    estimates,
    frontier,
    learning,
    links,
    pages,
    quality,
    settings,
    splitting,
    store,
)
from pagesheaf.session import build_session
from pagesheaf.sources.database import Database, Replace
from pagesheaf.sources.sqlite import SqliteFiles
from pagesheaf.sources.tables import InputTables, read_start_list
from pagesheaf.sources.upserts import read_current_rows
from pagesheaf.sources.web import WebClient
from pagesheaf.streaming import pages as page_streams
from pagesheaf.streaming import stores as store_streams
from pagesheaf.streaming.landing import Landing, await_and_compact

_QUERY_MODULES = (
    classification,
    crawling,
    estimates,
    frontier,
    learning,
    links,
    pages,
    quality,
    splitting,
    store,
)
_STATE_TABLES = (schemas.QUEUE, schemas.VISITED, schemas.ARTICLES, schemas.MIRROR)
_SETTINGS_TABLES = (schemas.TRUSTED_HOSTS, schemas.KEYWORDS, schemas.FUNCTION_WORDS)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagesheaf").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": args.spark_log_level}
    )
    try:
        args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"pagesheaf: {error}", file=sys.stderr)
        return 1
    return 0


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Crawl from the saved queue and the start list. Run it again to resume or update."""
    tables, database = _open_inputs_and_database(spark, args)
    if args.start_list:
        start_urls_df = read_start_list(spark, args.start_list)
    else:
        start_urls_df = (
            tables.read(schemas.START_URLS) if schemas.START_URLS in tables else None
        )
    source = (
        _build_http_source(database, args)
        if args.live
        else ArchivePageSource(tables.read(schemas.FETCHES))
    )
    options = {
        name: getattr(args, name)
        for name in ("max_depth", "max_articles", "mirror", "reopen")
    }
    crawl_job = CrawlJob(
        _build_quality_gate(tables, args), settings.taxonomy(tables), **options
    )
    print(f"Articles stored: {crawl_job.run(database, source, start_urls_df)}")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the queued URLs over HTTP into the database's fetch log."""
    _build_http_source(_open_inputs_and_database(spark, args)[1], args).fetch_queue()


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gate and store the pages of the fetch log that are not visited yet, without following links."""
    tables, database = _open_inputs_and_database(spark, args)
    quality_results_df = _build_curation_job(tables, args).run(
        database, tables.fetches_to_parse()
    )
    quality_results_df.groupBy("reason").count().orderBy("reason").show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored articles whose pages have changed, and delete those whose pages are gone."""
    tables, database = _open_inputs_and_database(spark, args)
    outcomes_df = RefreshJob(
        _build_quality_gate(tables, args), settings.taxonomy(tables)
    ).run(database, tables.read(schemas.FETCHES))
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the files that arrive in a landing folder to the database."""
    tables, database = _open_inputs_and_database(spark, args)
    landing_zone = Landing(args.landing, args.files_per_batch, args.poll_seconds)
    match args.kind:
        case "curate":
            query = page_streams.start_curation(
                database, landing_zone, _build_curation_job(tables, args)
            )
        case "links":
            query = page_streams.start_link_discovery(
                database, landing_zone, _build_quality_gate(tables, args)
            )
        case "urls":
            query = page_streams.start_url_deduplication(database, landing_zone)
        case "health":
            query = page_streams.start_fetch_health(database, landing_zone)
        case "writes":
            query = store_streams.start_article_upserts(database, landing_zone)
        case _:
            query = store_streams.start_category_split(database, landing_zone)
    await_and_compact(database, query)


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a SQLite file, a crawl database or a folder of Parquet tables into one store per category."""
    keys_by_table = {
        table: [columns for name, *columns in args.key if name == table]
        for table, *_ in args.key
    }
    order_by_table = {table: columns for table, *columns in args.order}
    options = {
        "names": args.tables,
        "keys": keys_by_table,
        "append": args.append,
        "order": order_by_table,
    }
    result = split.split_source(
        spark, args.source, args.output, args.include_uncategorized, **options
    )
    result.report.orderBy("store_name", "table_name").show(args.rows, truncate=60)
    print(
        f"Stores: {result.n_stores}. Skipped tables: {', '.join(result.skipped) or 'none'}."
    )
    if args.sqlite and result.n_stores:
        _export_stores(Database(spark, args.output), args.output)


def _split_sqlite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a SQLite file straight into one SQLite file per category, in a new folder."""
    report_df = exchange.split_sqlite_file(
        spark, args.source, args.output, args.include_uncategorized
    )
    report_df.orderBy("store_name", "table_name").show(args.rows, truncate=60)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over a folder of SQLite crawl databases as the saved state of one crawl."""
    exchange.merge_crawls(
        Database(spark, args.database), SqliteFiles.at(spark, args.source)
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a SQLite crawl database, or a folder of per-category SQLite files as the mirror."""
    import_job = (
        exchange.import_crawl
        if SharedPath(spark, args.source).is_file()
        else exchange.import_stores
    )
    import_job(Database(spark, args.database), args.source)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the database's category stores as one SQLite file each."""
    _export_stores(Database(spark, args.database), args.output, args.volume_bytes)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the database's tables, their folders, and the folders that only earlier commits use."""
    database = Database(spark, args.database)
    print(f"Commit {database.version}: {database.notes}")
    for name in database.names():
        print(
            f"{name}: {read_current_rows(database, name).count()} rows in {' '.join(database.folders(name)) or 'no folder'}"
        )
    if database.has_data(schemas.QUEUE) and not database.store_column(schemas.QUEUE):
        print(
            f"The queue begins at id {database.waiting(schemas.QUEUE).start}; earlier rows in its folders are taken."
        )
    for folder in database.unused_folders():
        print(f"unused: {folder}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or save all of them."""
    query = get_named_queries()[args.name]
    options = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    accepted_params = set(inspect.signature(query).parameters)
    if "rules" in accepted_params:
        accepted_params ^= {"rules", *inspect.signature(crawling.Rules).parameters}
    if unknown_params := options.keys() - accepted_params:
        raise ValueError(f"{args.name} takes no {', '.join(sorted(unknown_params))}")
    result_df = query(spark, args.inputs, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _open_inputs_and_database(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[InputTables, Database]:
    """Open the input tables and the database.

    A new database is initialized from any saved state in the inputs. The input settings tables are also copied,
    so later commands and queries that use only the database apply the same rules.
    """
    SharedPath(spark, args.database).make_folder()
    tables = InputTables(spark, args.inputs or args.database)
    database = tables.start_database(
        args.database, *(name for name in _STATE_TABLES if name in tables)
    )
    if args.inputs:
        database.write(
            {
                name: Replace(tables.read(name))
                for name in _SETTINGS_TABLES
                if name in tables
            }
        )
    return tables, database


def _build_quality_gate(tables: InputTables, args: argparse.Namespace) -> QualityGate:
    return settings.build_quality_gate(
        tables,
        args.language_model,
        args.languages,
        args.min_length,
        args.known_languages,
    )


def _build_curation_job(tables: InputTables, args: argparse.Namespace) -> Curation:
    return Curation(
        _build_quality_gate(tables, args), settings.taxonomy(tables), mirror=args.mirror
    )


def _build_http_source(database: Database, args: argparse.Namespace) -> LiveWeb:
    return LiveWeb(
        database,
        WebClient(pause_seconds=args.pause, max_body_bytes=args.max_body_bytes),
    )


def _export_stores(
    database: Database, output_dir: str, volume_bytes: int | None = None
) -> None:
    tables = split.get_stored_tables(database)
    if not tables:
        raise ValueError(
            f"{database.root} has no category stores; crawl with --mirror or split first"
        )
    print(
        f"SQLite files: {exchange.export_stores(database.spark, tables, output_dir, volume_bytes)}"
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, (
        datetime.fromisoformat(value) if name == "run_time" else json.loads(value)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagesheaf", description="Crawl, curate, classify and file web articles."
    )
    parser.add_argument(
        "--spark-log-level", default="WARN", choices=["ERROR", "WARN", "INFO", "DEBUG"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "--database": {"required": True, "help": "folder of the crawl database"},
        "--inputs": {
            "help": "folder of input tables and settings (default: the database)"
        },
        "--output": {"required": True, "help": "folder to write to"},
        "--language-model": {
            "help": "folder that learn_page_language_gate wrote, to use instead of function words"
        },
        "--languages": {
            "nargs": "+",
            "default": defaults.LANGUAGES,
            "help": "codes of the languages to keep",
        },
        "--known-languages": {
            "nargs": "*",
            "help": "reject text in none of these languages or those to keep",
        },
        "--max-body-bytes": {
            "type": int,
            "help": "count longer responses as failed (default: no limit)",
        },
        "--min-length": {
            "type": int,
            "default": defaults.MIN_CONTENT_LENGTH,
            "help": "fewest characters to keep",
        },
        "--include-uncategorized": {
            "action": "store_true",
            "help": "keep tables without a category column",
        },
        "--mirror": {
            "action": "store_true",
            "help": "also write each new article to its category's store",
        },
        "--pause": {
            "type": float,
            "default": defaults.PAUSE_BEFORE_FETCH_SECONDS,
            "help": "seconds before a request",
        },
        "--rows": {"type": int, "default": 50, "help": "number of rows to show"},
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in options:
            sub.add_argument(option, **shared_options[option])
        return sub

    quality_options = (
        "--language-model",
        "--languages",
        "--known-languages",
        "--min-length",
    )
    sub = add_command(
        "crawl",
        _crawl,
        "--database",
        "--inputs",
        *quality_options,
        "--mirror",
        "--pause",
        "--max-body-bytes",
    )
    sub.add_argument(
        "--start-list",
        help="text file with one URL per line (default: the table start_urls)",
    )
    sub.add_argument(
        "--live",
        action="store_true",
        help="fetch from the web instead of reading the table fetches",
    )
    sub.add_argument(
        "--max-depth",
        type=int,
        default=defaults.MAX_DEPTH,
        help="links to follow from a start URL",
    )
    sub.add_argument("--max-articles", type=int, help="stop after storing this many")
    sub.add_argument(
        "--reopen",
        action="store_true",
        help="first queue again the visited URLs that have no article",
    )

    add_command(
        "fetch", _fetch, "--database", "--inputs", "--pause", "--max-body-bytes"
    )
    add_command(
        "curate", _curate, "--database", "--inputs", *quality_options, "--mirror"
    )
    add_command("refresh", _refresh, "--database", "--inputs", *quality_options)

    sub = add_command(
        "stream", _stream, "--database", "--inputs", *quality_options, "--mirror"
    )
    sub.add_argument(
        "kind", choices=["curate", "links", "urls", "health", "writes", "notes"]
    )
    sub.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    sub.add_argument("--files-per-batch", type=int, help="most files to take at a time")
    sub.add_argument(
        "--poll-seconds",
        type=int,
        help="keep watching (default: stop when the folder is worked off)",
    )

    sub = add_command("split", _split, "--output", "--include-uncategorized", "--rows")
    sub.add_argument("source")
    sub.add_argument("--tables", nargs="+", help="tables to consider (default: all)")
    sub.add_argument(
        "--key",
        nargs="+",
        action="append",
        default=[],
        help="a table and the columns of one of its keys",
    )
    sub.add_argument(
        "--order",
        nargs="+",
        action="append",
        default=[],
        help="a table and the columns that order it",
    )
    sub.add_argument(
        "--append",
        action="store_true",
        help="add tables without a key to their earlier copies",
    )
    sub.add_argument(
        "--sqlite", action="store_true", help="also write each store as a SQLite file"
    )

    add_command(
        "split-sqlite", _split_sqlite, "--output", "--include-uncategorized", "--rows"
    ).add_argument("source")
    add_command("import", _import, "--database").add_argument("source")
    add_command("merge", _merge, "--database").add_argument("source")
    sub = add_command("export", _export, "--database", "--output")
    sub.add_argument(
        "--volume-bytes",
        type=int,
        help="continue larger stores in further files (default: one file)",
    )
    add_command("status", _status, "--database")

    sub = add_command("query", _query, "--rows")
    sub.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument(
        "--inputs", required=True, help="folder of input tables, or a crawl database"
    )
    sub.add_argument(
        "--output",
        help="database or folder for what the query writes (default: a scratch folder)",
    )
    sub.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter",
    )
    sub.add_argument("--save", help="new folder for the whole result, as Parquet")
    return parser
