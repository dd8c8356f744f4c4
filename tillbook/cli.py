"""Command-line interface. Cluster configuration comes from `spark-submit` or Spark's defaults."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook import catalog
from tillbook.job_log import log, logged
from tillbook.plans.compaction import FILE_BYTES, compact_wide_table
from tillbook.plans.incremental import NightlyLoader
from tillbook.plans.refresh import full_refresh
from tillbook.sources.database import Database
from tillbook.sources.inbox import read_drop_folder
from tillbook.sources.lake import Lake, create_lake
from tillbook.sources.versions import ORDERS_PER_SHARD
from tillbook.streaming.job import StreamJob
from tillbook.streaming.landing import DropIngestionJob


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Failures are logged and exit the process with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    handler = (
        logging.FileHandler(arguments.log) if arguments.log else logging.StreamHandler()
    )
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    finally:
        log.removeHandler(handler)
        handler.close()
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    database = None
    if arguments.database:
        database = Database(
            **json.loads(Path(arguments.database).read_text(encoding="utf-8"))
        )
    full_refresh(
        _get_spark_session(),
        arguments.input,
        arguments.output,
        files=dict(arguments.file),
        database=database,
        by_status=arguments.by_status,
        labelled=arguments.labelled,
        keep_releases=arguments.keep,
    )


def _compact(arguments: argparse.Namespace) -> None:
    compact_wide_table(
        Lake(_get_spark_session(), arguments.output), arguments.file_mb << 20
    )


def _expire(arguments: argparse.Namespace) -> None:
    for folder in Lake(_get_spark_session(), arguments.output).expire(arguments.keep):
        print(folder)


def _list_releases(arguments: argparse.Namespace) -> None:
    releases = Lake(_get_spark_session(), arguments.output).releases
    for release_id in releases.numbers():
        for table, location in sorted(releases.locations(release_id).items()):
            print(release_id, table, location, sep="\t")


def _restore(arguments: argparse.Namespace) -> None:
    with logged("restore"):
        release_id = Lake(_get_spark_session(), arguments.output).releases.restore(
            arguments.release
        )
        log.info(
            "release %d holds the tables of release %d", release_id, arguments.release
        )


def _nightly(arguments: argparse.Namespace) -> None:
    lake = create_lake(_get_spark_session(), arguments.input, arguments.output)
    loader = NightlyLoader(lake, arguments.shard_size)
    loader.load_through(arguments.day, arguments.input, arguments.compact)


def _land(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = DropIngestionJob(
        Lake(spark, arguments.output, inputs=[arguments.input]), arguments.input
    )
    _run_stream_job(
        job, [read_drop_folder(spark, arguments.input, stream=True)], arguments.every
    )


def _stream(arguments: argparse.Namespace) -> None:
    job, streams = catalog.open_stream(
        _get_spark_session(), arguments.job, arguments.input, arguments.output
    )
    _run_stream_job(job, streams, arguments.every)


def _run_stream_job(
    job: StreamJob, streams: Sequence[DataFrame], trigger_interval: str | None
) -> None:
    if trigger_interval:
        with logged(job.name):
            job.wait_for(job.follow(*streams, every=trigger_interval))
    else:
        job.catch_up(*streams)


def _run_query(arguments: argparse.Namespace) -> None:
    query_name = arguments.query
    with logged(query_name):
        settings = catalog.parse_settings(query_name, dict(arguments.set))
        catalog.run_query(
            _get_spark_session(),
            query_name,
            arguments.input,
            arguments.output,
            **settings,
        )


def _list_queries(_: argparse.Namespace) -> None:
    for name in catalog.QUERIES:
        print(f"{name:30} {catalog.summary(name)}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillbook").getOrCreate()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales jobs on Spark."
    )
    parser.add_argument("--log", metavar="FILE", help="append the job log to this file")
    subparsers = parser.add_subparsers(required=True)
    key_value_options = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, handler, description: str, input_help: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help="root of the lake")
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "rebuild silver and gold", "folder of <table>.csv inputs"
    )
    refresh.add_argument(
        "--file", metavar="TABLE=PATH", help="an input elsewhere", **key_value_options
    )
    refresh.add_argument(
        "--database", metavar="FILE", help="JSON settings of the database"
    )
    refresh.add_argument(
        "--by-status", action="store_true", help="split the marts by status"
    )
    refresh.add_argument(
        "--labelled", action="store_true", help="publish under business labels"
    )
    refresh.add_argument(
        "--keep", type=int, help="then expire all but so many releases"
    )

    compact = add_command(
        "compact", _compact, "rewrite the wide table clustered by date and branch"
    )
    compact.add_argument(
        "--file-mb", type=int, default=FILE_BYTES >> 20, help="size of a file"
    )

    expire = add_command(
        "expire", _expire, "give up old releases, and list the folders that are free"
    )
    expire.add_argument(
        "--keep", type=int, default=2, help="releases to keep (default: 2)"
    )

    add_command(
        "releases",
        _list_releases,
        "list the kept releases, oldest first, and where their tables lie",
    )

    restore = add_command(
        "restore", _restore, "make the tables of a kept release current again"
    )
    restore.add_argument("release", type=int, help="its number")

    tables_help = "folder of <table>.parquet inputs"
    nightly = add_command(
        "nightly",
        _nightly,
        "add new rows to the wide table and the year mart",
        tables_help,
    )
    nightly.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today() - timedelta(days=1),
        help="last day of arrivals to load, which must be over (default: yesterday)",
    )
    nightly.add_argument(
        "--shard-size",
        type=int,
        default=ORDERS_PER_SHARD,
        help="order numbers per shard: about a night's orders, and the same on every run",
    )
    nightly.add_argument(
        "--compact", action="store_true", help="also merge the wide table's files"
    )

    trigger_options = {
        "metavar": "INTERVAL",
        "help": "keep watching, such as '1 minute'",
    }
    land = add_command(
        "land",
        _land,
        "land newly arrived nightly files",
        "folder that branches upload to",
    )
    land.add_argument("--every", **trigger_options)

    stream = add_command(
        "stream",
        _stream,
        "process the files that are new in a table's folder",
        tables_help,
    )
    stream.add_argument("job", choices=catalog.STREAMS)
    stream.add_argument("--every", **trigger_options)

    run = add_command("run", _run_query, "run a named query", tables_help)
    run.add_argument("query", choices=catalog.QUERIES, metavar="QUERY")
    run.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a setting of the query",
        **key_value_options,
    )

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )
    return parser
