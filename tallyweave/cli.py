"""Command-line interface. Exits with status 0 on success and 1 on any failure."""

import argparse
import sys
from collections.abc import Callable, Sequence
from typing import NoReturn

from pyspark.sql import SparkSession

from tallyweave import queries
from tallyweave.jobs.join_files import inner_join_files, read_records
from tallyweave.jobs.merge_runs import merge_count_files
from tallyweave.jobs.partition_sweep import PARTITION_COUNTS, sweep_partitions
from tallyweave.jobs.word_count import word_count_files
from tallyweave.session import build_session
from tallyweave.sources.publish import new_output_folder
from tallyweave.sources.run_folders import read_run_folders
from tallyweave.sources.store import Store
from tallyweave.sources.text import stream_lines
from tallyweave.streaming.counts import count_file_words


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    try:
        args = _build_parser().parse_args(argv)
        args.run(build_session(f"tallyweave {args.command}"), args)
    except Exception as error:
        print(f"tallyweave: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words of text files into sorted word TAB count text."""
    word_count_files(spark, args.input, args.output, args.shards)


def _run_join(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inner join two key TAB payload inputs into key TAB left TAB right text."""
    inner_join_files(
        spark, args.left, args.right, args.output, args.partitions, args.line_sep
    )


def _run_partition_sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Time the join of two key TAB payload inputs at several partition counts."""
    left = read_records(spark, args.left, "lv", args.line_sep)
    right = read_records(spark, args.right, "rv", args.line_sep)
    sweep_partitions(left, right, "k", args.report, args.partitions).show(
        len(args.partitions)
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add up the last finished run of each corpus under RUNS/<corpus>/<run number>."""
    merge_count_files(read_run_folders(spark, args.runs), args.output)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored word count of the text files that land in a folder."""
    lines = stream_lines(spark, args.input, args.files_per_batch, args.await_uploads)
    count_file_words(lines, Store(spark, args.store), args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables, and write its result as Parquet."""
    with new_output_folder(spark, args.output) as staging_dir:
        queries.discover_queries()[args.name](spark, args.data_dir).write.parquet(
            staging_dir
        )


class _RaisingArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        raise ValueError(message)


def _build_parser() -> argparse.ArgumentParser:
    parser = _RaisingArgumentParser(
        prog="tallyweave", description="Word counts and inner joins on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    layout = add_command(
        "word-count", _run_word_count, "input", "output"
    ).add_mutually_exclusive_group()
    layout.add_argument(
        "--shards", type=int, help="hash the words into this many sorted files"
    )
    layout.add_argument(
        "--single-file",
        dest="shards",
        action="store_const",
        const=1,
        help="write one file",
    )

    join = add_command("join", _run_join, "left", "right", "output")
    join.add_argument(
        "--partitions", type=int, help="join in exactly this many partitions"
    )
    sweep = add_command("sweep", _run_partition_sweep, "left", "right", "report")
    sweep.add_argument(
        "--partitions",
        type=int,
        nargs="+",
        default=PARTITION_COUNTS,
        help="the counts to try",
    )
    for command_parser in (join, sweep):
        command_parser.add_argument(
            "--crlf",
            dest="line_sep",
            action="store_const",
            const="\r\n",
            default="\n",
            help="lines end in CRLF",
        )

    add_command("merge-runs", _run_merge, "runs", "output")

    watch = add_command("watch", _run_watch, "input", "store")
    watch.add_argument(
        "--every", help='keep running, with a trigger interval such as "1 minute"'
    )
    watch.add_argument(
        "--files-per-batch", type=int, help="take in at most this many files at a time"
    )
    watch.add_argument(
        "--await-uploads",
        action="store_true",
        help="let files named *._COPYING_ wait for their rename",
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("output")
    return parser
