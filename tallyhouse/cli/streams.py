"""Streaming subcommands that incrementally update stored tables from a source directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli.arguments import (
    FORMAT_ARG,
    NAMES_ARG,
    Commands,
    argument,
    flag,
    read_names,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import experiment, games, requests, standings, word_counts
from tallyhouse.streaming.feed import FileFeed

commands = Commands()

_FEED_ARGS = (
    argument("folder", "where the files arrive"),
    argument("store", "the folder of the stored tables and of the stream's progress"),
    argument(
        "--interval",
        "such as '1 minute', to keep running; by default, stop when up to date",
    ),
    argument("--files-per-batch", "take at most this many files at a time", type=int),
)


@commands.job(
    *_FEED_ARGS,
    flag("--landing-zone", "the folder is a landing zone, even if still empty")
)
def stream_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming JSON Lines files into the star schema."""
    store = TableStore(spark, args.store)
    requests.keep_warehouse_current(store, _build_feed(args, "json"), args.landing_zone)


@commands.job(*_FEED_ARGS, FORMAT_ARG)
def stream_status_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update request counts by creation date, agency and status."""
    requests.keep_status_counts_current(
        TableStore(spark, args.store), _build_feed(args, args.format)
    )


@commands.job(*_FEED_ARGS, FORMAT_ARG)
def stream_ab_test(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the experiment's counts and test results."""
    experiment.keep_test_current(
        TableStore(spark, args.store), _build_feed(args, args.format)
    )


@commands.job(*_FEED_ARGS, FORMAT_ARG)
def stream_games(spark: SparkSession, args: Namespace) -> None:
    """Append new games from incoming logs to the game table."""
    games.append_new_games(
        TableStore(spark, args.store), _build_feed(args, args.format)
    )


@commands.job(*_FEED_ARGS, NAMES_ARG, FORMAT_ARG)
def stream_standings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the standings for all leagues."""
    store = TableStore(spark, args.store)
    name_lookups = read_names(spark, args)
    standings.keep_standings_current(
        store, _build_feed(args, args.format), name_lookups
    )


@commands.job(*_FEED_ARGS, FORMAT_ARG)
def stream_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update monthly word counts."""
    word_counts.keep_word_counts_current(
        TableStore(spark, args.store), _build_feed(args, args.format)
    )


def _build_feed(args: Namespace, file_format: str) -> FileFeed:
    return FileFeed(args.folder, file_format, args.files_per_batch, args.interval)
