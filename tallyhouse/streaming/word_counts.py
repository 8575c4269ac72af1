"""Streaming job that updates monthly word counts as messages arrive."""

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import accumulate_totals
from tallyhouse.plans.messages.word_counts import monthly_counts
from tallyhouse.scratch import materialize
from tallyhouse.sources import schemas
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feed import FileFeed

WORD_COUNTS_TABLE = "monthly_word_counts"

_SCHEMA = "sent_month date, word string, n bigint"
_KEY = ("sent_month", "word")


def keep_word_counts_current(store: TableStore, feed: FileFeed) -> None:
    """Count the words in each micro-batch and add them to the stored counts."""
    with store.transaction():
        store.create(WORD_COUNTS_TABLE, _SCHEMA, _KEY)

    def prepare(messages: DataFrame) -> DataFrame:
        return messages.select("date_ns", "body")

    def merge_batch(messages: DataFrame) -> None:
        batch_counts = materialize(monthly_counts(messages))
        store.add(
            WORD_COUNTS_TABLE,
            accumulate_totals(store.read(WORD_COUNTS_TABLE), batch_counts, _KEY),
        )

    feed.follow(store, WORD_COUNTS_TABLE, schemas.TEXT_MESSAGES, prepare, merge_batch)
