"""Helpers for decoding, filtering and summarizing a phone backup's message table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.times import date_from_nanos
from tallyhouse.functions.values import recode

# Phone backups store timestamps as nanoseconds since this date.
EPOCH = "2001-01-01"
SENDERS = {1: "me", 0: "other"}


def filter_by_conversation(
    messages: DataFrame, handle_id: int | None = None
) -> DataFrame:
    """Filter messages to the given ``handle_id``, or to any non-null one if it is omitted."""
    handle_col = col("handle_id")
    return messages.where(
        handle_col.isNotNull() if handle_id is None else handle_col == handle_id
    )


def sender() -> Column:
    """Map ``is_from_me`` to ``me`` or ``other``, or to null for an unrecognized value."""
    return recode(col("is_from_me"), SENDERS)


def sent_on() -> Column:
    """Return the date a message was sent."""
    return date_from_nanos(col("date_ns"), EPOCH)


def summarize_conversations(messages: DataFrame) -> DataFrame:
    """Return each conversation's message counts (total, by sender, with text) and date range."""
    return (
        filter_by_conversation(messages)
        .groupBy("handle_id")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(sender() == name).alias(f"from_{name}")
                for name in SENDERS.values()
            ),
            count_if(col("body") != "").alias("with_text"),
            F.min(sent_on()).alias("first_day"),
            F.max(sent_on()).alias("last_day"),
        )
    )
