"""Word frequencies. Words are aggregated map-side, so only partial counts are shuffled."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, posexplode

from tallyhouse.functions.sql_text import is_one_of
from tallyhouse.functions.text import STOP_WORDS, words
from tallyhouse.functions.times import month_start
from tallyhouse.operators.frequency import with_share
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.plans.messages.backup import filter_by_conversation, sent_on
from tallyhouse.scratch import materialize_if_large


def is_stop_word(column: str, extra_stop_words: Iterable[str] = ()) -> Column:
    """Return whether the already lowercased word in ``column`` is a stop word."""
    return is_one_of(column, STOP_WORDS | {word.lower() for word in extra_stop_words})


def tokenize(
    df: DataFrame,
    text: str,
    keep_columns: Sequence[str] = (),
    extra_stop_words: Iterable[str] = (),
) -> DataFrame:
    """Explode text into one row per ``word`` and its position (``place``), dropping stop words."""
    tokens = df.select(
        *keep_columns, posexplode(words(col(text))).alias("place", "word")
    )
    return tokens.where(~is_stop_word("word", extra_stop_words))


def top_words(
    df: DataFrame,
    by: str,
    order: str,
    text: str,
    k: int = 20,
    extra_stop_words: Iterable[str] = (),
) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their share of the group's word count.

    Ties are broken by first occurrence: by the integer column ``order``, then by position in the text.
    """
    # Pack the sort key into one number, not a struct: hash aggregation needs fixed-width values.
    offset_df = df.withColumn(order, col(order).cast("decimal(19, 0)") * 2**31)
    sort_key = col(order) + col("place")
    counts = materialize_if_large(
        tokenize(offset_df, text, [by, order], extra_stop_words)
        .groupBy(by, "word")
        .agg(count("*").alias("n"), F.min(sort_key).alias("first_seen"))
    )
    top_counts = top_k(counts, [by], [desc("n"), "first_seen"], k, "word_rank")
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    with_total = null_safe_join(top_counts, totals, [by], "inner")
    return with_total.select(by, "word", "n", expr("n / total AS share"), "word_rank")


def top_message_words(
    messages: DataFrame,
    handle_id: int | None = None,
    k: int = 20,
    extra_stop_words: Iterable[str] = (),
) -> DataFrame:
    """Return ``top_words`` for the given conversation, or for every conversation by default."""
    filtered = filter_by_conversation(messages, handle_id)
    return top_words(filtered, "handle_id", "message_id", "body", k, extra_stop_words)


def vocabulary(messages: DataFrame) -> DataFrame:
    """Return each word's total and per-sender frequency, share, and message and conversation counts."""
    # Explode each message's distinct words followed by all its words. The distinct prefix gives
    # the number of messages per word without shuffling message ids.
    tokenized = messages.withColumn("all", words(col("body"))).selectExpr(
        "handle_id",
        "is_from_me",
        "array_distinct(all) AS once",
        "size(once) AS split",
        "all",
    )
    tokens = tokenized.selectExpr("*", "posexplode(concat(once, all)) AS (at, word)")
    count_conditions = {
        "n": "at >= split",
        "n_me": "at >= split AND is_from_me = 1",
        "n_other": "at >= split AND is_from_me = 0",
        "messages": "at < split",
    }
    counts = (
        tokens.where(~is_stop_word("word"))
        .groupBy("word")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            count_distinct("handle_id").alias("conversations"),
        )
    )
    return with_share(counts)


def monthly_counts(messages: DataFrame) -> DataFrame:
    """Count occurrences of each word by month."""
    with_month = messages.where("date_ns IS NOT NULL").withColumn(
        "sent_month", month_start(sent_on())
    )
    by_month = tokenize(with_month, "body", ["sent_month"]).groupBy(
        "sent_month", "word"
    )
    return by_month.agg(count("*").alias("n"))
