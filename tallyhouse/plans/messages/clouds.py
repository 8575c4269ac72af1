"""Compute word cloud terms and weights per conversation. Rendering is left to the caller."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from tallyhouse.functions.text import without_plural_s, words_and_breaks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.messages.word_counts import is_stop_word, tokenize
from tallyhouse.scratch import materialize, materialize_if_large

CLOUD_SIZE = 200
# A bigram is treated as a phrase if its likelihood-ratio statistic exceeds this value.
PHRASE_THRESHOLD = 30.0


def word_cloud(messages: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Return each conversation's top words, with a ``weight`` relative to its most frequent one."""
    by_word = tokenize(messages, "body", ["handle_id"]).groupBy("handle_id", "word")
    return _top_weighted_terms(by_word.agg(F.count("*").alias("n")), "word", size)


def phrase_cloud(
    messages: DataFrame, size: int = CLOUD_SIZE, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """Build a word cloud of unigrams and two-word phrases, with plurals normalized.

    A plural is merged into its singular if both occur in the conversation. A bigram of two distinct
    words is a phrase if it occurs more than once and far more often than expected by chance
    (Dunning 1993, "Accurate methods for the statistics of surprise and coincidence"). A phrase's
    occurrences are subtracted from the counts of its component words.
    """
    bigrams = materialize(_count_bigrams(messages))
    unigrams = materialize_if_large(
        bigrams.groupBy("handle_id", "stem").agg(
            expr("if(any(has_singular), stem, stem || 's') AS word"),
            expr("sum(n) AS n"),
        )
    )
    projections = [
        {"term": "word || ' ' || next_word", "is_phrase": "true", "n": "n"},
        {"term": "word", "is_phrase": "false", "n": "-n"},
        {"term": "next_word", "is_phrase": "false", "n": "-n"},
    ]
    counts = (
        stack(
            _find_collocations(bigrams, unigrams, threshold), ["handle_id"], projections
        )
        .union(unigrams.selectExpr("handle_id", "word", "false", "n"))
        .groupBy("handle_id", "term", "is_phrase")
        .agg(F.sum("n").alias("n"))
    )
    return _top_weighted_terms(counts.where("n > 0"), "term", size)


def _count_bigrams(messages: DataFrame) -> DataFrame:
    """Count (``stem``, ``next_stem``) pairs; ``next_stem`` is null if no valid token is next."""
    tokenized = messages.select(
        "handle_id", words_and_breaks(col("body")).alias("parts")
    )
    bigram_expr = "inline_outer(arrays_zip(parts, slice(parts, 2, size(parts)))) AS (word, next_word)"

    def is_valid_token(column: str) -> Column:
        return (col(column) != "") & ~is_stop_word(column)

    stems = {
        "stem": without_plural_s(col("word")),
        "next_stem": when(
            is_valid_token("next_word"), without_plural_s(col("next_word"))
        ),
    }
    return (
        tokenized.selectExpr("handle_id", bigram_expr)
        .where(is_valid_token("word"))
        .withColumns(stems)
        .groupBy("handle_id", *stems)
        .agg(expr("count(*) AS n"), expr("any(word = stem) AS has_singular"))
    )


def _find_collocations(
    bigrams: DataFrame, unigrams: DataFrame, threshold: float
) -> DataFrame:
    first_word_counts = unigrams.toDF("handle_id", "stem", "word", "n_first")
    second_word_counts = unigrams.toDF(
        "handle_id", "next_stem", "next_word", "n_second"
    )
    totals = unigrams.groupBy("handle_id").agg(F.sum("n").alias("total"))
    candidates = lookup_join(
        bigrams.where("stem != next_stem AND n > 1"), totals, ["handle_id"], "inner"
    )
    candidates = lookup_join(
        candidates, first_word_counts, ["handle_id", "stem"], "inner"
    )
    candidates = lookup_join(
        candidates, second_word_counts, ["handle_id", "next_stem"], "inner"
    )
    return candidates.where("n / n_first > n_second / total").where(
        _likelihood_ratio() > threshold
    )


def _likelihood_ratio() -> Column:
    """Compute the G-squared statistic of a bigram's 2x2 (first by second word) contingency table."""

    def sum_xlogx_sql(*counts: str) -> str:
        return " + ".join(
            f"if({count} > 0, ({count}) * ln({count}), 0)" for count in counts
        )

    cells = sum_xlogx_sql(
        "n", "n_first - n", "n_second - n", "total - n_first - n_second + n"
    )
    margins = sum_xlogx_sql(
        "n_first", "total - n_first", "n_second", "total - n_second"
    )
    return expr(f"2 * ({cells} + {sum_xlogx_sql('total')} - ({margins}))")


def _top_weighted_terms(counts: DataFrame, term_col: str, size: int) -> DataFrame:
    top_terms = top_k(counts, ["handle_id"], [desc("n"), term_col], size, "place").drop(
        "place"
    )
    return top_terms.withColumn(
        "weight", col("n") / F.max("n").over(Window.partitionBy("handle_id"))
    )
