"""Tests for the text processing jobs. All messages built here are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.functions.text import STOP_WORDS
from tallyhouse.plans.messages import clouds, duckdb_sql, export, queries, word_counts
from tallyhouse.sources.schemas import TEXT_MESSAGES
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    group_by_first_column,
    make_df,
    name_of,
    run_sql,
)

EXPECTED = {
    queries.message_conversation_overview: duckdb_sql.CONVERSATION_OVERVIEW,
    queries.message_top_words: duckdb_sql.TOP_MESSAGE_WORDS,
    queries.document_top_words: duckdb_sql.TOP_DOCUMENT_WORDS,
    queries.message_vocabulary: duckdb_sql.VOCABULARY,
    queries.message_word_cloud_weights: duckdb_sql.WORD_CLOUDS,
    queries.message_text_export: duckdb_sql.EXPORTED_LINES,
}
PHRASE_CLOUDS = {
    "text_messages": queries.message_word_cloud_phrases,
    "chat_messages": queries.chat_word_cloud_phrases,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_all_frequent_words_are_reported_within_error_bounds(spark, data_dir):
    counts = Counter(
        {word: n for word, n, *_ in run_sql(data_dir, duckdb_sql.VOCABULARY)[1]}
    )
    margin = 0.001 * counts.total()
    reported = queries.message_frequent_words_approx(spark, data_dir).collect()
    assert {word for word, n in counts.items() if n >= 2 * margin} <= {
        row.word for row in reported
    }
    for word, estimate, total in reported:
        assert counts[word] >= margin and total == counts.total()
        assert estimate == pytest.approx(counts[word], abs=margin)


def make_messages(spark, *bodies, handle_id=1):
    rows = [
        (100 * handle_id + n, handle_id, n % 3, 0, body)
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, TEXT_MESSAGES, rows)


def test_top_words_filters_conversation_and_stop_words_and_breaks_ties_by_first_use(
    spark,
):
    messages = make_messages(spark, "LOL zebra, the apple", "lol kiwi kiwi", None)
    all_messages = messages.union(make_messages(spark, "other", handle_id=2))
    top = word_counts.top_message_words(
        all_messages, handle_id=1, k=2, extra_stop_words=["Lol"]
    )
    assert_rows(top, [(1, "kiwi", 2, 0.5, 1), (1, "zebra", 1, 0.25, 2)])


def test_export_appends_only_new_messages(spark, tmp_path):
    path = str(tmp_path / "export")
    bodies = [' "a"\tb ', None, "c\r\nd"]
    export.export_text(make_messages(spark, *bodies[:2]), path)
    all_messages = make_messages(spark, *bodies).union(
        make_messages(spark, "e", handle_id=2)
    )
    export.export_text(all_messages, path, handle_id=1, append=True)
    assert_rows(
        export.read_export(spark, path).drop("message_id"),
        [(1, 1, "other", ' "a"\tb '), (1, 2, "me", ""), (1, 3, None, "c  d")],
    )


def test_phrase_cloud_subtracts_phrases_from_word_counts_and_merges_plurals(spark):
    filler = " ".join(f"word{n}" for n in range(300))
    bodies = ["Ice cream!"] * 5 + [
        "ice creams",
        "ice, cream",
        "cats cat news news",
        filler,
    ]
    cloud = clouds.phrase_cloud(make_messages(spark, *bodies), size=5)
    assert_rows(
        cloud.select("term", "n"),
        [("ice cream", 6), ("cat", 2), ("news", 2), ("cream", 1), ("ice", 1)],
    )


@pytest.mark.parametrize("table", PHRASE_CLOUDS)
def test_phrase_clouds_match_python_reference(spark, data_dir, table):
    sql = f"SELECT handle_id, body FROM {table} WHERE handle_id NOT NULL AND body NOT NULL"
    expected = []
    for handle_id, rows in group_by_first_column(run_sql(data_dir, sql)[1]).items():
        terms = reference_term_counts([body for _, body in rows])
        top = sorted(terms.items(), key=lambda item: (-item[1], item[0]))[
            : clouds.CLOUD_SIZE
        ]
        expected += [
            (handle_id, term, " " in term, n, n / top[0][1]) for term, n in top
        ]
    phrases = {term for _, term, is_phrase, *_ in expected if is_phrase}
    assert "well known" in phrases if table == "text_messages" else phrases
    assert_rows(PHRASE_CLOUDS[table](spark, data_dir), expected)


def reference_term_counts(bodies):
    punctuation = r"[^\w \t-\r]"
    normalized_bodies = [
        re.sub(rf"(?<=\w){punctuation}(?=\w)", " ", body.lower()) for body in bodies
    ]
    segments = [
        segment.split()
        for body in normalized_bodies
        for segment in re.split(punctuation, body)
    ]
    vocabulary = {word for segment in segments for word in segment} - STOP_WORDS

    def normalize_word(word):
        is_plural = re.search(r"[^\W\d_]{3}(?<!s)s$", word) and word[:-1] in vocabulary
        return (word[:-1] if is_plural else word) if word in vocabulary else None

    segments = [list(map(normalize_word, segment)) for segment in segments]
    unigrams = Counter(word for segment in segments for word in segment if word)
    bigrams = Counter(
        (a, b)
        for segment in segments
        for a, b in pairwise(segment)
        if a and b and a != b
    )
    terms, total = unigrams.copy(), unigrams.total()
    for (a, b), n in bigrams.items():
        if n > 1 and n * total > unigrams[a] * unigrams[b]:
            if g_squared(n, unigrams[a], unigrams[b], total) > clouds.PHRASE_THRESHOLD:
                terms.update({f"{a} {b}": n, a: -n, b: -n})
    return +terms


def g_squared(n_bigram, n_first, n_second, total):
    cells = [
        (n_bigram, n_first, n_second),
        (n_first - n_bigram, n_first, total - n_second),
        (n_second - n_bigram, total - n_first, n_second),
        (total - n_first - n_second + n_bigram, total - n_first, total - n_second),
    ]
    return 2 * sum(
        n * math.log(n * total / (row_total * col_total))
        for n, row_total, col_total in cells
        if n
    )
