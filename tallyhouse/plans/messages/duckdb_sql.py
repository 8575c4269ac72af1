"""The results of the text queries, stated independently in DuckDB SQL for the tests.

DuckDB lower-cases letter by letter, so it differs on the few letters whose lower case depends on
their neighbours or is longer than one letter.
"""

from tallyhouse.functions.text import STOP_WORDS


def tokenize_sql(table: str, text: str) -> str:
    """The rows of a table, once for each kept ``word`` of their text, with its ``place``."""
    return rf"""(
        SELECT * FROM (
            SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (
                SELECT * EXCLUDE ({text}),
                    regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]+') AS words
                FROM {table}))
        WHERE word NOT IN {tuple(sorted(STOP_WORDS))})"""


def _top_words(rows: str, by: str, order: str) -> str:
    return f"""
        SELECT {by}, word, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY {by}) AS share,
            (row_number() OVER (
                PARTITION BY {by} ORDER BY count(*) DESC, min([{order}, place])))::INT AS word_rank
        FROM {rows} GROUP BY {by}, word QUALIFY word_rank <= 20
    """


_MESSAGE_WORDS = tokenize_sql("text_messages", "body")

SENT_ON = """(
    DATE '2001-01-01' + (date_ns // 86400000000000 - (date_ns % 86400000000000 < 0)::INT)::INT)"""

CONVERSATION_OVERVIEW = f"""
    SELECT handle_id, count(*) AS messages, count(*) FILTER (is_from_me = 1) AS from_me,
        count(*) FILTER (is_from_me = 0) AS from_other, count(nullif(body, '')) AS with_text,
        min({SENT_ON}) AS first_day, max({SENT_ON}) AS last_day
    FROM text_messages WHERE handle_id IS NOT NULL GROUP BY handle_id
"""

TOP_MESSAGE_WORDS = _top_words(
    f"{_MESSAGE_WORDS} WHERE handle_id NOT NULL", "handle_id", "message_id"
)

TOP_DOCUMENT_WORDS = _top_words(tokenize_sql("documents", "text"), "lang", "doc_id")

VOCABULARY = f"""
    SELECT word, count(*) AS n, count(*) FILTER (is_from_me = 1) AS n_me,
        count(*) FILTER (is_from_me = 0) AS n_other, count(DISTINCT message_id) AS messages,
        count(DISTINCT handle_id) AS conversations, count(*) / sum(count(*)) OVER () AS share
    FROM {_MESSAGE_WORDS} GROUP BY word
"""

WORD_CLOUDS = f"""
    SELECT handle_id, word, count(*) AS n,
        count(*) / max(count(*)) OVER (PARTITION BY handle_id) AS weight
    FROM {_MESSAGE_WORDS} WHERE handle_id IS NOT NULL GROUP BY handle_id, word
    QUALIFY row_number() OVER (PARTITION BY handle_id ORDER BY count(*) DESC, word) <= 200
"""

EXPORTED_LINES = """
    SELECT handle_id, row_number() OVER (PARTITION BY handle_id ORDER BY message_id) AS seq,
        CASE is_from_me WHEN 1 THEN 'me' WHEN 0 THEN 'other' END AS sender,
        replace(replace(coalesce(body, ''), chr(13), ' '), chr(10), ' ') AS line
    FROM text_messages WHERE handle_id IS NOT NULL
"""
