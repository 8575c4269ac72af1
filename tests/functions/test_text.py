"""Tests for the text, JSON and SQL string functions. All input text is synthetic."""

from pyspark.sql.functions import expr

from tallyhouse.functions import text
from tallyhouse.functions.json_text import parse_json_object, split_json_array
from tallyhouse.functions.sql_text import is_one_of, quoted
from tests.helpers import assert_column_mapping, make_df, collect_sorted_rows


def test_tokenizes_into_lowercase_unicode_words(spark):
    expected = {
        "Don't STOP_me, 2nite!": ["don", "t", "stop_me", "2nite"],
        "Привет 世界 😀 Café": ["привет", "世界", "café"],
        "cafés": ["cafe", "s"],
        "": [],
        None: None,
    }
    assert_column_mapping(spark, text.words, "string", expected)


def test_punctuation_emits_break_unless_it_joins_words(spark):
    expected = {
        "Ice \n cream, please?!": ["ice", "cream", "", "please", ""],
        "well-known at 7:30": ["well", "known", "at", "7", "30"],
        "well - known...then": ["well", "", "known", "", "then"],
    }
    assert_column_mapping(spark, text.words_and_breaks, "string", expected)


def test_strips_only_single_trailing_s_from_longer_words(spark):
    expected = {
        "cats": "cat",
        "cafés": "café",
        "glass": "glass",
        "bus": "bus",
        "1990s": "1990s",
    }
    assert_column_mapping(spark, text.without_plural_s, "string", expected)


def test_folds_precomposed_and_combining_accents(spark):
    expected = {
        "beyoncé": "beyonce",
        "beyoncé": "beyonce",
        "mỹ tâm": "my tam",
        "東京": "東京",
    }
    assert_column_mapping(spark, text.fold_accents, "string", expected)


def test_parse_json_object_returns_null_for_malformed_input(spark):
    expected = {
        ' {"a": 1, "other": [2]}\n': {"a": 1},
        "{}": {"a": None},
        '{"A": 1}': {"a": None},
        '{"a": 1, "other": ': None,
        '{"a": 1} trailing': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1}]}': None,
        "{'a': 1}": None,
        "": None,
        None: None,
    }
    malformed = [
        '{"a": 1, "x": NaN}',
        '{"a": 1}], "x": [1',
        '{"a": 1}, {}]}',
        '{"a": 1}, {"a": 2}',
    ]
    expected |= dict.fromkeys(malformed)
    assert_column_mapping(
        spark, lambda column: parse_json_object(column, "a int"), "string", expected
    )


def test_split_json_array_returns_null_for_malformed_input(spark):
    expected = {' [{"a":1}, 2, null]\n': ['{"a":1}', "2", None], "[]": []}
    expected |= dict.fromkeys(
        ["", "{}", "[1", "[1] x", "[1], [2]", "[NaN]", '[1]], "x": [[2]']
    )
    assert_column_mapping(spark, split_json_array, "string", expected)


def test_sql_helpers_escape_quotes_and_backslashes(spark):
    values = ["it's", "back\\slash", "plain"]
    df = make_df(spark, "value string", zip(values)).toDF("odd `name`")
    assert collect_sorted_rows(df.where(is_one_of("odd `name`", values[:2]))) == [
        ("back\\slash",),
        ("it's",),
    ]
    assert (
        df.where(is_one_of("odd `name`", []))
        .select(expr(quoted("odd `name`")))
        .isEmpty()
    )
