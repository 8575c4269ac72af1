import math

from tallyhouse.functions import values
from tests.helpers import assert_column_mapping


def test_recode_returns_null_for_unmapped_values(spark):
    expected = {"Yes": 1, "No": 0, "yes": None, None: None}
    assert_column_mapping(
        spark, lambda text: values.recode(text, {"Yes": 1, "No": 0}), "string", expected
    )


def test_bins_include_upper_bound_only(spark):
    expected = {-1: None, 0: "none", 1: "few", 3: "few", 4: None, None: None}

    def assign_bin(value):
        return values.labelled_bins(value, [-1, 0, 3], ["none", "few"])

    assert_column_mapping(spark, assign_bin, "int", expected)


def test_decades_truncate_toward_zero_and_are_capped(spark):
    expected = {-15: -1, -1: 0, 9: 0, 10: 1, 99: 9, 115: 9, None: None}
    assert_column_mapping(spark, values.decade, "int", expected)


def test_is_finite_is_false_for_infinity_and_nan(spark):
    expected = {
        1e308: True,
        math.inf: False,
        -math.inf: False,
        math.nan: False,
        None: None,
    }
    assert_column_mapping(spark, values.is_finite, "double", expected)


def test_contains_any_treats_regex_characters_literally(spark):
    expected = {"a.c": True, "abc": False, "x|y": True, "x": False}
    assert_column_mapping(
        spark,
        lambda text: values.contains_any(text, ["a.c", "x|y"]),
        "string",
        expected,
    )
