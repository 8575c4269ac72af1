from datetime import date

from tallyhouse.operators import profile
from tallyhouse.operators.reshape import with_dummies
from tests.helpers import assert_rows, make_df

SCHEMA = "`full name` string, `size.cm` double, day date, unused int"
ROWS = [
    ("a", 1.0, date(2024, 1, 1)),
    ("A", 1.0, None),
    ("", 4.0, None),
    (None, None, None),
]


def test_profiles_support_special_column_names_and_mixed_types(spark):
    df = make_df(spark, SCHEMA, ROWS)
    expected = [
        ("full name", 1, "string", 4, 3, 1, 3),
        ("size.cm", 2, "double", 4, 3, 1, 2),
        ("day", 3, "date", 4, 1, 3, 1),
        ("unused", 4, "int", 4, 0, 4, 0),
    ]
    assert_rows(profile.column_profile(df), expected)
    assert_rows(
        profile.approximate_profile(df), [(row[0], *row[4:]) for row in expected]
    )


def test_profiles_list_columns_of_empty_table(spark):
    empty_df = make_df(spark, "a int", [])
    assert_rows(profile.column_profile(empty_df), [("a", 1, "int", 0, 0, 0, 0)])
    assert_rows(profile.approximate_profile(empty_df), [("a", 0, 0, 0)])


def test_describe_summarizes_numeric_columns(spark):
    assert_rows(
        profile.describe(make_df(spark, SCHEMA, ROWS)),
        [
            ("size.cm", 3, 2.0, 3**0.5, 1.0, 1.0, 1.0, 2.5, 4.0),
            ("unused", 0, *[None] * 7),
        ],
    )


def test_head_and_tail_overlap_for_small_table(spark):
    result = profile.head_and_tail(
        make_df(spark, "line int", zip([30, 10, 20])), ["line"], rows=2
    )
    assert_rows(
        result, [("head", 1, 10), ("head", 2, 20), ("tail", 1, 20), ("tail", 2, 30)]
    )


def test_dummies_follow_code_point_order(spark):
    encoded = with_dummies(
        make_df(spark, "land string", zip(["us", "US", None])), "land", "dummies"
    )
    assert_rows(encoded, [("US", [1, 0]), ("us", [0, 1]), (None, [0, 0])])
