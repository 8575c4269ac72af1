import pytest

from tallyhouse.operators import repeats
from tallyhouse.operators.ranking import keep_first
from tests.helpers import assert_rows, make_df


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_keeps_first_row_per_key_even_with_saturated_bitmap(spark, monkeypatch, words):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    # (7, null) and (null, 7) produce a hash collision in Spark.
    keys = [
        (None, None),
        *((number, number) for number in range(900)),
        (7, None),
        (None, 7),
    ]
    first_rows = [(*key, 1) for key in keys]
    later_rows = [(*key, 2) for key in keys[:600]]
    df = make_df(
        spark, "a int, b int, arrival int", [*later_rows, *first_rows, *first_rows[:50]]
    )
    assert_rows(repeats.drop_sparse_duplicates(df, ["a", "b"], ["arrival"]), first_rows)


@pytest.mark.parametrize("size", [0, 5])
def test_preserves_unique_rows(spark, size):
    assert_rows(
        repeats.drop_sparse_duplicates(spark.range(size), ["id"], ["id"]),
        zip(range(size)),
    )


def test_only_duplicate_keys_are_compared(spark, monkeypatch, either_size):
    captured_dfs = []

    def spy_keep_first(df, key, order):
        captured_dfs.append(df)
        return keep_first(df, key, order)

    monkeypatch.setattr(repeats, "keep_first", spy_keep_first)
    deduplicated = repeats.drop_sparse_duplicates(
        spark.range(1000).union(spark.range(2)), ["id"], ["id"]
    )
    assert_rows(deduplicated, zip(range(1000)))
    assert_rows(captured_dfs[0].select("id"), zip([0, 0, 1, 1]))
