import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import ConstraintError, ForeignKey
from tests.helpers import assert_rows, make_df


def test_duplicate_key_raises_even_on_count(spark):
    validated_df = constraints.require_unique(
        make_df(spark, "id int", zip([1, 2, 2])), ["id"]
    )
    with pytest.raises(SparkRuntimeException, match="repeated id"):
        validated_df.count()


def test_key_violations_reports_duplicate_and_null_keys(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, 2), (1, 2), (1, None)])
    violations = constraints.key_violations(df, ["a", "b"])
    assert_rows(violations, [(1, 2, "repeated", 2), (1, None, "null_key", 1)])


def test_reports_foreign_key_violations_and_ignores_nulls(spark, either_size):
    child_df = make_df(
        spark, "team string, park string", [("A", "P"), ("a", "P"), ("B", "Q"), ()]
    )
    foreign_keys = [
        ForeignKey("team", make_df(spark, "team string", zip("AAC"))),
        ForeignKey("park", make_df(spark, "park string", zip("P"))),
    ]
    assert_rows(
        constraints.with_foreign_key_violations(child_df, foreign_keys),
        [
            ("A", "P", None),
            ("a", "P", "unknown team"),
            ("B", "Q", "unknown team, unknown park"),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("facts", "members", "complaint"),
    [
        ([("a", 1), ("a", 1)], [1], "id a has 2 rows"),
        ([("a", 2)], [1], "shop_id 2 has 0 rows"),
        ([("a", 1)], [1, 1], "shop_id 1 has 2 rows"),
        ([("a", None)], [1], "shop_id None has 0 rows"),
    ],
)
def test_invalid_star_schema_raises_constraint_error(spark, facts, members, complaint):
    fact_df = make_df(spark, "id string, shop_id bigint", facts)
    shops_df = make_df(spark, "shop_id bigint", zip(members))
    with pytest.raises(ConstraintError, match=complaint):
        constraints.check_star(fact_df, "id", {"shop_id": shops_df})
