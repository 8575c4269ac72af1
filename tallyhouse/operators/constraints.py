"""Primary key, foreign key and check constraints, which plain files do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.sql_text import quoted, string_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import unpivot_columns
from tallyhouse.sizing import is_small


class ConstraintError(Exception):
    """Raised when a primary key or foreign key violation must fail the job."""


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the ``parent`` key column of the same name."""

    column: str
    parent: DataFrame


def require(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Return ``df`` with a lazily evaluated assertion that every row satisfies ``condition``."""
    return df.where(assert_true(condition, message).isNull())


def require_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazily evaluated assertion that ``key`` is unique.

    Intended for output that is already grouped by the key, where it adds no shuffle. For raw data,
    which may contain many duplicates, use ``key_violations``.
    """
    counted = df.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
    return require(counted, col("_copies") == 1, f"repeated {', '.join(key)}").drop(
        "_copies"
    )


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row counts."""
    has_null = " OR ".join(f"{quoted(column)} IS NULL" for column in key)
    violation = when(expr(has_null), "null_key").when(F.count("*") > 1, "repeated")
    key_counts = df.groupBy(*key).agg(
        violation.alias("problem"), F.count("*").alias("n")
    )
    return key_counts.where("problem IS NOT NULL")


def check_star(
    fact: DataFrame, fact_key: str, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``ConstraintError`` unless the star schema has unique keys and referential integrity.

    ``dimensions`` maps each bigint foreign key of the fact table to the dimension keyed by it. Each
    task shuffles only its distinct ids, and ``fact_key`` needs no shuffle if the fact table is
    bucketed by it.
    """
    id_dfs = [
        unpivot_columns(fact, list(dimensions), "bigint").withColumn(
            "defines", lit(False)
        ),
        *(
            unpivot_columns(dimension, [key], "bigint").withColumn("defines", lit(True))
            for key, dimension in dimensions.items()
        ),
    ]
    invalid_ids = (
        reduce(DataFrame.unionByName, id_dfs)
        .groupBy("column_name", "value")
        .agg(count_if("defines").alias("definitions"))
        .where("definitions != 1 OR value IS NULL")
        .withColumn("value", col("value").cast("string"))
    )
    invalid_keys = key_violations(fact, [fact_key])
    violations = invalid_ids.union(
        invalid_keys.select(lit(fact_key), col(fact_key).cast("string"), "n")
    )
    examples = violations.orderBy("column_name", "value").take(5)
    if examples:
        details = "; ".join(
            f"{key} {value} has {count} rows" for key, value, count in examples
        )
        raise ConstraintError(f"every id needs exactly one row, but {details}")


def with_foreign_key_violations(
    child: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add a ``reason`` column listing the foreign keys each row violates, null for valid rows."""
    flagged = child
    for i, foreign_key in enumerate(foreign_keys):
        flagged = _with_violation_flag(flagged, child, foreign_key, f"_broken_{i}")
    messages_sql = ", ".join(
        f"if(_broken_{i}, {string_literal(f'unknown {foreign_key.column}')}, NULL)"
        for i, foreign_key in enumerate(foreign_keys)
    )
    reason = expr(f"nullif(concat_ws(', ', {messages_sql}), '')")
    return flagged.select(*child.columns, reason.alias("reason"))


def _with_violation_flag(
    df: DataFrame, child: DataFrame, foreign_key: ForeignKey, flag_col: str
) -> DataFrame:
    column = foreign_key.column
    parent_keys = foreign_key.parent.select(column)
    if is_small(parent_keys):
        joined = lookup_join(
            df, parent_keys.distinct().withColumn(flag_col, lit(False)), [column]
        )
        return joined.withColumn(flag_col, coalesce(flag_col, isnotnull(column)))
    # There are usually few orphan keys, so joining to those avoids shuffling the child table.
    orphan_keys = (
        child.select(column).dropna().distinct().join(parent_keys, column, "left_anti")
    )
    return lookup_join(df, orphan_keys.withColumn(flag_col, lit(True)), [column])
