"""Unpivot columns and one-hot encode categories, always in one scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, transform

from tallyhouse.functions.sql_text import quoted, string_literal
from tallyhouse.scratch import materialize_if_large


def stack(
    df: DataFrame, keep: Sequence[str], projections: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per input row and projection, with the ``keep`` columns first.

    A projection maps output columns to SQL expressions, and all projections must list the same
    columns in the same order. This replaces a union, which would scan the input once per projection.
    """
    structs = ", ".join(
        f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in projection.items())})"
        for projection in projections
    )
    return df.selectExpr(*map(quoted, keep), f"inline(array({structs}))")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value``, cast to ``value_type``."""
    projections = (
        {
            "column_name": string_literal(name),
            "value": f"CAST({quoted(name)} AS {value_type})",
        }
        for name in columns
    )
    return stack(df, keep, projections)


def with_dummies(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a one-hot array with one entry per distinct non-null value of ``column``, in sort order.

    The list of values is sent to every task; it is no longer than the array in each output row.
    """
    df = materialize_if_large(df)
    levels = df.agg(sort_array(collect_set(column))).scalar()
    dummies = transform(name, lambda level: level.eqNullSafe(col(column)).cast("int"))
    return df.withColumn(name, levels).withColumn(name, dummies)
