"""Quoting helpers for expressions built as SQL strings.

Each Column method call is a round trip to the JVM, so expressions that span a hundred columns
or values are much faster to build as a single string.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build a SQL ``IN`` predicate, as an alternative to ``isin`` for long lists of strings."""
    in_list = ", ".join(map(string_literal, sorted(values)))
    return expr(f"{quoted(column)} IN ({in_list})" if in_list else "false")
