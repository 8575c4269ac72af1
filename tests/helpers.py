"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

import math
import random
import re
from collections import defaultdict, namedtuple
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS_BY_TABLE

SKEWED_SCHEMA = "name string, id bigint, amount int"
SkewedRow = namedtuple("SkewedRow", "name id amount")


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_skewed_rows(n_rows):
    """Generate shuffled rows with unique IDs. About half share a hot key, and one key is null."""
    rng = random.Random(n_rows)
    names = ["hot"] * 12 + [None, *(f"g{i}" for i in range(11))]
    ids = rng.sample(range(n_rows), n_rows)
    return [SkewedRow(rng.choice(names), row_id, rng.randint(-5, 20)) for row_id in ids]


def group_by_first_column(rows):
    """Group rows into lists keyed by their first column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), sorted(result.fetchall(), key=_sort_key)


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df, expected):
    """Assert that ``df`` has the expected rows in any order, comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_column_mapping(spark, column_fn, data_type, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    df = make_df(spark, f"value {data_type}", zip(expected))
    results = df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()
    assert dict(zip(expected, results, strict=True)) == expected


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.selectExpr("spark_partition_id()").toArrow().column(0)
    return np.bincount(partition_ids).max() / len(partition_ids)


def fail(*_):
    """Raise an error to simulate a job failure at the step this stub replaces."""
    raise RuntimeError("stopped for the test")


def plan_of(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every DataFrame written in the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def shuffled_scans(plans, folders):
    """Return, for each file scan of ``folders``, whether its output is shuffled before any join."""
    shuffle_flags = []
    for plan in plans:
        ancestors = {}
        for line in plan.splitlines():
            node = line.lstrip(" :+-")
            depth = len(line) - len(node)
            ancestors = {
                level: text for level, text in ancestors.items() if level < depth
            } | {depth: node}
            if node.startswith("FileScan") and any(
                folder in node for folder in folders
            ):
                exchanges_and_joins = [
                    text
                    for text in ancestors.values()
                    if re.match(r"Exchange|\w+Join", text)
                ]
                shuffle_flags.append(
                    bool(exchanges_and_joins)
                    and exchanges_and_joins[-1].startswith("Exchange")
                )
    return shuffle_flags


def name_of(query):
    return query.__name__


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _same(actual, expected):
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    """Sort by non-float columns first so that rounding errors cannot change the row order."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
