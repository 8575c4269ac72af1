from types import SimpleNamespace

import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.scratch import (
    materialize,
    passing_scratch,
    materialize_if_large,
    scratch_path,
)
from tallyhouse.sizing import is_small, repartition_for_parallelism
from tallyhouse.sources.filesystem import Folder
from tests.helpers import assert_rows, fail, plan_of


def make_fake_cluster_session(conf):
    """Return a minimal session stub for resolving scratch paths. Cluster addresses are fake."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    first, second = (scratch_path(session, "step") for _ in range(2))
    assert first.startswith("hdfs://cluster/shared/step-") and first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "step")


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(3))
    assert "Range" not in plan_of(materialized_df)
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_scratch_cleanup_is_scoped_to_context_and_its_threads(spark):
    results = [materialize(spark.range(1))]
    with passing_scratch(spark):
        results.append(materialize(spark.range(1)))
        run_concurrently(spark, [lambda: results.append(materialize(spark.range(1)))])
    results.append(materialize(spark.range(1)))
    files_exist = [Folder(spark, df.inputFiles()[0]).exists("") for df in results]
    assert files_exist == [True, False, False, True]


def test_sizing_uses_input_size_instead_of_output_estimate(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert is_small(small_df) and materialize_if_large(small_df) is small_df
    assert not is_small(large_df.where("id % 7 = 0").limit(5))
    assert repartition_for_parallelism(large_df) is large_df


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(RuntimeError):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(5).count())])
    assert counts == [5]
