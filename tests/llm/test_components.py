import random
from itertools import pairwise

import pytest

from tallyhouse.llm.components import connected_components
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_components_match_reference_implementation(spark, links_per_task):
    rng = random.Random(1)
    nodes = rng.sample(range(-1000, 1000), 200)
    chain = nodes[:30]
    star = nodes[30:100]
    sparse = nodes[100:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *[tuple(chain[:2])] * 3,
    ]
    edges += [tuple(rng.sample(sparse, 2)) for _ in range(40)]

    actual = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert collect_sorted_rows(actual) == sorted(expected)


def test_ignores_self_loops_and_null_endpoints(spark):
    assert connected_components(
        make_df(spark, "a bigint, b bigint", [(1, 1), (None, 2)])
    ).isEmpty()
