"""Small synthetic inputs and reference implementations for testing the training-data operators."""

import random

import numpy as np
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "key doc node root count copies block shard score rate spans group value _salt".split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_documents(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "ti"),
):
    """Generate ``n_words`` space-separated words, each with two to four random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def pairwise_cosine_similarities(vectors):
    """Return the cosine similarity matrix of the float32-rounded vectors, with a -inf diagonal."""
    matrix = np.asarray(vectors, dtype=np.float32).astype(np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix @ matrix.T - np.diag(np.full(len(matrix), np.inf))
