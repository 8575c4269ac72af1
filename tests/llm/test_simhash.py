import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.hamming_trie import hamming_links
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    reference_connected_components,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a b c",
        "a b c d e",
        "ÉCOLE École\x0bx\xa0y\x1fz w",
        "ab cd " * 40_000,
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "budget, max_subtrie", [(4, 4096), (4, 60), (0, 4096), (7, 4096)]
)
def test_trie_join_components_match_brute_force(spark, budget, max_subtrie):
    rng = random.Random(budget)
    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**63, 2**64 - 1]
    for parents, flip_counts in [(fingerprints, range(1, 9))] * 500 + [
        (fingerprints[:1], range(2, 7))
    ] * 300:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts))
        )
        fingerprints.append(rng.choice(parents) ^ flip_mask)
    nodes = {value - 2**64 * (value >= 2**63): value for value in fingerprints}

    edges = collect_sorted_rows(
        hamming_links(make_df(spark, "node bigint", zip(nodes)), budget, max_subtrie)
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(
        nodes, find_pairs_within_distance(nodes, budget)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges = hamming_links(spark.range(2048).toDF("node"), 4)
    assert 2047 <= edges.count() <= 5 * 2048


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark, as_if_large):
    a, b, c, d = (generate_text(random.Random(seed), 200) for seed in range(4))
    rows = [(5, a), (5, a), (7, a.upper()), (None, a), (5, b), (None, c), (None, c)]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (3, None), (2, " "), (9, d)])
    )

    components = collect_sorted_rows(
        simhash.near_duplicates(docs), "doc_id", "component_id"
    )
    assert components == [
        *[(None, None)] * 2,
        (None, 5),
        (2, 2),
        (3, 2),
        *[(5, 5)] * 3,
        (7, 5),
        (9, 9),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (5, a),
        (5, b),
        (None, c),
        (2, " "),
        (9, d),
    }
    assert deduplicated_df.count() == 5
