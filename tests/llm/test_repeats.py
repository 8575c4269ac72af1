import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.suffix_sort import suffix_array
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import plan_of, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns


def brute_force_remove_repeats(rows, length=50):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_id_by_substring.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(0 if doc_id is None else len(text) - length + 1):
            if min_doc_id_by_substring[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(docs, rows, length=50, **kwargs):
    result_rows = remove_duplicate_substrings(docs, length, **kwargs).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, length), key=repr
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"ab" * 20, b"a" * 33]), min_size=1)
)
def test_suffix_array_is_sorted_to_requested_depth(fragments):
    data = b"".join(fragments)
    order = suffix_array(data, 50).tolist()
    assert sorted(order) == list(range(len(data)))
    assert [data[i : i + 50] for i in order] == sorted(data[i : i + 50] for i in order)


def test_suffix_array_is_sorted_when_pass_reads_in_place_updates():
    rng = random.Random(0)
    data = b"".join(rng.choices([b"a" * 9, b"abababab", b"b", b"abaabaab"], k=15_000))
    prefixes = [data[i : i + 50] for i in suffix_array(data, 50).tolist()]
    assert prefixes == sorted(data[i : i + 50] for i in range(len(data)))


@pytest.mark.parametrize(
    "length, plan",
    [
        (50, {}),
        (50, {"block_bytes": 600}),
        (50, {"block_bytes": 9000, "crowd": 1}),
        (17, {"block_bytes": 9000, "crowd": 1}),
    ],
)
def test_deduplication_matches_brute_force_across_settings(spark, length, plan):
    rng = random.Random(length)
    shared_passages = [
        generate_text(rng, 30)[:size] for size in (30, 48, 49, 50, 51, 120)
    ] + ["é€" * 30, "x" * 700]
    texts = [
        "".join(
            rng.choice(shared_passages) + generate_text(rng, rng.randint(0, 6))
            for _ in range(i % 5)
        )
        for i in range(3, 203)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 270), texts + texts[:1] * 70))
    assert_matches_brute_force(make_documents(spark, rows), rows, length, **plan)


def test_handles_edge_case_rows(spark, as_if_large):
    a, b, c = (generate_text(random.Random(seed), 30)[:80] for seed in range(3))
    split_text_rows = [(10, c[:40]), (11, c[40:]), (12, c)]
    duplicate_id_rows = [(1, a), (1, a), (1, a + a), (2, a), (2, a)]
    long_text_rows = [(20, "ab" * 300_000), (21, "ba" * 300_000 + b)]
    rows = [
        *split_text_rows,
        *duplicate_id_rows,
        *long_text_rows,
        (None, b),
        (None, a),
        (3, b),
        (4, None),
        (5, ""),
    ]
    rows += [(2**63 - 1, a + b), (-(2**63), c[:49])]
    assert_matches_brute_force(
        with_conflicting_columns(make_documents(spark, rows)), rows, block_bytes=200_000
    )


def test_handles_texts_without_duplicate_substrings(spark):
    rows = [(1, "short"), (2, generate_text(random.Random(0), 20))]
    assert_matches_brute_force(make_documents(spark, rows), rows, block_bytes=64)


def test_query_matches_brute_force_with_single_file_scan(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(rows)
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert collect_sorted_rows(result) == expected
    assert plan_of(result).split("Initial Plan")[0].count("FileScan") == 1
