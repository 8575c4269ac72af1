"""All addresses, numbers and identifiers in these tests are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import pii, queries
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import make_df, plan_of, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(docs, **kwargs):
    rows = pii.with_pii_spans(docs, **kwargs).select("doc_id", "spans").collect()
    return {doc_id: list(map(tuple, spans)) for doc_id, spans in rows}


def test_rules_match_reference_on_random_texts(spark):
    fragments = "a B . . @ @ - _ + +1 ( ) 0 1 25 255 256 007 🙂 é x@y.z 1.2.3 4111111111111111".split()
    fragments += [" ", " ", "\n", "4111 1111 1111", "555 0100"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0" * 30 + "1.2.3.4", " x ".join(texts)]
    actual = spans_by_id(
        make_documents(spark, enumerate(texts)),
        settings=pii.BootstrapSettings(iterations=0),
    )
    assert actual == dict(enumerate(map(plain_spans, texts)))


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    expected = []
    docs = read_corpus_table(spark, sample_dir, "documents")
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        spans = plain_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.personal_data_spans(spark, sample_dir)
    assert collect_sorted_rows(result) == expected
    assert not re.search("Python|Pandas|Arrow", plan_of(result))


def test_bootstrapping_propagates_confidence_from_seeds_to_new_patterns(
    spark, either_size
):
    rng = random.Random(0)
    local_numbers = [f"555-01{n:02}" for n in range(20)]
    texts = [
        "my pager is PG77_410",
        "somewhere 555-0103 alone",
        "see order 4711-0815 here",
        *(f"call me at +1 202 555 {n:04}" for n in range(150)),
        *(f"call me at {number}" for number in local_numbers),
        *(f"my pager is {number}" for number in local_numbers),
        *(f"see order {n:06} {generate_text(rng, 3)}" for n in range(2000)),
    ]
    actual = spans_by_id(make_documents(spark, enumerate(texts)))
    assert actual[0] == [("inferred_phone", 12, 20)]
    assert actual[1] == [("inferred_phone", 10, 18)]
    assert actual[2] == []
    assert actual[3] == [("phone", 11, 26)]


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    texts = ["write to X_12345", *["write to ann@mail.example"] * 100]
    assert spans_by_id(make_documents(spark, enumerate(texts)))[0] == []


def test_custom_seeds_add_new_pii_kinds(spark):
    badges = [f"EMP-{n:04}" for n in range(11)]
    seeds = make_df(
        spark, "kind string, value string", [("badge", badge) for badge in badges[1:]]
    )
    docs = make_documents(spark, enumerate(f"staff badge {badge}." for badge in badges))
    assert set(collect_sorted_rows(pii.redact(docs, seeds), "text")) == {
        ("staff badge [BADGE].",)
    }


def test_redact_handles_edge_case_rows(spark):
    repetitive_text = "a" * 300_000 + " " + "1 " * 100_000 + "x@" + "b." * 50_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "🙂\ufeff a@b.example\ufeff 10.0.0.1", "🙂\ufeff [EMAIL]\ufeff [IP]"),
        *[(3, "pay 4111-1111-1111-1111 now", "pay [CARD] now")] * 2,
        (3, "root@10.0.0.1.example and +44 20 7946 0000", "[EMAIL] and [PHONE]"),
        (4, "é 1.2.3.4, " * 20_000, "é [IP], " * 20_000),
        (
            5,
            repetitive_text,
            repetitive_text[: repetitive_text.index("x@")] + "[EMAIL].",
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    redacted = pii.redact(docs)
    assert redacted.columns == docs.columns
    actual = collect_sorted_rows(redacted, "doc_id", "text")
    expected = [case[::2] for case in cases]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
