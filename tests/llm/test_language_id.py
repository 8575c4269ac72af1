import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.language_id import (
    fit_prototypes,
    filter_by_language_score,
    with_language,
)
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import make_df, plan_of, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "im"),
    "cc": ("да", "не", "字"),
}
EXAMPLES = {
    lang: generate_text(random.Random(0), 500, syllables)
    for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def prototypes(spark):
    invalid_rows = [(0, None, "dd"), (0, "123", "ee"), (0, "words", None)]
    rows = [(0, text, lang) for lang, text in EXAMPLES.items()]
    return fit_prototypes(make_df(spark, LABELLED_SCHEMA, rows + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    ground_truth = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = collect_sorted_rows(queries.language_predictions(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i in ground_truth
    ]
    assert (
        np.mean([lang == ground_truth[i] for i, held_out, lang, _ in rows if held_out])
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_by_id = {i: zlib.crc32(b"%d" % i) % 5 == 0 for i in range(30)}
    rows = [
        (i, "kalo", "hidden" if held_out else "shown")
        for i, held_out in held_out_by_id.items()
    ]
    docs = make_df(spark, LABELLED_SCHEMA, [*rows, (None, "kalo", "hidden")])
    assert recipe.fit_languages(docs).languages == ["shown"]


def test_score_approximates_trigram_cosine_similarity(spark, prototypes):
    def build_profile(text):
        counts = Counter(f" {text} "[i : i + 3] for i in range(len(text)))
        return {trigram: math.sqrt(n / len(text)) for trigram, n in counts.items()}

    text = generate_text(random.Random(1), 8)
    exact_cosine = sum(
        w * build_profile(EXAMPLES["aa"]).get(trigram, 0)
        for trigram, w in build_profile(text).items()
    )
    prediction = with_language(make_documents(spark, [(1, text)]), prototypes).first()
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(exact_cosine, abs=0.07),
    )


def test_handles_edge_case_rows(spark, prototypes):
    cases = [
        (None, "KALO, 12 MIKA!", "aa"),
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = ½ 🙂", "und"),
        (4, "akolim " * 200_000, "bb"),
        *[(5, "Дане字", "cc")] * 2,
    ]
    docs = with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    predictions = with_language(docs, prototypes)
    assert prototypes.languages == ["aa", "bb", "cc"]
    assert predictions.columns == [*docs.columns, "lang_pred"]
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        case[::2] for case in cases
    ]


def test_breaks_language_ties_alphabetically(spark):
    docs = make_df(spark, LABELLED_SCHEMA, [(1, "kalo", "zz"), (2, "kalo", "yy")])
    assert (
        collect_sorted_rows(with_language(docs, fit_prototypes(docs)), "lang_pred")
        == [("yy",)] * 2
    )


def test_filter_drops_documents_with_unknown_language(spark, prototypes):
    rows = [
        (1, "kalo", "bb"),
        (2, "12345", "aa"),
        (3, "αβγ δεζ ηθι κλμ", "aa"),
        (4, None, "aa"),
    ]
    docs = with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))
    filtered_df = filter_by_language_score(docs, prototypes)
    assert filtered_df.columns == docs.columns
    assert plan_of(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df, "doc_id", "lang", "score") == [
        (1, "aa", "score")
    ]
