import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.domains import domain_posteriors, fit_domains
from tallyhouse.llm.mixing import MixSettings, fit_rates, mixing_rates, resample
from tallyhouse.llm.tables import read_corpus_table
from tests.helpers import make_df, plan_of, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

PROFILE_SCHEMA = "id bigint, n_rows bigint, n_tokens bigint, posterior array<double>"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    prefixes = ("def return import", *["the said today"] * 3)
    return [
        (n, f"{prefixes[n % 4]} {generate_text(rng, rng.randint(5, 40))}")
        for n in range(1200)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, "news" if n % 4 else "code") for n in range(400)]
    labels += [(0, "code"), (None, "code"), (1, None), (2, "other"), (9999, "code")]
    labels_df = make_df(spark, "doc_id bigint, domain string", labels)
    return fit_domains(make_documents(spark, corpus), labels_df, ["code", "news"])


def test_fit_rates_matches_local_projected_gradient_descent(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.5, 0.5, 0.3], 300)
    token_counts = rng.integers(0, 500, 300)
    target_shares = np.array([0.2, 0.3, 0.5])
    domain_tokens = 2 * token_counts @ posteriors
    rates = np.ones(300)
    for _ in range(15):
        residual = (
            2 * (rates * token_counts) @ posteriors
            - target_shares * domain_tokens.sum()
        )
        rates = np.clip(rates - posteriors @ (residual / domain_tokens), 0, 3)
    assert rates.min() == 0 and rates.max() == 3

    rows = [(n, 2, int(token_counts[n]), posteriors[n].tolist()) for n in range(300)]
    settings = MixSettings({}, max_rate=3, tolerance=0, max_steps=15)
    fitted = collect_sorted_rows(
        fit_rates(
            make_df(spark, PROFILE_SCHEMA, rows), target_shares.tolist(), settings
        ),
        "id",
        "rate",
    )
    assert [rate for _, rate in fitted] == pytest.approx(rates.tolist())


def test_resampled_corpus_matches_target_weights(spark, corpus, model, either_size):
    resampled_df = resample(
        make_documents(spark, corpus), model, MixSettings({"code": 3, "news": 2})
    )
    domain_tokens = Counter()
    for doc_id, text in resampled_df.collect():
        domain_tokens["news" if doc_id % 4 else "code"] += len(text.split())
    total_tokens = sum(len(text.split()) for _, text in corpus)
    assert domain_tokens == pytest.approx(
        {"code": 0.6 * total_tokens, "news": 0.4 * total_tokens}, rel=0.1
    )


def test_handles_edge_case_rows(spark, model):
    code, news = "def return import", "the said today"
    rows = [
        (1, None),
        (2, " "),
        (None, code),
        (3, code),
        (3, code),
        (3, f"{news} " * 100_000),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    settings = MixSettings({"code": 1}, max_rate=2)
    rates = collect_sorted_rows(
        mixing_rates(docs, model, settings), "doc_id", "n_tokens", "domain", "copies"
    )
    assert [row[:2] for row in rates[1:3]] == [(1, 0), (2, 0)]
    assert rates[3:] == [(3, 3, "code", 2), (3, 3, "code", 2), (3, 300_000, "news", 0)]

    resampled_df = resample(docs, model, settings)
    assert resampled_df.columns == docs.columns
    assert (
        collect_sorted_rows(resampled_df.where("length(text) > 1"), "doc_id")
        == [(None,)] * 2 + [(3,)] * 4
    )


@pytest.mark.parametrize(
    "weights", [{"poems": 1}, {"code": 0}, {"code": -1, "news": 2}]
)
def test_rejects_invalid_weights(spark, model, weights):
    with pytest.raises(ValueError):
        mixing_rates(make_documents(spark, [(1, "x")]), model, MixSettings(weights))


def test_quality_classifier_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = recipe.fit_quality_classifier(docs, labels.where(~recipe.is_held_out()))
    posteriors = dict(
        collect_sorted_rows(domain_posteriors(docs, model), "key.doc_id", "posterior")
    )
    is_correct = [
        np.argmax(posteriors[doc_id]) == (2 if toxic else 1 - quality)
        for doc_id, quality, toxic in collect_sorted_rows(
            labels.where(recipe.is_held_out())
        )
    ]
    assert np.mean(is_correct) > 0.85


def test_query_meets_target_weights_without_python_udfs(spark, tables_root):
    # Use sf0.1: with the labels of smaller samples, every document's predicted probability of
    # being toxic exceeds the target share.
    result = queries.domain_mixing_rates(spark, str(tables_root / "sf0.1"))
    rows = result.collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in rows
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=0.005)
    assert len(rows) == 10_000 and min(row.rate for row in rows) >= 0
    assert not re.search("Python|Pandas|Arrow", plan_of(result))
