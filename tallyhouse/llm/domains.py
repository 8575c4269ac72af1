"""Soft domain membership of documents, from a word classifier made of built-in functions.

It is naive Bayes with shrunken weights. A word's weight for a domain is the logarithm of how much
more often it occurs there than its overall frequency would suggest, moved towards zero by a fixed
amount. Only words that pass a likelihood-ratio test have a weight at all, so long texts do not pile
up noise into false certainty.

That no word speaks for a domain is evidence too. So a domain's prior is not its share of all
examples, but how often it is right where the words leave it in a close race.
"""

import math
from collections.abc import Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    posexplode_outer,
    regexp_extract_all,
    signum,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.documents import document_key
from tallyhouse.scratch import materialize
from tallyhouse.sizing import repartition_for_parallelism

_SMOOTHING = 0.5
_SHRINKAGE = 0.5
# A word's G statistic must lie so many standard deviations above what chance gives.
_SIGNIFICANCE = 6
_CLOSE_SCORE_MARGIN = 1.0


class DomainModel(NamedTuple):
    """``weights`` has a ``word`` hash and an array with its weight for each of the ``domains``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
    max_words: int = 100_000,
) -> DomainModel:
    """Learn ``domains`` from the documents that ``labels`` (``doc_id``, ``domain``) covers.

    At most ``max_examples`` labels are used, chosen by a hash, and the model keeps the
    ``max_words`` most telling words. These two bound what is broadcast. Null and repeated labels
    and those of other domains are ignored, and a document with two domains teaches both.
    """
    sample = labels.select("doc_id", "domain").where(col("domain").isin(*domains))
    sample = sample.dropna().distinct().orderBy(xxhash64("doc_id"), "doc_id", "domain")
    texts = docs.select("doc_id", "text").join(
        broadcast(sample.limit(max_examples)), "doc_id"
    )
    key = struct("domain", document_key()).alias("key")
    examples = materialize(
        repartition_for_parallelism(texts).select(key, _word_hashes())
    )
    weights = materialize(_word_weights(examples, domains, max_words))

    in_the_race = transform(
        "scores", lambda score: score > array_max("scores") - _CLOSE_SCORE_MARGIN
    )
    races = _score_documents(examples, weights, len(domains)).withColumn(
        "racing", in_the_race
    )
    close = races.where(size(array_remove("racing", False)) > 1)

    def log_prior(place: int, domain: str) -> Column:
        racing = col("racing")[place]
        wins = count_if(racing & (col("key.domain") == domain))
        return log((wins + _SMOOTHING) / (count_if(racing) + 2 * _SMOOTHING))

    log_priors = close.agg(*starmap(log_prior, enumerate(domains))).first()
    return DomainModel(list(domains), list(log_priors), weights)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """For each document ``key``: its ``n_rows``, ``n_tokens`` and the ``posterior`` array.

    Tokens are the words between white space in the whole text. A text without a telling word, such
    as a null or empty one, gets the priors. Only one row for each document is shuffled.
    """
    texts = repartition_for_parallelism(docs.select("doc_id", "text")).select(
        document_key(), _word_hashes()
    )
    logits = zip_with(
        "scores", lit(model.log_priors), lambda score, prior: score + prior
    )
    odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
    total = aggregate("odds", lit(0.0), lambda a, b: a + b)
    return (
        _score_documents(texts, model.weights, len(model.domains))
        .withColumn("logits", logits)
        .withColumn("odds", odds)
        .withColumn("posterior", transform("odds", lambda own: own / total))
        .select("key", "n_rows", "n_tokens", "posterior")
    )


def _word_hashes() -> Column:
    """Every text starts with the empty word, which carries it through the join with the weights."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    return transform(array_prepend(words, ""), lambda word: xxhash64(word)).alias(
        "words"
    )


def _word_weights(
    examples: DataFrame, domains: Sequence[str], max_words: int
) -> DataFrame:
    by_domain = [count_if(col("domain") == domain) for domain in domains]
    uses = examples.select("key.domain", explode(array_distinct("words")).alias("word"))
    counts = uses.groupBy("word").agg(array(*by_domain).alias("counts"))
    seen = [col("counts")[place] for place in range(len(domains))]
    sizes = examples.groupBy("key.domain").agg(F.sum(size(array_distinct("words"))))
    totals = dict(sizes.collect())
    shares = (
        totals.get(domain, 0) / max(sum(totals.values()), 1) for domain in domains
    )
    cells = [(own, sum(seen) * share) for own, share in zip(seen, shares)]

    def weight(own: Column, expected: Column) -> Column:
        lift = log((own + _SMOOTHING) / (expected + _SMOOTHING))
        return signum(lift) * greatest(F.abs(lift) - _SHRINKAGE, lit(0.0))

    def surprise(own: Column, expected: Column) -> Column:
        return when(own > 0, 2 * own * log(own / expected)).otherwise(0.0)

    empty_word = xxhash64(lit(""))
    freedom = len(domains) - 1
    g = sum(starmap(surprise, cells))
    telling = (
        counts.where(g > freedom + _SIGNIFICANCE * math.sqrt(2 * freedom))
        .where(col("word") != empty_word)
        .orderBy(g.desc(), "word")
        .limit(max_words)
        .select("word", array(*starmap(weight, cells)).alias("weights"))
    )
    neutral = examples.sparkSession.range(1).select(
        empty_word, lit([0.0] * len(domains))
    )
    return telling.union(neutral)


def _score_documents(texts: DataFrame, weights: DataFrame, domains: int) -> DataFrame:
    """``n_rows``, ``n_tokens`` and the summed ``scores`` for each ``key`` with its ``words``."""
    n_tokens = (size("words") - 1).cast("bigint").alias("n_tokens")
    counted = texts.select("key", "words", n_tokens)
    uses = counted.select(
        "key", "n_tokens", posexplode_outer("words").alias("place", "word")
    )
    n_rows = count_if(col("place") == 0)
    scores = array(*(F.sum(col("weights")[place]) / n_rows for place in range(domains)))
    by_text = uses.join(broadcast(weights), "word").groupBy("key", "n_tokens")
    return by_text.agg(n_rows.alias("n_rows"), scores.alias("scores"))
