"""Sampling rates that bring a corpus to target weights, when documents belong to domains in part.

A document with ``t`` tokens, posterior ``p`` and rate ``r`` adds ``r * t * p[k]`` expected tokens
to domain ``k``. The rates minimize the squared distance of these totals from their targets, each
divided by the size of its domain, by projected gradient descent. A step is one aggregate over a
narrow table, of which only one number for each domain comes back. Only built-in functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from tallyhouse.llm.documents import repeat_rows, join_by_document_key
from tallyhouse.llm.domains import DomainModel, domain_posteriors
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 12
_RANDOM_DRAW_RANGE = 1 << 52


class MixSettings(NamedTuple):
    """The wanted share of each domain, and how the rates for it are fitted.

    ``size`` is the number of tokens wanted, as a multiple of the corpus. None sizes the mix so
    that the domain with the most weight is used once in full. No rate exceeds ``max_rate``. Fitting
    ends when a step moves no total by more than ``tolerance`` of the mix, or with a warning after
    ``max_steps``.
    """

    weights: Mapping[str, float]
    size: float | None = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0


def mixing_rates(docs: DataFrame, model: DomainModel, mix: MixSettings) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posterior``, likeliest ``domain``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down at random, without bias and alike in every run. Where
    the targets cannot be met, the rates come as near as they can. A null or empty text has no
    tokens and the rate that the priors imply. Rows with null or repeated ids each give a row, and
    repeated rows share one draw. A tie between domains goes to the model's first. Columns besides
    ``doc_id`` and ``text`` are ignored, and no document gives no row.
    """
    names = lit(model.domains)
    likeliest = array_position("posterior", array_max("posterior")).cast("int")
    return repeat_rows(
        _compute_rates_and_copies(docs, model, mix), col("n_rows")
    ).select(
        "key.doc_id",
        "n_tokens",
        map_from_arrays(names, "posterior").alias("posterior"),
        element_at(names, likeliest).alias("domain"),
        "rate",
        "copies",
    )


def resample(docs: DataFrame, model: DomainModel, mix: MixSettings) -> DataFrame:
    """The mix itself: every row, with all its columns, as often as ``mixing_rates`` says."""
    changed = (
        _compute_rates_and_copies(docs, model, mix)
        .where("copies != 1")
        .select("key", "copies")
    )
    copies = coalesce("copies", lit(1))
    return repeat_rows(join_by_document_key(docs, changed), copies).select("doc.*")


def fit_rates(
    profiles: DataFrame, weights: Sequence[float], mix: MixSettings
) -> DataFrame:
    """Add ``rate`` to a stored table of ``n_rows``, ``n_tokens`` and ``posterior``.

    ``weights`` are in the order of the posteriors. The gradient for a document is divided by its
    tokens. Since a posterior sums to 1, a step of length 1 then never increases the error.
    """
    if min(weights) < 0 or not sum(weights):
        raise ValueError(
            "weights must not be negative, and one at least must be positive"
        )
    shares = [weight / sum(weights) for weight in weights]
    sizes = _expected_tokens(profiles, lit(1.0), len(shares))
    if not sum(sizes):
        return profiles.withColumn("rate", lit(min(1.0, mix.max_rate)))
    main_share, main_size = max(zip(shares, sizes))
    budget = main_size / main_share if mix.size is None else mix.size * sum(sizes)

    start = min(budget / sum(sizes), mix.max_rate)
    rated, totals = profiles.withColumn("rate", lit(start)), [
        start * size for size in sizes
    ]
    for step in range(1, mix.max_steps + 1):
        gradient = sum(
            col("posterior")[place]
            * ((totals[place] - share * budget) / max(sizes[place], 1.0))
            for place, share in enumerate(shares)
        )
        projected = least(greatest(col("rate") - gradient, lit(0.0)), lit(mix.max_rate))
        rated = rated.withColumn("rate", projected)
        if step % _CHECKPOINT_INTERVAL == 0:
            rated = materialize(rated)
        before, totals = totals, _expected_tokens(rated, col("rate"), len(shares))
        if (
            max(abs(new - old) for new, old in zip(totals, before))
            <= mix.tolerance * budget
        ):
            break
    else:
        log.warning("mixing rates were still moving after %d steps", mix.max_steps)
    log.info(
        "expected tokens %s for targets %s",
        totals,
        [share * budget for share in shares],
    )
    return rated


def _compute_rates_and_copies(
    docs: DataFrame, model: DomainModel, mix: MixSettings
) -> DataFrame:
    if unknown := mix.weights.keys() - set(model.domains):
        raise ValueError(f"the model does not know the domains {sorted(unknown)}")
    weights = [mix.weights.get(domain, 0.0) for domain in model.domains]
    rated = fit_rates(materialize(domain_posteriors(docs, model)), weights, mix)
    draw = (
        pmod(xxhash64(lit(mix.seed), "key"), lit(_RANDOM_DRAW_RANGE))
        / _RANDOM_DRAW_RANGE
    )
    return rated.withColumn("copies", floor(col("rate") + draw))


def _expected_tokens(profiles: DataFrame, rate: Column, domains: int) -> list[float]:
    tokens = rate * col("n_rows") * col("n_tokens")
    totals = profiles.agg(
        *(F.sum(tokens * col("posterior")[place]) for place in range(domains))
    )
    return [total or 0.0 for total in totals.first()]
