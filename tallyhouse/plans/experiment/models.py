"""Logistic regression models of conversion on landing page and user country."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.values import indicator
from tallyhouse.operators.logistic import LogisticModel, fit_logistic
from tallyhouse.operators.reshape import with_dummies
from tallyhouse.scratch import materialize

# Countries with their own indicator term. All others are pooled into the baseline category.
COUNTRIES = ("CA", "US")


def design_matrix(country_visits: DataFrame) -> DataFrame:
    """Build the regression design matrix by one-hot encoding test group and country."""
    encoded = country_visits.select(
        "user_id", "converted", "country", "test_group"
    ).withColumns(
        {"intercept": lit(1), **_indicators("test_group", ["control", "treatment"])}
    )
    return with_dummies(encoded.drop("test_group"), "country", "country_dummies")


def fit_page_effect(cleaned_visits: DataFrame) -> DataFrame:
    """Regress conversion on landing page alone and return the regression table."""
    return _regression_table(cleaned_visits, _page_terms())


def fit_country_odds(
    country_visits: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Regress conversion on country with no intercept, so each odds ratio is that country's odds."""
    return _regression_table(country_visits, _indicators("country", countries))


def page_by_country(
    country_visits: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Regress conversion on page and country, with interactions for country-specific page effects."""
    return _regression_table(country_visits, _interaction_terms(countries))


def compare_fits(
    country_visits: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Compare the goodness of fit of all three models on the same observations."""
    return _summarize_all_models(
        country_visits, countries, LogisticModel.goodness_of_fit
    )


def compare_intervals(
    country_visits: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return each term's 95% confidence interval for all three models on the same observations."""
    return _summarize_all_models(country_visits, countries, LogisticModel.intervals)


def _summarize_all_models(
    country_visits: DataFrame,
    countries: Sequence[str],
    summarize: Callable[[LogisticModel, SparkSession], DataFrame],
) -> DataFrame:
    observations = materialize(
        country_visits.select("test_group", "country", "converted")
    )
    model_terms = {
        "page": _page_terms(),
        "country": _indicators("country", countries),
        "page_by_country": _interaction_terms(countries),
    }
    models = {
        name: fit_logistic(observations, "converted", model_terms[name])
        for name in model_terms
    }
    summaries = (
        summarize(model, country_visits.sparkSession).select(
            lit(name).alias("model"), "*"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.union, summaries)


def _page_terms() -> dict[str, Column]:
    return {"intercept": lit(1), **_indicators("test_group", ["treatment"])}


def _interaction_terms(countries: Sequence[str]) -> dict[str, Column]:
    page_terms = _page_terms()
    country_terms = _indicators("country", countries)
    interactions = {
        f"treatment_{name}": page_terms["treatment"] * term
        for name, term in country_terms.items()
    }
    return {**page_terms, **country_terms, **interactions}


def _indicators(column: str, levels: Sequence[str]) -> dict[str, Column]:
    return {level: indicator(col(column) == level) for level in levels}


def _regression_table(visits: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    return fit_logistic(visits, "converted", terms).summary(visits.sparkSession)
