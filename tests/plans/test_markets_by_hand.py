"""Test the survey reports against hand-calculated results for nine synthetic responses."""

import math

import pytest

from tallyhouse.plans.markets import queries
from tallyhouse.sources import schemas
from tests.helpers import assert_rows, make_df, name_of

WEB = "Web Developer"
BOTH = "Other, Mobile Developer"
# Monthly spend is 10, 20, 30, 40 and 400 in India, and 50 in Canada.
ANSWERS = [
    (1, 20, "India", WEB, 10.0, 0.0, 5, None),
    (2, 30, "India", WEB, 40.0, 2.0, 5, None),
    (3, None, "India", WEB, 90.0, 3.0, 5, None),
    (4, None, "India", BOTH, 40.0, 1.0, 5, None),
    (5, None, "India", BOTH, 1200.0, 3.0, 10, None),
    (6, 40, "Canada", BOTH, 100.0, 2.0, None, 9),
    (7, 50, "Canada", "", math.inf, 2.0, 1, 1),
    (8, 60, None, WEB, 10.0, 1.0, 1, 1),
    (9, 70, "Canada", None, 10.0, 1.0, 1, 1),
]
EXPECTED = {
    queries.survey_best_markets: [
        ("India", 5, 500 / 6, 100, 30, True, 1, True),
        ("Canada", 1, 100 / 6, 50, 50, False, 2, True),
    ],
    queries.survey_filter_funnel: [
        (1, "has_interest", 1, 8),
        (2, "has_spend", 1, 7),
        (3, "has_country", 1, 6),
        (4, "in_market", 0, 6),
    ],
    queries.survey_role_frequencies: [
        (WEB, 4, 50, 1),
        (BOTH, 3, 37.5, 2),
        ("", 1, 12.5, 3),
    ],
    queries.survey_interest_counts: [(1, 5, 62.5), (2, 3, 37.5)],
    queries.survey_web_or_mobile_share: [
        ("as_written", True, 3, 37.5),
        ("as_written", False, 5, 62.5),
        ("intended", True, 7, 87.5),
        ("intended", False, 1, 12.5),
    ],
    queries.survey_country_frequencies: [
        ("India", 5, 500 / 7, 5, 1),
        ("Canada", 2, 200 / 7, 1, 2),
    ],
    queries.survey_country_means: [
        ("India", 5, 25, 276, 2, 6, None, 100),
        ("Canada", 1, 40, 100, 2, None, 9, 50),
    ],
    queries.survey_spend_boxplot: [
        ("India", 5, 20, 30, 40, 10, 40, 1),
        ("Canada", 1, 50, 50, 50, 50, 50, 0),
    ],
    queries.survey_spend_outliers: [(5, "India", 400, "high", 70)],
    queries.survey_trimmed_spend: [
        ("India", 1, 5, 4, 100, 25, 40),
        ("Canada", 0, 1, 1, 50, 50, 50),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("answers")
    make_df(spark, schemas.CODER_SURVEY, ANSWERS).write.parquet(
        f"{path}/coder_survey.parquet"
    )
    return str(path)


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_report_matches_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])
