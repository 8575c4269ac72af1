import pytest

from tallyhouse.plans.markets import duckdb_sql, queries
from tests.helpers import assert_matches_sql, name_of

EXPECTED = {
    queries.survey_best_markets: duckdb_sql.BEST_MARKETS,
    queries.survey_filter_funnel: duckdb_sql.FILTER_FUNNEL,
    queries.survey_role_frequencies: duckdb_sql.ROLE_FREQUENCIES,
    queries.survey_interest_counts: duckdb_sql.INTEREST_COUNTS,
    queries.survey_web_or_mobile_share: duckdb_sql.WEB_OR_MOBILE_SHARE,
    queries.survey_country_frequencies: duckdb_sql.COUNTRY_FREQUENCIES,
    queries.survey_country_means: duckdb_sql.COUNTRY_MEANS,
    queries.survey_spend_boxplot: duckdb_sql.SPEND_BOX_PLOT,
    queries.survey_spend_outliers: duckdb_sql.SPEND_OUTLIERS,
    queries.survey_trimmed_spend: duckdb_sql.TRIMMED_SPEND,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])
