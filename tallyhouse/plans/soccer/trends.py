"""Multi-season team trends and regressions of points on goals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    inline,
    sort_array,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linear import (
    fit_linear_regressions,
    summarize_linear_regressions,
)
from tallyhouse.operators.numbering import with_rank
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.soccer.standings import standings_order
from tallyhouse.scratch import materialize, materialize_if_large

_TEAM_KEY = ("league_id", "team_id", "team")
_REGRESSION_KEY = ("league_id", "predictor")


def compute_season_means(standings: DataFrame) -> DataFrame:
    """Return each team's seasons and per-season averages in a league, ranked by mean points."""
    measures = ("points", "goals_for", "goals_against", "goal_difference")
    means = standings.groupBy(*_TEAM_KEY).agg(
        sort_array(collect_list("season")).alias("seasons"),
        *(avg(name).alias(f"mean_{name}") for name in measures),
    )
    return with_rank(
        means, ["league_id"], [desc("mean_points"), "team_id"], "team_rank"
    )


def compute_leader_trends(
    standings: DataFrame, top_n: int = 6, teams: Sequence[str] | None = None
) -> DataFrame:
    """Return points and goals by season for each league's ``top_n`` teams by total points.

    If ``teams`` is given, the named teams are selected instead and ranked among themselves.
    """
    measures = ["points", "goals_for", "goals_against"]
    selected = standings if teams is None else standings.where(col("team").isin(*teams))
    team_totals = selected.groupBy(*_TEAM_KEY).agg(
        F.sum("points").alias("all_points"),
        collect_list(struct("season", *measures)).alias("seasons"),
    )
    order_by = [desc("all_points"), "team_id"]
    if teams is None:
        ranked = top_k(team_totals, ["league_id"], order_by, top_n, "team_rank")
    else:
        ranked = with_rank(team_totals, ["league_id"], order_by, "team_rank")
    seasons = ranked.select("*", inline("seasons"))
    return seasons.select(
        "league_id", "team_id", "season", "team", "team_rank", *measures
    )


def fit_points_regression(standings: DataFrame) -> DataFrame:
    """Regress season points separately on goals for and goals against, per league."""
    return fit_linear_regressions(
        _unpivot_predictors(standings), _REGRESSION_KEY, y="points", x="goals"
    )


def summarize_regression(standings: DataFrame) -> DataFrame:
    """Return confidence intervals, information criteria and diagnostics for the points regressions.

    Residuals are ordered by season, then by league position.
    """
    numbered = materialize(
        with_rank(standings, ["league_id"], ["season", *standings_order()], "row_no")
    )
    return summarize_linear_regressions(
        _unpivot_predictors(numbered, "row_no"),
        _REGRESSION_KEY,
        "points",
        "goals",
        "row_no",
    )


def compute_points_residuals(standings: DataFrame) -> DataFrame:
    """Return each observation in the points regressions with its fitted value and residual."""
    standings = materialize_if_large(standings)
    coefficients = fit_points_regression(standings).select(
        *_REGRESSION_KEY, "intercept", "slope"
    )
    observations = _unpivot_predictors(standings)
    return lookup_join(observations, coefficients, _REGRESSION_KEY).selectExpr(
        *observations.columns,
        "intercept + slope * goals AS fitted",
        "points - fitted AS residual",
    )


def _unpivot_predictors(standings: DataFrame, *extra_columns: str) -> DataFrame:
    projections = (
        {"predictor": f"'{name}'", "goals": name}
        for name in ("goals_for", "goals_against")
    )
    return stack(
        standings,
        ["league_id", "season", "team_id", "points", *extra_columns],
        projections,
    )
