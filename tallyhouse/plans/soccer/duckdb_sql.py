"""Independent DuckDB SQL implementations of the soccer queries, used as test references."""

from tallyhouse.functions.duckdb_sql import student_t_p_value_sql

_STANDINGS_ORDER = (
    "points DESC, goal_difference DESC, goals_for DESC, goals_against DESC, team_id"
)

_COMMON_CTES = """
    WITH counted AS (
        SELECT m.*, l.name AS league FROM soccer_matches m
        JOIN soccer_names l
            ON l.kind = 'league' AND l.entity_id = m.league_id AND l.country_id = m.country_id
        WHERE season NOT NULL AND home_team_api_id NOT NULL AND away_team_api_id NOT NULL
            AND home_team_goal NOT NULL AND away_team_goal NOT NULL),
    sides AS (
        SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END
            AS earned
        FROM (
            SELECT league_id, league, season, stage, unnest([true, false]) AS at_home,
                unnest([home_team_api_id, away_team_api_id]) AS team_id,
                unnest([home_team_goal, away_team_goal]) AS scored,
                unnest([away_team_goal, home_team_goal]) AS conceded
            FROM counted)),
    listed AS (
        SELECT sides.*, name AS team FROM sides
        JOIN soccer_names ON kind = 'team' AND entity_id = team_id),
    standings AS (
        SELECT league_id, season, team_id, league, team, count(*) AS played,
            count(*) FILTER (earned = 3) AS won, count(*) FILTER (earned = 1) AS drawn,
            count(*) FILTER (earned = 0) AS lost, sum(scored)::BIGINT AS goals_for,
            sum(conceded)::BIGINT AS goals_against, goals_for - goals_against AS goal_difference,
            sum(earned)::BIGINT AS points
        FROM listed GROUP BY 1, 2, 3, 4, 5 HAVING bool_or(at_home))
"""

LEAGUE_TABLES = f"""{_COMMON_CTES}
    SELECT *,
        (row_number() OVER (PARTITION BY league_id, season ORDER BY {_STANDINGS_ORDER}))::INT AS position
    FROM standings
"""

TABLES_BY_STAGE = f"""{_COMMON_CTES},
    stages AS (SELECT DISTINCT league_id, season, stage AS upto FROM counted WHERE stage NOT NULL),
    totals AS (
        SELECT league_id, season, upto AS stage, team_id,
            count(*) FILTER (l.stage <= upto) AS played,
            sum(if(l.stage <= upto, earned, 0))::BIGINT AS points,
            sum(if(l.stage <= upto, scored, 0))::BIGINT AS goals_for,
            sum(if(l.stage <= upto, conceded, 0))::BIGINT AS goals_against,
            goals_for - goals_against AS goal_difference
        FROM listed l JOIN stages USING (league_id, season) WHERE l.stage NOT NULL
        GROUP BY league_id, season, upto, team_id HAVING bool_or(at_home))
    SELECT *,
        (row_number() OVER (PARTITION BY league_id, season, stage ORDER BY {_STANDINGS_ORDER}))::INT
            AS position
    FROM totals
"""

MATCH_MASTER = """
    SELECT m.* EXCLUDE (odds_home, odds_draw, odds_away), l.name AS league, c.name AS country
    FROM soccer_matches m
    LEFT JOIN soccer_names l
        ON l.kind = 'league' AND l.entity_id = m.league_id AND l.country_id = m.country_id
    LEFT JOIN soccer_names c ON c.kind = 'country' AND c.entity_id = m.country_id
"""

SEASON_MEANS = f"""{_COMMON_CTES}
    SELECT league_id, team_id, team, list(season ORDER BY season) AS seasons,
        avg(points) AS mean_points, avg(goals_for) AS mean_goals_for,
        avg(goals_against) AS mean_goals_against, avg(goal_difference) AS mean_goal_difference,
        (row_number() OVER (PARTITION BY league_id ORDER BY avg(points) DESC, team_id))::INT
            AS team_rank
    FROM standings GROUP BY league_id, team_id, team
"""

LEADER_TRENDS = f"""{_COMMON_CTES}
    SELECT league_id, team_id, season, team,
        (dense_rank() OVER (PARTITION BY league_id ORDER BY all_points DESC, team_id))::INT
            AS team_rank,
        points, goals_for, goals_against
    FROM (SELECT *, sum(points) OVER (PARTITION BY league_id, team_id) AS all_points FROM standings)
    QUALIFY team_rank <= 6
"""

# The sums of squares are exact integers here, so a perfect fit is detected without a tolerance.
POINTS_REGRESSION = f"""{_COMMON_CTES},
    sums AS (
        SELECT league_id, predictor, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
            count(*) * sum(x * x) - sum(x) * sum(x) AS xx,
            count(*) * sum(y * y) - sum(y) * sum(y) AS yy,
            count(*) * sum(x * y) - sum(x) * sum(y) AS xy
        FROM (
            SELECT league_id, unnest(['goals_for', 'goals_against']) AS predictor,
                unnest([goals_for, goals_against])::HUGEINT AS x, points::HUGEINT AS y
            FROM standings)
        GROUP BY league_id, predictor),
    fits AS (
        SELECT league_id, predictor, n - 2 AS degrees, xy / xx AS slope,
            mean_y - slope * mean_x AS intercept,
            sqrt((xx * yy - xy * xy) / degrees) / xx AS slope_std_error,
            slope / nullif(slope_std_error, 0) AS t, xy / sqrt(xx * yy) AS correlation
        FROM sums WHERE n >= 3 AND xx > 0 AND yy > 0),
    tested AS (SELECT *, {student_t_p_value_sql("t", "degrees")} AS p FROM fits)
    SELECT league_id, predictor, n, slope, intercept, slope_std_error, t,
        CASE WHEN p < 1e-9 THEN 0 ELSE p END AS p_value, correlation,
        correlation * correlation AS r_squared
    FROM sums LEFT JOIN tested USING (league_id, predictor)
"""

POINTS_RESIDUALS = f"""{_COMMON_CTES}
    SELECT league_id, season, team_id, points, predictor,
        if(predictor = 'goals_for', goals_for, goals_against) AS goals,
        intercept + slope * goals AS fitted, points - fitted AS residual
    FROM standings JOIN ({POINTS_REGRESSION}) USING (league_id)
"""
