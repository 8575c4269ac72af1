"""Independent DuckDB SQL implementations of the baseball queries, used as test references."""

from collections.abc import Iterable

from tallyhouse.sources.schemas import TEAM_STATISTICS

_UMPIRES = {
    "hp": "UHP",
    "b1": "U1B",
    "b2": "U2B",
    "b3": "U3B",
    "lf": "ULF",
    "rf": "URF",
}
_AWARDS = {
    "winning_pitcher_id": ("AWP", ">"),
    "saving_pitcher_id": ("ASP", ">"),
    "winning_rbi_batter_id": ("AWB", ">"),
    "losing_pitcher_id": ("ALP", "<"),
}
_PERSON_COLUMNS = r"COLUMNS('(?:umpire|manager|pitcher|batter|player_\d)_id$')"


def _union_all(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(selects)


def _select_side(side: str, opponent: str, home: int) -> str:
    names = ("score", "line_score", *TEAM_STATISTICS)
    fields = ", ".join(f"{side}_{name} AS {name}" for name in names)
    return f"""
        SELECT {side}_name AS team_id, game_id, {home} AS home, {side}_league AS league_id,
            {fields}, {opponent}_score AS other_score, line_no, is_first, season, game_date
        FROM reports"""


def _select_role(team: str, person: str, role: str, block: int = 0) -> str:
    return f"""
        SELECT {block} AS block, game_id, {team} AS team_id, {person} AS person_id,
            {role} AS appearance_type_id
        FROM reports WHERE {person} IS NOT NULL"""


_ROLE_SELECTS = [
    *(
        _select_role("NULL::VARCHAR", f"{position}_umpire_id", f"'{role}'")
        for position, role in _UMPIRES.items()
    ),
    *(_select_role(f"{side}_name", f"{side}_manager_id", "'MM'") for side in "hv"),
    *(
        _select_role(f"{side}_name", f"{side}_starting_pitcher_id", "'PSP'")
        for side in "hv"
    ),
    *(
        _select_role(
            f"CASE WHEN h_score {operator} v_score THEN h_name ELSE v_name END",
            column,
            f"'{role}'",
        )
        for column, (role, operator) in _AWARDS.items()
    ),
    *(
        _select_role(
            f"{side}_name",
            f"{side}_player_{slot}_id",
            f"unnest(['O{slot}', 'D' || {side}_player_{slot}_def_pos])",
            slot + (9 if side == "v" else 0),
        )
        for side in "hv"
        for slot in range(1, 10)
    ),
]

_BASE_CTES = f"""
    WITH log AS (SELECT *, game_date || h_name || number_of_game AS game_id FROM game_log),
    reports AS (
        SELECT *, trunc(game_date / 10000)::INT AS season,
            line_no = min(line_no) OVER (PARTITION BY game_id) AS is_first
        FROM log WHERE game_id IS NOT NULL),
    sides AS ({_select_side("h", "v", 1)} UNION ALL {_select_side("v", "h", 0)}),
    team_games AS (
        SELECT * FROM sides WHERE team_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY team_id, game_id ORDER BY line_no, home DESC) = 1),
    codes AS (
        SELECT * FROM baseball_codes WHERE code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY code_file, code ORDER BY line_no) = 1),
    leagues(code, name) AS (
        VALUES ('NL', 'National League'), ('AL', 'American League'), ('AA', 'American Association'),
            ('FL', 'Federal League'), ('PL', 'Players League'), ('UA', 'Union Association'))
"""

_PEOPLE_CTES = (
    f"{_BASE_CTES}, people AS (SELECT DISTINCT * FROM ({_union_all(_ROLE_SELECTS)}))"
)


def _foreign_key_check(column: str, parent_query: str, label: str = "") -> str:
    return (
        f"CASE WHEN {column} IS NOT NULL AND {column} NOT IN ({parent_query})"
        f" THEN 'unknown {label or column}' END"
    )


def _select_codes(code_file: str) -> str:
    return f"SELECT code FROM codes WHERE code_file = '{code_file}'"


_TEAM_FK_CHECK = _foreign_key_check(
    "team_id", "SELECT code FROM checked_teams WHERE reason IS NULL"
)
_GAME_FK_CHECK = _foreign_key_check(
    "game_id", "SELECT game_id FROM checked_games WHERE reason IS NULL"
)

_CANDIDATE_CTES = f"""{_PEOPLE_CTES},
    checked_teams AS (
        SELECT code, {_foreign_key_check("league", "SELECT code FROM leagues", "league_id")} AS reason
        FROM codes WHERE code_file = 'team'),
    checked_games AS (
        SELECT game_id, {_foreign_key_check("park_id", _select_codes("park"))} AS reason
        FROM reports WHERE is_first),
    candidates(table_name, reason) AS (
        SELECT 'team', reason FROM checked_teams
        UNION ALL SELECT 'game', reason FROM checked_games
        UNION ALL SELECT 'league', NULL FROM leagues
        UNION ALL
        SELECT code_file, NULL FROM codes WHERE code_file IN ('person', 'park', 'appearance_type')
        UNION ALL
        SELECT 'team_appearance', nullif(concat_ws(', ', {_TEAM_FK_CHECK}, {_GAME_FK_CHECK}), '')
        FROM team_games
        UNION ALL
        SELECT 'person_appearance', nullif(concat_ws(', ',
            {_foreign_key_check("person_id", _select_codes("person"))}, {_TEAM_FK_CHECK}, {_GAME_FK_CHECK},
            {_foreign_key_check("appearance_type_id", _select_codes("appearance_type"))}), '')
        FROM people)
"""

DATABASE_ROW_COUNTS = f"""{_CANDIDATE_CTES}
    SELECT name AS table_name, count(table_name) - count(reason) AS loaded,
        count(reason) AS quarantined
    FROM unnest(['person', 'park', 'league', 'appearance_type', 'team', 'game', 'team_appearance',
        'person_appearance']) names(name)
    LEFT JOIN candidates ON table_name = name GROUP BY name
"""

QUARANTINE_REASONS = f"""{_CANDIDATE_CTES}
    SELECT *, count(*) AS quarantined FROM candidates WHERE reason IS NOT NULL GROUP BY ALL
"""

HEAD_AND_TAIL = """
    SELECT section, (row_number() OVER (PARTITION BY section ORDER BY line_no))::INT AS position,
        line_no, game_date, number_of_game, v_name, h_name, v_score, h_score
    FROM (
        (SELECT 'head' AS section, * FROM game_log ORDER BY line_no LIMIT 5)
        UNION ALL (SELECT 'tail', * FROM game_log ORDER BY line_no DESC LIMIT 5))
"""

CODE_TABLES = f"""{_BASE_CTES}
    SELECT code_file AS table_name, code, first_name, last_name
    FROM codes WHERE code_file = 'person'
    UNION ALL BY NAME
    SELECT code_file AS table_name, code, name, aka AS nickname, city, state, notes
    FROM codes WHERE code_file = 'park'
    UNION ALL BY NAME
    SELECT code_file AS table_name, code, league AS league_id, city, nickname, franch_id
    FROM codes WHERE code_file = 'team'
    UNION ALL BY NAME
    SELECT code_file AS table_name, code, name, category
    FROM codes WHERE code_file = 'appearance_type'
    UNION ALL BY NAME
    SELECT 'league' AS table_name, * FROM leagues
"""

GAME_TABLE = f"""{_BASE_CTES}
    SELECT game_id, game_date,
        CASE WHEN game_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(game_date::VARCHAR, '%Y%m%d')::DATE END AS played_on,
        number_of_game, park_id, length_outs,
        CASE day_night WHEN 'D' THEN 1 WHEN 'N' THEN 0 END AS is_day,
        completion, forfeit, protest, attendance, length_minutes, additional_info, acquisition_info
    FROM reports WHERE is_first
"""

TEAM_APPEARANCES = f"""{_BASE_CTES}
    SELECT * EXCLUDE (other_score, line_no, is_first, season, game_date) FROM team_games
"""

ROLE_APPEARANCES = (
    f"{_PEOPLE_CTES} SELECT * EXCLUDE (block) FROM people WHERE block = 0"
)

PLAYER_APPEARANCES = (
    f"{_PEOPLE_CTES} SELECT * EXCLUDE (block) FROM people WHERE block > 0"
)

NUMBERED_APPEARANCES = f"""{_PEOPLE_CTES}
    SELECT row_number() OVER (
            ORDER BY block, game_id, team_id NULLS FIRST, person_id, appearance_type_id NULLS FIRST
        ) AS appearance_id, * EXCLUDE (block)
    FROM people
"""

_INNING_PATTERN = r"(\d|\(\d{1,3}\)|x)"

INNINGS = f"""{_BASE_CTES},
    entries AS (
        SELECT *, unnest(line) AS entry, generate_subscripts(line, 1)::INT AS inning
        FROM (SELECT *, regexp_extract_all(line_score, '{_INNING_PATTERN}') AS line FROM sides)
        WHERE is_first AND regexp_full_match(line_score, '{_INNING_PATTERN}+'))
    SELECT game_id, home, inning, team_id, try_cast(trim(entry, '()') AS INT) AS runs,
        sum(coalesce(runs, 0)) OVER (PARTITION BY game_id, home) = score AS adds_up
    FROM entries
"""

INVALID_LINE_SCORES = f"""{_BASE_CTES}
    SELECT game_id, home, team_id, line_score FROM sides
    WHERE is_first AND NOT regexp_full_match(line_score, '{_INNING_PATTERN}+')
"""

KEY_VIOLATIONS = f"""{_BASE_CTES},
    entries(table_name, key_1, key_2) AS (
        SELECT 'team_appearance', game_id, unnest([h_name, v_name]) FROM log
        UNION ALL SELECT 'game', game_id, NULL FROM log
        UNION ALL SELECT code_file, code, NULL FROM baseball_codes
        WHERE code_file IN ('person', 'park', 'team', 'appearance_type'))
    SELECT table_name, key_1, key_2,
        CASE WHEN key_1 IS NULL OR table_name = 'team_appearance' AND key_2 IS NULL THEN 'null_key'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
        count(*) AS n
    FROM entries GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""

REFERENCE_VIOLATIONS = f"""{_BASE_CTES},
    used AS (
        SELECT *, CASE WHEN column_name = 'park_id' THEN 'park'
            WHEN column_name LIKE '%name' THEN 'team' ELSE 'person' END AS parent
        FROM (UNPIVOT (SELECT line_no, park_id, h_name, v_name, {_PERSON_COLUMNS} FROM game_log)
            ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE code)),
    unlisted AS (
        SELECT * FROM used ANTI JOIN codes ON code_file = parent AND codes.code = used.code
        UNION ALL
        SELECT line_no, 'league', league, 'league' FROM baseball_codes
        WHERE code_file = 'team' AND league NOT IN (SELECT code FROM leagues))
    SELECT column_name, code, parent, count(*) AS n, min(line_no) AS first_line_no
    FROM unlisted GROUP BY ALL
"""

GAME_COVERAGE = f"""{_PEOPLE_CTES}
    SELECT season, count(*) AS games, count(*) FILTER (has_people) AS covered,
        count(*) FILTER (NOT has_people) AS uncovered,
        min(game_id) FILTER (NOT has_people) AS first_uncovered
    FROM (SELECT *, game_id IN (SELECT game_id FROM people) AS has_people FROM reports)
    WHERE is_first GROUP BY season
"""

FIRST_AND_LAST_GAME = f"""{_BASE_CTES}
    SELECT game_id, home, team_id, league_id, score, line_score, hits, errors FROM team_games
    QUALIFY game_id IN (min(game_id) OVER (), max(game_id) OVER ())
"""

LAST_GAME_PEOPLE = f"""{_PEOPLE_CTES}
    SELECT game_id, team_id, person_id, appearance_type_id, name, category
    FROM people JOIN codes ON code_file = 'appearance_type' AND code = appearance_type_id
    WHERE game_id = (SELECT max(game_id) FROM people)
"""

LEAGUE_SPANS = """
    SELECT h_league AS league_id, count(*) AS n,
        min(game_date) AS first_date, max(game_date) AS last_date
    FROM game_log WHERE h_league IS NOT NULL GROUP BY h_league
"""

FRANCHISE_HISTORY = f"""{_BASE_CTES},
    spans AS (
        SELECT code AS team_id, franch_id, city, nickname, count(game_id) AS games,
            min(game_date) AS first_date, max(game_date) AS last_date
        FROM codes LEFT JOIN team_games t ON t.team_id = code AND is_first
        WHERE code_file = 'team' GROUP BY 1, 2, 3, 4)
    SELECT *,
        CASE WHEN franch_id NOT NULL THEN count(*) OVER (PARTITION BY franch_id) END
            AS franchise_teams,
        CASE WHEN franch_id NOT NULL THEN row_number() OVER (
            PARTITION BY franch_id ORDER BY first_date NULLS LAST, team_id) END::INT AS seq
    FROM spans
"""

PERSON_CAREERS = f"""{_BASE_CTES},
    mentions AS (
        SELECT *, CASE WHEN regexp_matches(source, 'player|starting') THEN 'player'
            ELSE nullif(regexp_extract(source, 'manager|umpire'), '') END AS role
        FROM (UNPIVOT (SELECT game_id, game_date, {_PERSON_COLUMNS} FROM reports)
            ON COLUMNS(* EXCLUDE (game_id, game_date)) INTO NAME source VALUE person_id))
    SELECT person_id, role, first_name, last_name, count(DISTINCT game_id) AS games,
        min(game_date) AS debut_date, max(game_date) AS last_date
    FROM mentions LEFT JOIN codes ON code_file = 'person' AND code = person_id
    WHERE role IS NOT NULL GROUP BY ALL
"""

SEASON_STATS = f"""{_BASE_CTES}
    SELECT team_id, season, count(*) AS games, count(*) FILTER (score > other_score) AS wins,
        count(*) FILTER (score < other_score) AS losses,
        count(*) FILTER (score = other_score) AS ties,
        sum(score)::BIGINT AS runs, sum(other_score)::BIGINT AS runs_allowed,
        sum(at_bats)::BIGINT AS at_bats, sum(hits)::BIGINT AS hits,
        sum(homeruns)::BIGINT AS homeruns, sum(errors)::BIGINT AS errors,
        wins / nullif(wins + losses, 0) AS win_rate,
        sum(t.hits) FILTER (t.at_bats NOT NULL)
            / nullif(sum(t.at_bats) FILTER (t.hits NOT NULL), 0) AS batting_average
    FROM team_games t WHERE is_first GROUP BY team_id, season
"""

ALL_TIME_RECORDS = f"""{_BASE_CTES},
    by_game AS (
        SELECT 'game' AS scope, statistic, team_id, season, game_id, total::BIGINT AS total
        FROM (UNPIVOT team_games ON score, {", ".join(TEAM_STATISTICS)}
            INTO NAME statistic VALUE total)
        WHERE is_first),
    candidates AS (
        SELECT * FROM by_game
        UNION ALL
        SELECT 'season', statistic, team_id, season, NULL, sum(total)::BIGINT
        FROM by_game GROUP BY statistic, team_id, season)
    SELECT scope, statistic,
        (row_number() OVER (
            PARTITION BY scope, statistic ORDER BY total DESC, season, team_id, game_id))::INT
            AS record_rank,
        team_id, season, game_id, total
    FROM candidates QUALIFY record_rank <= 10
"""

GAME_SHEETS = f"""{_CANDIDATE_CTES},
    named AS (
        SELECT DISTINCT game_id, team_id, appearance_type_id AS kind, person_id,
            coalesce(first_name || ' ' || last_name, first_name, last_name, person_id) AS shown
        FROM people JOIN codes ON code_file = 'person' AND code = person_id
        WHERE appearance_type_id IN ({_select_codes("appearance_type")})),
    lists AS (
        SELECT game_id, team_id, list(shown ORDER BY person_id) FILTER (kind = 'MM') AS managers,
            list(shown ORDER BY kind, person_id) FILTER (kind LIKE 'O_') AS lineup
        FROM named GROUP BY ALL)
    SELECT game_id, team_id, played_on, park.name AS park, team.nickname, home, score,
        coalesce(managers, []) AS managers, coalesce(lineup, []) AS lineup
    FROM team_games JOIN ({GAME_TABLE}) game USING (game_id)
    LEFT JOIN lists USING (game_id, team_id)
    JOIN codes team ON team.code_file = 'team' AND team.code = team_id
    LEFT JOIN codes park ON park.code_file = 'park' AND park.code = game.park_id
    WHERE ({_TEAM_FK_CHECK}) IS NULL AND ({_GAME_FK_CHECK}) IS NULL
"""
