"""Explicit schemas for the input tables. The readers never use schema inference."""

REQUEST_FIELDS = """
    unique_id string,
    created_date string, closed_date string, resolution_action_updated_date string,
    resolution_description string, complaint_type string, descriptor string, status string,
    open_data_channel_type string, agency string, agency_name string,
    bbl string, incident_address string, city string, borough string, community_board string,
    incident_zip string, latitude double, longitude double
"""

SERVICE_REQUESTS = f"record_no bigint, landed_at timestamp_ntz, {REQUEST_FIELDS}"

AB_VISITS = """
    line_no bigint, user_id bigint, visited_at timestamp_ntz,
    test_group string, landing_page string, converted int
"""

AB_COUNTRIES = "user_id bigint, country string"

CODER_SURVEY = """
    respondent_id bigint, age int, country_live string, job_role_interest string,
    money_for_learning double, months_programming double, hours_learning int, income int
"""

APPOINTMENTS = """
    patient_id bigint, appointment_id bigint, gender string,
    scheduled_day string, appointment_day string, age int, neighborhood string,
    scholarship int, hypertension int, diabetes int, alcoholism int, handicap int,
    sms_received int, no_show string
"""

TEAM_STATISTICS = tuple("""
    at_bats hits doubles triples homeruns rbi sacrifice_hits sacrifice_flies hit_by_pitch walks
    intentional_walks strikeouts stolen_bases caught_stealing grounded_into_double
    first_catcher_interference left_on_base pitchers_used individual_earned_runs team_earned_runs
    wild_pitches balks putouts assists errors passed_balls double_plays triple_plays
    """.split())

LINEUP_SLOTS = range(1, 10)

_SIDE_FIELDS = (
    "name string",
    "league string",
    "score int",
    "line_score string",
    *(f"{statistic} int" for statistic in TEAM_STATISTICS),
    "manager_id string",
    "starting_pitcher_id string",
    *(
        f"player_{slot}_{field}"
        for slot in LINEUP_SLOTS
        for field in ("id string", "def_pos int")
    ),
)

GAME_LOG = f"""
    line_no bigint, game_date int, number_of_game int, day_night string, park_id string,
    length_outs int, length_minutes int, attendance int, completion string, forfeit string,
    protest string, additional_info string, acquisition_info string,
    {", ".join(f"{side}_{field}" for side in "vh" for field in _SIDE_FIELDS)},
    hp_umpire_id string, b1_umpire_id string, b2_umpire_id string, b3_umpire_id string,
    lf_umpire_id string, rf_umpire_id string, winning_pitcher_id string, losing_pitcher_id string,
    saving_pitcher_id string, winning_rbi_batter_id string
"""

BASEBALL_CODES = """
    line_no bigint, code_file string, code string, first_name string, last_name string,
    name string, aka string, city string, state string, notes string,
    league string, nickname string, franch_id string, category string
"""

# Schemas for the same codes when supplied as four separate files.
BASEBALL_CODE_FILES = {
    code_file: ", ".join(
        ["line_no bigint", *(f"{name} string" for name in ("code", *columns))]
    )
    for code_file, columns in {
        "person": ("first_name", "last_name"),
        "park": ("name", "aka", "city", "state", "notes"),
        "team": ("league", "city", "nickname", "franch_id"),
        "appearance_type": ("name", "category"),
    }.items()
}

SOCCER_MATCHES = """
    match_id bigint, country_id bigint, league_id bigint, season string, stage int,
    match_date timestamp_ntz, home_team_api_id bigint, away_team_api_id bigint,
    home_team_goal int, away_team_goal int, odds_home double, odds_draw double, odds_away double
"""

SOCCER_NAMES = (
    "entity_id bigint, kind string, name string, country_id bigint, short_name string"
)

# Schemas for the same names when supplied as three separate tables.
SOCCER_NAME_FILES = {
    "countries": "country_id bigint, name string",
    "leagues": "league_id bigint, country_id bigint, name string",
    "teams": "team_id bigint, name string",
}

TEXT_MESSAGES = (
    "message_id bigint, handle_id bigint, is_from_me int, date_ns bigint, body string"
)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

LIKED_VIDEO_PAGES = (
    "fetch_no bigint, account_id bigint, fetched_at timestamp_ntz, response string"
)

TRACK_CATALOG = "uri string, track string, artist string, popularity int"

SCHEMAS_BY_TABLE = {
    "service_requests": SERVICE_REQUESTS,
    "ab_visits": AB_VISITS,
    "ab_countries": AB_COUNTRIES,
    "coder_survey": CODER_SURVEY,
    "appointments": APPOINTMENTS,
    "game_log": GAME_LOG,
    "baseball_codes": BASEBALL_CODES,
    "soccer_matches": SOCCER_MATCHES,
    "soccer_names": SOCCER_NAMES,
    "text_messages": TEXT_MESSAGES,
    "chat_messages": TEXT_MESSAGES,
    "documents": DOCUMENTS,
    "liked_video_pages": LIKED_VIDEO_PAGES,
    "track_catalog": TRACK_CATALOG,
}
