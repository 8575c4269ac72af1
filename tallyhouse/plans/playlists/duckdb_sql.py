"""Independent DuckDB SQL implementations of the playlist queries, used as test references."""

_JOIN_KEYS = (
    "lower(trim(track, ' ')) AS track_key, lower(trim(artist, ' ')) AS artist_key"
)

_BASE_CTES = f"""
    WITH pages AS (
        SELECT *, CASE WHEN json_valid(response) THEN response END AS page FROM liked_video_pages),
    items AS (
        SELECT fetch_no, (generate_subscripts(list, 1) - 1)::INT AS item_no, account_id,
            unnest(list) AS item
        FROM (SELECT *, json_extract(page, '$.items[*]') AS list FROM pages)),
    videos AS (
        SELECT * EXCLUDE (item), item ->> '$.id' AS video_id, item ->> '$.snippet.title' AS title,
            item ->> '$.video.track' AS track, item ->> '$.video.artist' AS artist
        FROM items),
    songs AS (
        SELECT *, {_JOIN_KEYS} FROM (
            SELECT account_id, title, min([fetch_no, item_no]) AS place,
                last(track ORDER BY fetch_no, item_no) AS track,
                last(artist ORDER BY fetch_no, item_no) AS artist
            FROM videos WHERE title NOT NULL AND track NOT NULL AND artist NOT NULL
            GROUP BY account_id, title)),
    recordings AS (
        SELECT {_JOIN_KEYS}, first(uri ORDER BY popularity DESC NULLS LAST, uri) AS uri,
            count(DISTINCT uri) AS listed
        FROM track_catalog GROUP BY track_key, artist_key),
    matches AS (
        SELECT songs.*, uri, least(coalesce(listed, 0), 20)::INT AS candidates
        FROM songs LEFT JOIN recordings USING (track_key, artist_key))
"""

_SONG_NO = "row_number() OVER (PARTITION BY account_id ORDER BY place)"

LIKED_VIDEOS = f"{_BASE_CTES} SELECT *, 'https://video.example/watch?v=' || video_id AS url FROM videos"

UNUSABLE_PAGES = f"""{_BASE_CTES}
    SELECT fetch_no, account_id, fetched_at,
        CASE WHEN response IS NULL THEN 'no response'
            WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'invalid JSON'
            WHEN (page ->> '$.error') IS NOT NULL THEN 'error response'
            ELSE 'no list of items' END AS reason
    FROM pages WHERE json_type(page, '$.items') IS DISTINCT FROM 'ARRAY'
"""

TRACK_MATCHES = f"""{_BASE_CTES}
    SELECT account_id, title, {_SONG_NO} AS song_no, track, artist, uri, candidates FROM matches
"""

UNMATCHED_SONGS = f"""{_BASE_CTES}
    SELECT track_key, artist_key, count(*) AS songs, count(DISTINCT account_id) AS accounts
    FROM matches WHERE uri IS NULL GROUP BY track_key, artist_key
"""

REQUEST_BODIES = f"""{_BASE_CTES}
    SELECT account_id, ((song_no - 1) // 100)::INT AS batch_no, list(uri ORDER BY song_no) AS uris,
        to_json(list(uri ORDER BY song_no))::VARCHAR AS body
    FROM (SELECT *, {_SONG_NO} AS song_no FROM matches WHERE uri IS NOT NULL) GROUP BY 1, 2
"""
