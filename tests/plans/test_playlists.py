"""Tests for the playlist jobs. All songs and API responses built here are synthetic."""

import json

import pytest

from tallyhouse.plans.playlists import building, duckdb_sql, queries, search
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    name_of,
    collect_sorted_rows,
)

EXPECTED = {
    queries.playlist_build: duckdb_sql.REQUEST_BODIES,
    queries.liked_videos_flatten: duckdb_sql.LIKED_VIDEOS,
    queries.liked_video_unusable_pages: duckdb_sql.UNUSABLE_PAGES,
    queries.playlist_track_matches: duckdb_sql.TRACK_MATCHES,
    queries.playlist_unmatched_songs: duckdb_sql.UNMATCHED_SONGS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED[query])


def test_build_writes_request_bodies_unmatched_songs_and_unusable_pages(
    spark, tmp_path
):
    def make_item(title, track):
        return {
            "snippet": {"title": title},
            "video": {"track": track, "artist": "Band"},
        }

    items = [make_item(f"title {n}", f"song {n}") for n in range(102)] + [
        make_item("title 0", " SONG 5")
    ]
    responses = [
        json.dumps({"items": items}),
        '{"error": {"code": 403}}',
        '{"items": [',
    ]
    fetches = [
        (fetch_no, 7, None, response) for fetch_no, response in enumerate(responses)
    ]
    pages = make_df(spark, schemas.LIKED_VIDEO_PAGES, fetches)
    tracks = [(f"u{n}", f"song {n}", "band", 1) for n in range(102) if n != 1]
    catalog = make_df(spark, schemas.TRACK_CATALOG, tracks)

    bodies = building.build_playlists(pages, catalog, str(tmp_path))
    first_batch, last_batch = collect_sorted_rows(bodies, "batch_no", "body")
    assert json.loads(first_batch[1]) == ["u5", *(f"u{n}" for n in range(2, 101))]
    assert json.loads(last_batch[1]) == ["u101"]
    assert_rows(
        spark.read.json(f"{tmp_path}/unmatched").select("track_key"), [("song 1",)]
    )
    unusable = spark.read.json(f"{tmp_path}/unusable").select("fetch_no", "reason")
    assert_rows(unusable, [(1, "error response"), (2, "invalid JSON")])


def test_search_ranks_by_relevance_before_popularity(spark, either_size):
    tracks = [
        ("plain", "Déjà Vu", "The Lanterns", 10),
        ("live", "Déjà Vu - Live", "The Lanterns", 90),
        ("cover", "Déjà Vu", "Other Band", 99),
        ("part 2", "Harbour Part 2", "Salt & Stone", 5),
        ("help", "Help", "Muse", 1),
        ("morning", "Yesterday Morning", "Muse", 1),
        ("night", "Night", "Muse", 1),
        ("second", "Symphony Part II", "Muse", 1),
        *((f"hit {n}", "Sunrise", "Salt & Stone", n) for n in range(30)),
    ]
    expected = [
        (" déjà vu", "THE LANTERNS", "plain", 2),
        ("Halp", "Muse", "help", 1),
        ("Help", "Muze", "help", 1),
        ("Yestrday Mornng", "Muse", "morning", 1),
        ("Light", "Muse", None, 0),
        ("Symphony Part III", "Muse", None, 0),
        ("Symphoni Part II (Live)", "Muse", "second", 1),
        ("Deja Vu", "Lanterns", "plain", 2),
        ("Deja Vu (Live)", "Lanterns", "live", 2),
        ("Deja Vu [Official Video]", "Lantrens feat. Someone", "plain", 2),
        ("Sunrize", "Salt and Stone", "hit 29", 20),
        ("Harbour Part 3", "Salt & Stone", None, 0),
        ("", "", None, 0),
    ]
    songs = make_df(spark, "track string, artist string", expected)
    matches = search.search_catalog(
        songs, make_df(spark, schemas.TRACK_CATALOG, tracks)
    )
    assert_rows(matches.select("track", "artist", "uri", "candidates"), expected)


def test_search_preserves_all_songs_and_exact_matches(spark, data_dir):
    columns = ("account_id", "title", "uri")
    exact_rows = collect_sorted_rows(
        queries.playlist_track_matches(spark, data_dir), *columns
    )
    fuzzy_rows = collect_sorted_rows(
        queries.playlist_search_ranking(spark, data_dir), *columns, "relevance"
    )
    assert [row[:2] for row in fuzzy_rows] == [row[:2] for row in exact_rows]
    assert [row[:3] for row in fuzzy_rows if row[3] == 1] == [
        row for row in exact_rows if row[2]
    ]


def test_search_matches_misspelled_catalog_tracks(spark, sample_dir):
    catalog = read_table(spark, sample_dir, "track_catalog")
    # Deliberately corrupt names of 8+ characters: delete the third character and append a suffix.
    misspelled = catalog.where("length(track) >= 8 AND artist IS NOT NULL").selectExpr(
        "lower(trim(track)) AS meant",
        "overlay(meant PLACING '' FROM 3 FOR 1) || ' (Official Audio)' AS track",
        "artist",
    )
    matches = search.search_catalog(misspelled.distinct(), catalog)
    (accuracy,) = matches.selectExpr(
        "avg(int(lower(trim(matched_track)) <=> meant))"
    ).first()
    assert accuracy >= 0.95
