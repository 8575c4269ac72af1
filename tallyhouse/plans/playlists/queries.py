"""Playlist jobs over the ``liked_video_pages`` and ``track_catalog`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.playlists import building, matching, responses, search
from tallyhouse.scratch import scratch_path
from tallyhouse.sources.files import read_table


def playlist_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's playlist as request bodies to the cluster's shared scratch directory."""
    output_dir = scratch_path(spark, "playlists")
    return building.build_playlists(
        _read_pages(spark, data_dir), _read_catalog(spark, data_dir), output_dir
    )


def liked_videos_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per liked video with its URL. Quarantine invalid pages in scratch storage."""
    pages = _read_pages(spark, data_dir)
    responses.quarantine_invalid_pages(pages, scratch_path(spark, "unusable-pages"))
    return responses.parse_liked_videos(pages)


def liked_video_unusable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with an invalid or error response, along with the failure reason."""
    return responses.find_invalid_pages(_read_pages(spark, data_dir)).drop("response")


def playlist_track_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every liked song with its most popular recording in the catalog."""
    matches = _matches(spark, data_dir).drop(*matching.SONG_KEY)
    return matching.with_song_number(matches).select(
        "account_id", "title", "song_no", "track", "artist", "uri", "candidates"
    )


def playlist_unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return liked songs missing from the catalog, with the number of accounts that like each."""
    return matching.unmatched_songs(_matches(spark, data_dir))


def playlist_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every liked song with the most relevant recording found by fuzzy search."""
    return search.search_catalog(
        _read_liked_songs(spark, data_dir).drop("place"), _read_catalog(spark, data_dir)
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "liked_video_pages")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_catalog")


def _read_liked_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.liked_songs(
        responses.parse_liked_videos(_read_pages(spark, data_dir))
    )


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_songs(
        _read_liked_songs(spark, data_dir), _read_catalog(spark, data_dir)
    )
