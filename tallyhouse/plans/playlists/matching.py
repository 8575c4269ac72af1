"""Match liked songs to recordings by track and artist, ignoring case and surrounding spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    max_by,
    struct,
)

from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import with_row_number

SONG_KEY = ("track_key", "artist_key")
# Maximum number of results the music service returns per search.
RESULT_PAGE_SIZE = 20


def liked_songs(videos: DataFrame) -> DataFrame:
    """Deduplicate by account and title, keeping the first ``place`` and latest track and artist."""
    position = struct("fetch_no", "item_no")
    song = struct("track", "artist")
    return (
        videos.dropna(subset=["title", "track", "artist"])
        .groupBy("account_id", "title")
        .agg(F.min(position).alias("place"), max_by(song, position).alias("last"))
        .select("account_id", "title", "place", "last.*")
    )


def with_song_key(df: DataFrame) -> DataFrame:
    """Add normalized ``track`` and ``artist`` columns to use as join keys."""
    return df.withColumns(
        {f"{name}_key": normalize_name(col(name)) for name in ("track", "artist")}
    )


def popularity_order() -> list[Column]:
    """Return the sort order for recordings: most popular first, with ties broken by ``uri``."""
    return [desc_nulls_last("popularity"), asc("uri")]


def most_popular_recordings(catalog: DataFrame) -> DataFrame:
    """Return each song's most popular ``uri`` and its candidate count, capped at the page size."""
    sort_key = "struct(popularity IS NULL, -bigint(popularity), uri)"
    return (
        with_song_key(catalog.dropna(subset=["track", "artist"]))
        .groupBy(*SONG_KEY)
        .agg(
            expr(f"min({sort_key}).uri AS uri"),
            expr(f"int(least(count(DISTINCT uri), {RESULT_PAGE_SIZE})) AS candidates"),
        )
    )


def match_songs(songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each song to its most popular recording, leaving ``uri`` null if there is no match.

    The catalog is aggregated to one row per song first, to avoid join fan-out on songs that
    many accounts like and that have many recordings.
    """
    matched = lookup_join(
        with_song_key(songs), most_popular_recordings(catalog), SONG_KEY
    )
    return matched.fillna({"candidates": 0})


def with_song_number(songs: DataFrame) -> DataFrame:
    """Add ``song_no``, a 1-based row number within each account."""
    return with_row_number(
        songs, ["account_id"], ["place.fetch_no", "place.item_no"], "song_no"
    )


def unmatched_songs(matches: DataFrame) -> DataFrame:
    """Count the liked titles and distinct accounts for each song missing from the catalog."""
    unmatched_by_song = matches.where("uri IS NULL").groupBy(*SONG_KEY)
    return unmatched_by_song.agg(
        count("*").alias("songs"), count_distinct("account_id").alias("accounts")
    )
