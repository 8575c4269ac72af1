"""End-to-end playlist pipeline, from fetched pages to request bodies. No requests are sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_json

from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.playlists import matching, responses
from tallyhouse.scratch import materialize_if_large

# Maximum number of tracks the music service accepts per request.
TRACKS_PER_REQUEST = 100

BODY_SCHEMA = "account_id bigint, batch_no int, uris array<string>, body string"


def build_playlists(pages: DataFrame, catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write each account's playlist as request bodies, then read them back and return them.

    Writes three JSON datasets under ``output_dir``, which should be new: ``bodies`` (request
    bodies), ``unmatched`` (songs with no catalog match) and ``unusable`` (invalid pages).
    """
    songs = matching.liked_songs(responses.parse_liked_videos(pages))
    matches = materialize_if_large(matching.match_songs(songs, catalog))
    write_tasks = [
        lambda: build_request_bodies(matches).write.json(f"{output_dir}/bodies"),
        lambda: matching.unmatched_songs(matches).write.json(f"{output_dir}/unmatched"),
        lambda: responses.quarantine_invalid_pages(pages, f"{output_dir}/unusable"),
    ]
    run_concurrently(pages.sparkSession, write_tasks)
    return pages.sparkSession.read.schema(BODY_SCHEMA).json(f"{output_dir}/bodies")


def build_request_bodies(
    matches: DataFrame, batch_size: int = TRACKS_PER_REQUEST
) -> DataFrame:
    """Split each account's matched songs into ordered batches, each with a JSON ``body``."""
    matched_df = matches.where("uri IS NOT NULL").select("account_id", "place", "uri")
    return (
        matching.with_song_number(matched_df)
        .groupBy("account_id", expr(f"int((song_no - 1) DIV {batch_size}) AS batch_no"))
        .agg(expr("sort_array(collect_list(struct(song_no, uri))).uri AS uris"))
        .withColumn("body", to_json("uris"))
    )
