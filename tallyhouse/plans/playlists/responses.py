"""Parse paginated API responses for liked videos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tallyhouse.functions.json_text import parse_json_object
from tallyhouse.sources.files import TIMESTAMP_OPTIONS

WATCH_URL = "https://video.example/watch?v="

RESPONSE_FIELDS = """
    items array<struct<
        id string,
        snippet struct<title string>,
        video struct<track string, artist string>
    >>,
    error string
"""


def parse_liked_videos(pages: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item, with its position in the page and its URL."""
    items = posexplode(_parse_response()["items"]).alias("item_no", "item")
    return pages.select("fetch_no", "account_id", items).selectExpr(
        "fetch_no",
        "item_no",
        "account_id",
        "item.id AS video_id",
        "item.snippet.title",
        "item.video.track",
        "item.video.artist",
        f"'{WATCH_URL}' || item.id AS url",
    )


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that should be refetched, with the failure ``reason``."""
    reason = """
        CASE WHEN response IS NULL THEN 'no response'
             WHEN parsed IS NULL THEN 'invalid JSON'
             WHEN parsed.error IS NOT NULL THEN 'error response'
             ELSE 'no list of items' END
    """
    return (
        pages.withColumn("parsed", _parse_response())
        .where("parsed.items IS NULL")
        .selectExpr(*pages.columns, f"{reason} AS reason")
    )


def quarantine_invalid_pages(pages: DataFrame, path: str) -> None:
    """Write invalid pages as JSON to a new directory."""
    find_invalid_pages(pages).write.options(**TIMESTAMP_OPTIONS).json(path)


def _parse_response() -> Column:
    return parse_json_object(col("response"), RESPONSE_FIELDS)
