"""Fuzzy search for songs whose spelling differs from the catalog's.

Each distinct song is searched once, regardless of how many accounts like it. Comparisons ignore
case, accents, spaces and punctuation. Tracks are matched both with and without a suffix such as
"(Remix)" or "- Live". The edit distance allowed for a track or artist name grows with its length,
but numbers, including Roman numerals, must match exactly.

``relevance`` is 1 for an exact match. A fuzzy match incurs a small fixed penalty, plus penalties
for each stripped suffix and for the length-normalized edit distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from tallyhouse.functions.text import fold_accents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.similarity import fuzzy_join
from tallyhouse.plans.playlists.matching import (
    RESULT_PAGE_SIZE,
    SONG_KEY,
    popularity_order,
    with_song_key,
)
from tallyhouse.scratch import materialize

FUZZY_MATCH_PENALTY = 0.01
SUFFIX_PENALTY = 0.03

_FEATURED_ARTIST_PATTERN = r"\s\(?(?:feat|ft|featuring)\b.*"
_TRACK_SUFFIX_PATTERN = rf"{_FEATURED_ARTIST_PATTERN}|\s-\s.*|(?<=.)[(\[].*"
_ARTIST_AFFIX_PATTERN = rf"\Athe\s|{_FEATURED_ARTIST_PATTERN}"
_NUMBER_PATTERN = r"[0-9]+|(?<=\s)[ivx]+(?=\s*(?:[()\[\]:,-]|\z))"

_RECORDING_COLUMNS = ("uri", "matched_track", "matched_artist", "popularity")
_QUERY_NAME_COLUMNS = ("track_name", "artist_name", "numbers")
_CATALOG_NAME_COLUMNS = ("listed_track", "listed_artist", "numbers")


def search_catalog(
    songs: DataFrame, catalog: DataFrame, max_results: int = RESULT_PAGE_SIZE
) -> DataFrame:
    """Return every song with the most relevant of its top ``max_results`` candidates, if any."""
    keyed_songs = materialize(with_song_key(songs))
    results = search_results(keyed_songs, catalog, max_results)
    with_counts = results.withColumn(
        "candidates", F.max("result_no").over(Window.partitionBy(*SONG_KEY))
    )
    matches = lookup_join(
        keyed_songs, with_counts.where("result_no = 1"), SONG_KEY
    ).fillna({"candidates": 0})
    return matches.select(
        *songs.columns,
        "uri",
        "matched_track",
        "matched_artist",
        "relevance",
        "candidates",
    )


def search_results(
    songs: DataFrame, catalog: DataFrame, max_results: int = RESULT_PAGE_SIZE
) -> DataFrame:
    """Return the top recordings for each distinct song key, ranked by relevance, then popularity.

    Recordings with the same names have the same relevance in every search, so limiting each such
    group to ``max_results`` before the join does not change the results.
    """
    keyed_catalog = with_song_key(catalog.dropna(subset=["track", "artist"]).distinct())
    renamed = keyed_catalog.withColumnsRenamed(
        {"track": "matched_track", "artist": "matched_artist"}
    )
    recordings = top_k(renamed, SONG_KEY, popularity_order(), max_results, "rank").drop(
        "rank"
    )
    catalog_variants = materialize(
        _with_name_variants(recordings, "listed_shortened", *_CATALOG_NAME_COLUMNS)
    )
    query_keys = songs.select(*SONG_KEY).distinct()
    query_variants = materialize(
        _with_name_variants(query_keys, "shortened", *_QUERY_NAME_COLUMNS)
    )

    exact_matches = catalog_variants.join(
        query_variants, list(SONG_KEY), "left_semi"
    ).withColumn("relevance", lit(1.0))
    matches = _find_fuzzy_matches(query_variants, catalog_variants, max_results)
    matches = matches.union(exact_matches.select(*matches.columns))
    deduplicated = matches.groupBy(*SONG_KEY, *_RECORDING_COLUMNS).agg(
        F.max("relevance").alias("relevance")
    )
    return top_k(
        deduplicated,
        SONG_KEY,
        [desc("relevance"), *popularity_order()],
        max_results,
        "result_no",
    )


def _find_fuzzy_matches(
    query_variants: DataFrame, catalog_variants: DataFrame, max_results: int
) -> DataFrame:
    fuzzy_columns = {"track_name": "listed_track", "artist_name": "listed_artist"}
    join_inputs = query_variants.select(*_QUERY_NAME_COLUMNS), catalog_variants.select(
        *_CATALOG_NAME_COLUMNS
    )
    # Materialize first, because a many-to-many join can be much larger than its inputs.
    name_pairs = materialize(fuzzy_join(*join_inputs, fuzzy_columns, on=["numbers"]))
    order_by = ["listed_shortened", *popularity_order()]
    top_recordings = top_k(
        catalog_variants.drop(*SONG_KEY),
        _CATALOG_NAME_COLUMNS,
        order_by,
        max_results,
        "rank",
    )
    matches = lookup_join(
        lookup_join(query_variants, name_pairs, _QUERY_NAME_COLUMNS, "inner"),
        top_recordings,
        _CATALOG_NAME_COLUMNS,
        "inner",
    )
    relevance = (
        f"1 - {FUZZY_MATCH_PENALTY} - {SUFFIX_PENALTY} * (shortened + listed_shortened)"
        " - slips / greatest(length(listed_track || listed_artist), 1)"
    )
    return matches.selectExpr(
        *SONG_KEY, *_RECORDING_COLUMNS, f"{relevance} AS relevance"
    )


def _with_name_variants(
    songs: DataFrame,
    suffix_flag_col: str,
    track_col: str,
    artist_col: str,
    numbers_col: str,
) -> DataFrame:
    """Explode each track into a row for its full name and, if it has a suffix, one without it."""
    title = fold_accents(col("track_key"))
    title_variants = array_distinct(
        array(title, regexp_replace(title, _TRACK_SUFFIX_PATTERN, ""))
    )
    primary_artist = regexp_replace(
        fold_accents(col("artist_key")), _ARTIST_AFFIX_PATTERN, ""
    )
    exploded = songs.select(
        "*",
        primary_artist.alias(artist_col),
        posexplode_outer(title_variants).alias(suffix_flag_col, track_col),
    )
    numbers = regexp_extract_all(
        concat_ws(",", track_col, artist_col), lit(_NUMBER_PATTERN), 0
    )
    normalized_columns = {
        name: _normalize_name(col(name)) for name in (track_col, artist_col)
    }
    return exploded.withColumns(
        {**normalized_columns, numbers_col: array_join(numbers, " ")}
    )


def _normalize_name(name: Column) -> Column:
    """Replace "&" with "and" and strip non-alphanumerics. Keep the original if nothing remains."""
    expanded = replace(name, lit("&"), lit("and"))
    alphanumeric = regexp_replace(expanded, r"[^\p{L}\p{M}\p{N}]", "")
    return coalesce(nullif(alphanumeric, lit("")), name)
