"""Queries that run the training-data operators on corpus tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm import language_id, neighbours, pii, recipe, simhash, warc
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.llm.mixing import MixSettings, mixing_rates
from tallyhouse.llm.pii_rules import KINDS
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.scratch import materialize, scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return record and payload metadata per page."""
    archive_path = scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_path)
    payload_metadata = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    entries = (
        warc.read_warc(spark, archive_path)
        .withColumns(payload_metadata)
        .drop("payload", "fields", "url")
    )
    records = warc.with_originals(materialize(entries), ["page_id", *payload_metadata])
    is_revisit = col("record_type") == "revisit"
    resolved_metadata = (
        when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
        for name in payload_metadata
    )
    refers_to = col("original.page_id").alias("refers_to")
    return records.select("page_id", *resolved_metadata, "record_type", refers_to)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.with_pii_spans(docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(filter_by_kind(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language_id.with_language(
        docs.select("doc_id", "text"), recipe.fit_languages(docs)
    )
    return predictions.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates for a corpus-sized mix with the recipe's weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = recipe.fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return mixing_rates(docs, model, MixSettings(recipe.DOMAIN_WEIGHTS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that already appear in earlier documents.

    Returns removal statistics and a digest of the remaining text for each document.
    """
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one kept from each group."""
    groups = near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    is_canonical = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("vec_id", "n_links", "component_id", is_canonical, "recall")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return recipe.pack_sequences(spark, docs, data_dir).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0")
    )
