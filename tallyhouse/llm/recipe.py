"""Pipeline steps and settings for turning raw documents into training sequences.

Each step takes a Spark session, the previous step's output, and the corpus directory. All steps
except the last preserve their input columns, including arbitrary extra ones. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tallyhouse.llm import language_id, mixing, packing, pii, simhash
from tallyhouse.llm.domains import DomainModel, fit_domains
from tallyhouse.llm.tables import read_corpus_table

# Target share of tokens for each quality class in the training mix.
DOMAIN_WEIGHTS = {"good": 0.95, "low_quality": 0.04, "toxic": 0.01}


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout by id. Null ids give null and are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_languages(docs: DataFrame) -> language_id.Prototypes:
    """Fit language prototypes on the documents that are not held out."""
    return language_id.fit_prototypes(docs.where(~is_held_out()))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Fit a classifier for the classes in ``DOMAIN_WEIGHTS``, ignoring labels that match none."""
    quality_class = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "good")
    )
    return fit_domains(
        docs,
        labels.select("doc_id", quality_class.alias("domain")),
        list(DOMAIN_WEIGHTS),
    )


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match no learned language, and set ``lang`` on the rest.

    Null and empty texts are dropped, and ties go to the first language. Duplicate rows and rows
    with nulls in other columns are classified normally.
    """
    return language_id.filter_by_language_score(docs, fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each cluster of SimHash near duplicates.

    The document with the smallest id (nulls last) is kept exactly once, even if its row is
    duplicated. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are preserved, including duplicates, and null texts remain null.
    """
    return pii.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample quality classes that exceed their target weight, without upsampling any document.

    A null or empty text is classified like one with no informative words. Duplicate rows are kept
    or dropped together.
    """
    model = fit_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    return mixing.resample(
        docs, model, mixing.MixSettings(DOMAIN_WEIGHTS, size=None, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the pieces from ``packing.pack_documents``, each with a checksum of its token ids.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token.
    """
    pieces = packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))
    metadata_columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    return pieces.select(*metadata_columns, "sequence_id", "offset", "ids")
