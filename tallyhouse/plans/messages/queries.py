"""Text queries over the message and ``documents`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sketches import frequent_items
from tallyhouse.plans.messages import clouds, export, word_counts
from tallyhouse.plans.messages.backup import (
    filter_by_conversation,
    summarize_conversations,
)
from tallyhouse.scratch import scratch_path
from tallyhouse.sizing import repartition_for_parallelism
from tallyhouse.sources.files import read_table


def message_conversation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation's size and date range, to help choose one to analyze."""
    return summarize_conversations(read_table(spark, data_dir, "text_messages"))


def message_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each conversation."""
    return word_counts.top_message_words(_read_messages(spark, data_dir))


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words for each document language."""
    documents = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    return word_counts.top_words(documents, by="lang", order="doc_id", text="text")


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency, share, and message and conversation counts."""
    return word_counts.vocabulary(_read_messages(spark, data_dir))


def message_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.2% of all tokens, with approximate counts."""
    words = word_counts.tokenize(_read_messages(spark, data_dir), "body")
    return frequent_items(words, "word", support=0.002)


def message_word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words and weights for each conversation's word cloud."""
    return clouds.word_cloud(filter_by_conversation(_read_messages(spark, data_dir)))


def message_word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each conversation's word cloud with phrase detection and plural normalization."""
    return clouds.phrase_cloud(filter_by_conversation(_read_messages(spark, data_dir)))


def chat_word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a phrase cloud for each conversation in ``chat_messages``."""
    return clouds.phrase_cloud(
        filter_by_conversation(
            repartition_for_parallelism(read_table(spark, data_dir, "chat_messages"))
        )
    )


def message_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all conversations as text to the shared scratch directory and read them back."""
    path = scratch_path(spark, "conversations")
    export.export_text(read_table(spark, data_dir, "text_messages"), path)
    return export.read_export(spark, path).drop("message_id")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "text_messages"))
