"""Input tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns of ``<data_dir>/<name>.parquet``, keeping their stored types."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])
