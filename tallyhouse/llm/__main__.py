"""Command-line interface for the training data operators: ``python -m tallyhouse.llm --help``."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import run_command
from tallyhouse.cli.arguments import OUTPUT_ARGS, Commands, argument, flag
from tallyhouse.llm import (
    embedding_dedup,
    language_id,
    mixing,
    neighbours,
    packing,
    pii,
    preferences,
    repeats,
    simhash,
    warc,
)
from tallyhouse.llm.domains import fit_domains

commands = Commands()

_DOCS_ARG = argument("docs", "a Parquet table with doc_id and text")
_VECTORS_ARG = argument("vectors", "a Parquet table with vec_id and embedding")
_TOKENIZER_ARG = argument(
    "--tokenizer", "its JSON file, in place of the one in TOKENIZER_DIR"
)


@commands.job(
    argument("turns", "with pair_id, side, turn, role and text"),
    _TOKENIZER_ARG,
    *OUTPUT_ARGS,
)
def format_preferences(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format chosen and rejected conversations as one prompt and two masked completions."""
    return preferences.format_preferences(
        spark.read.parquet(args.turns), args.tokenizer
    )


@commands.job(
    argument("pages", "with page_id, url and html"), argument("folder", "a new one")
)
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC files, using revisit records for duplicate payloads."""
    warc.write_warc(spark.read.parquet(args.pages), args.folder)


@commands.job(
    argument("archives", "WARC files"),
    flag("--gaps", "list only the gaps"),
    *OUTPUT_ARGS,
)
def read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover records from WARC files and quarantine byte ranges that fail validation."""
    entries_df = warc.read_warc(spark, args.archives)
    return warc.quarantined_gaps(entries_df) if args.gaps else entries_df


@commands.job(
    _DOCS_ARG,
    argument("--seeds", "known identifiers, with kind and value"),
    *OUTPUT_ARGS,
)
def redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect PII using rules and surrounding context, and replace it with labels."""
    seeds_df = spark.read.parquet(args.seeds) if args.seeds else None
    return pii.redact(spark.read.parquet(args.docs), seeds_df)


@commands.job(
    _DOCS_ARG,
    argument("--bits", "that may differ", type=int, default=simhash.MAX_DISTANCE),
    *OUTPUT_ARGS,
)
def drop_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.docs), max_distance=args.bits
    )


@commands.job(_DOCS_ARG, argument("examples", "with text and lang"), *OUTPUT_ARGS)
def identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's predicted language, using a model fitted on labelled examples."""
    prototypes = language_id.fit_prototypes(spark.read.parquet(args.examples))
    return language_id.with_language(spark.read.parquet(args.docs), prototypes)


@commands.job(
    _DOCS_ARG,
    argument("labels", "with doc_id and domain"),
    argument("weights", "such as code=2 news=1", nargs="+"),
    argument(
        "--size", "of the mix, as a multiple of the corpus", type=float, default=1.0
    ),
    *OUTPUT_ARGS,
)
def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Downsample and upsample documents to match each domain's target share of tokens."""
    docs_df = spark.read.parquet(args.docs)
    labels_df = spark.read.parquet(args.labels)
    weights = {
        domain: float(weight)
        for domain, weight in (w.rsplit("=", 1) for w in args.weights)
    }
    model = fit_domains(docs_df, labels_df, list(weights))
    return mixing.resample(docs_df, model, mixing.MixSettings(weights, args.size))


@commands.job(
    _DOCS_ARG,
    argument("--length", "of a repeat, in bytes", type=int, default=50),
    *OUTPUT_ARGS,
)
def remove_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove duplicate substrings that also appear in a document with a lower ID."""
    return repeats.remove_duplicate_substrings(
        spark.read.parquet(args.docs), args.length
    )


@commands.job(
    _VECTORS_ARG,
    argument("--cosine", "the least", type=float, default=0.93),
    *OUTPUT_ARGS,
)
def group_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster near-duplicate vectors within each label by cosine similarity."""
    return embedding_dedup.near_duplicate_vectors(
        spark.read.parquet(args.vectors), args.cosine
    )


@commands.job(
    _DOCS_ARG,
    _TOKENIZER_ARG,
    argument("--tokens", "in a sequence", type=int, default=packing.SEQUENCE_TOKENS),
    *OUTPUT_ARGS,
)
def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into padded training sequences."""
    segments_df = packing.pack_documents(
        spark.read.parquet(args.docs), args.tokenizer, args.tokens
    )
    return packing.padded_sequences(segments_df, args.tokens)


@commands.job(
    _VECTORS_ARG,
    argument("queries", "with the same columns"),
    argument("--top", "how many neighbours", type=int, default=5),
    *OUTPUT_ARGS,
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's nearest neighbours by cosine similarity."""
    settings = neighbours.IndexSettings(k=args.top)
    index = neighbours.build_index(spark.read.parquet(args.vectors), settings)
    return neighbours.search(index, spark.read.parquet(args.queries), args.top)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator selected by the command-line arguments."""
    run_command("tallyhouse.llm", [commands], argv)


if __name__ == "__main__":
    main()
