"""Personal data by rules and by bootstrapping from them (Brin 1998; Agichtein and Gravano 2000).

Every token that looks like an identifier is an instance, and the words around each of its
mentions are patterns. Instances that the rules accept are the seeds. Confidence then flows back
and forth over the graph of patterns and instances: a pattern is trusted for a kind if its
instances are of that kind far more often than instances at large, and it lends that trust to its
other instances. So "call me at" finds the phone number that was written without a country code.

Only built-in functions are used. Texts are never shuffled to build the graph, and an edge counts
once however many copies of a document repeat it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    forall,
    format_string,
    inline_outer,
    isnotnull,
    left,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    replace,
    right,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from tallyhouse.llm.documents import document_key, join_by_document_key
from tallyhouse.llm.pii_rules import KINDS, rule_kind, rule_spans
from tallyhouse.llm.spans import matches, replace_spans
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first
from tallyhouse.scratch import materialize
from tallyhouse.sizing import repartition_for_parallelism

INFERRED_PREFIX = "inferred_"

# Digits in groups, or a token of 5 to 128 characters that has a digit, an at sign or an underscore.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w.@+%-])(?:"
    r"\+?\(?[0-9][0-9 ().-]{4,40}[0-9](?![\p{L}\w@])"
    r"|(?=[\p{L}.+%-]{0,63}+[0-9@_])[\p{L}\w][\p{L}\w.@+%-]{3,126}[\p{L}\w])"
)
_CONTEXT_CHARACTERS = 64
# Imagined instances of no kind. They keep a few coincidences from making a pattern trusted, and a
# few instances from standing for the corpus at large.
_PATTERN_PRIOR = 2
_BACKGROUND_PRIOR = 100


class BootstrapSettings(NamedTuple):
    """How far trust spreads: for so many iterations, and through patterns of this confidence."""

    iterations: int = 4
    min_confidence: float = 0.6


def with_pii_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``spans``: ``kind``, ``start`` and ``end`` of all personal data in the whole ``text``.

    Positions are code points, ends are exclusive, and spans are ordered by start and then by kind,
    the rules' kinds first. Whatever a rule finds stays. The bootstrap adds every mention of the
    identifiers that it discovers, under the kind of their seeds with ``inferred_`` in front.
    ``seeds`` may list further known identifiers of any kind, as ``kind`` and ``value``.

    A null or empty text has no span. Every row stays, also with a null or repeated ``doc_id``, and
    so does every column but one named ``spans``, which is replaced.
    """
    marked = col("doc").withField("spans", col("spans")).alias("doc")
    return _detect_pii_spans(docs, seeds, settings).select(marked).select("doc.*")


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace the spans of ``with_personal_data`` by labels such as ``[EMAIL]``.

    All rows and other columns stay as they are, and so does a text that has no span.
    """

    def label(span: Column) -> Column:
        return format_string("[%s]", upper(replace(span["kind"], lit(INFERRED_PREFIX))))

    text = replace_spans(col("doc.text"), col("spans"), label)
    redacted = col("doc").withField("text", text).alias("doc")
    return _detect_pii_spans(docs, seeds, settings).select(redacted).select("doc.*")


def _detect_pii_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """The columns ``doc`` and ``spans``."""
    mentions = materialize(
        _extract_mentions(repartition_for_parallelism(docs.select("doc_id", "text")))
    )
    named = lookup_join(
        mentions, _discover_identifiers(mentions, seeds, settings), ["value"], "inner"
    )
    added = named.groupBy("key").agg(
        collect_set(struct("kind", "start", "end")).alias("added")
    )
    spans = concat(rule_spans(col("doc.text")), coalesce("added", array()))
    return join_by_document_key(repartition_for_parallelism(docs), added).select(
        "doc", _sort_spans(spans).alias("spans")
    )


def _sort_spans(spans: Column) -> Column:
    def keyed(span: Column) -> Column:
        place = array_position(lit(list(KINDS)), span["kind"])
        return struct(span["start"], place == 0, place, span.alias("span"))

    return sort_array(transform(spans, keyed))["span"]


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """``key``, ``start``, ``end``, ``value`` and ``patterns`` of each token like an identifier."""

    def words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def pattern(*parts: Column) -> Column:
        phrase = array(*parts)
        return when(
            forall(phrase, lambda part: part.isNotNull()), array_join(phrase, " ")
        )

    found = matches(col("text"), _IDENTIFIER_PATTERN).alias("found")
    tokens = docs.where(col("text").rlike("[0-9@_]")).select(document_key(), found)
    width = lit(_CONTEXT_CHARACTERS)
    around = tokens.select("key", inline_outer("found")).where("value IS NOT NULL")
    around = around.withColumns(
        {"before": words(right("before", width)), "after": words(left("after", width))}
    )
    second_last, last = (try_element_at("before", lit(place)) for place in (-2, -1))
    first, second = (try_element_at("after", lit(place)) for place in (1, 2))
    slot = lit("_")
    patterns = array(
        pattern(last, slot),
        pattern(second_last, last, slot),
        pattern(last, slot, first),
        pattern(slot, first, second),
    )
    return around.withColumn("patterns", array_compact(patterns)).drop(
        "before", "after"
    )


def _discover_identifiers(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that no rule accepts: given ones and inferred."""
    instances = materialize(_label_seed_instances(mentions, seeds))
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    known = instances.where("kind IS NOT NULL").selectExpr(
        "value", "kind", "1d AS confidence"
    )
    inferred = known.limit(0)
    found = 0
    total = instances.count()
    for _ in range(settings.iterations):
        patterns = _score_patterns(edges, known.unionByName(inferred), total)
        trusted = materialize(
            patterns.where(col("confidence") >= settings.min_confidence)
        )
        if trusted.isEmpty():
            break
        votes = lookup_join(edges, trusted, ["pattern"], "inner").drop("pattern")
        best = keep_first(votes, ["value"], [desc("confidence"), "kind"])
        inferred = materialize(best.join(known, "value", "left_anti"))
        before, found = found, inferred.count()
        if found == before:
            break
    given = instances.where("kind IS NOT NULL AND NOT by_rule").select("value", "kind")
    return given.union(inferred.select("value", concat(lit(INFERRED_PREFIX), "kind")))


def _label_seed_instances(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Each distinct ``value``, its ``kind`` if it is a seed, and whether it is one ``by_rule``."""
    values = (
        mentions.select("value").distinct().withColumn("kind", rule_kind(col("value")))
    )
    values = values.withColumn("by_rule", isnotnull("kind"))
    if seeds is None:
        return values
    given = seeds.groupBy("value").agg(F.min("kind").alias("given"))
    kind = coalesce("kind", "given").alias("kind")
    return values.join(given, "value", "left").select("value", kind, "by_rule")


def _score_patterns(edges: DataFrame, labelled: DataFrame, instances: int) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence``: how far it lifts the kind's share towards 1."""
    tallies = (
        lookup_join(edges, labelled, ["value"])
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("inside"), count("*").alias("n"))
        .withColumn("size", expr("sum(n) OVER (PARTITION BY pattern)"))
    )
    overall = labelled.groupBy("kind").agg(F.sum("confidence").alias("overall"))
    by_kind = overall.agg(
        map_from_entries(collect_list(struct("kind", "overall")))
    ).scalar()
    inside, size = col("inside"), col("size")
    share = inside / (size + _PATTERN_PRIOR)
    background = (by_kind[col("kind")] - inside) / (
        instances - size + _BACKGROUND_PRIOR
    )
    confidence = ((share - background) / (1 - background)).alias("confidence")
    return tallies.where("kind IS NOT NULL").select("pattern", "kind", confidence)
