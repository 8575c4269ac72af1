"""Fuzzy join records whose names differ by typos, without a cross join.

Blocking keys generate candidate pairs, which are then filtered by edit distance. A name is allowed
one edit, plus one more per twelve characters. A substitution, deletion, insertion or swap of two
characters is one edit. An edit to the first character counts twice, because it often produces a
different name, such as Light and Night.

A blocking key covers nearly the whole name, or at least ten characters. Shorter keys would match a
fixed fraction of all records, so the number of candidates would grow quadratically with the input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, when

from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sizing import repartition_for_parallelism

CHARACTERS_PER_EDIT = 12

_AFFIX_LENGTH = CHARACTERS_PER_EDIT // 2
_SHORT_AFFIX_LENGTH = 3
# Up to this block size, comparing records directly is faster than generating blocking keys.
_SMALL_BLOCK_SIZE = 64


def fuzzy_join(
    left: DataFrame, right: DataFrame, names: Mapping[str, str], on: Sequence[str] = ()
) -> DataFrame:
    """Join distinct rows exactly on ``on`` and fuzzily on ``names``, with the edit cost in ``slips``.

    ``names`` maps columns of ``left`` to those of ``right``; put the lowest-cardinality column
    last. If only one name differs, its prefix or suffix must have at most one edit, which holds
    for up to three substitutions, deletions or insertions. If several differ, each must have a
    matching prefix or suffix. Every pair that meets these conditions is found.
    """
    pairs = [(quoted(a), quoted(b)) for a, b in names.items()]
    is_match = " AND ".join(
        [*(_is_fuzzy_match(a, b) for a, b in pairs), _affixes_match(pairs)]
    )
    total_cost = F.expr(" + ".join(_edit_cost(a, b) for a, b in pairs))
    return (
        generate_candidate_pairs(left, right, names, on)
        .where(is_match)
        .distinct()
        .withColumn("slips", total_cost)
    )


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, names: Mapping[str, str], on: Sequence[str] = ()
) -> DataFrame:
    """Return the candidate pairs for ``fuzzy_join`` to compare, possibly with duplicates.

    The distinct values of the last column in ``names`` are fuzzy-matched first. Each ``left`` row
    is then paired with the block of ``right`` rows for each matching value: the whole block if it
    is small, otherwise only the rows that share a blocking key on the first column in ``names``.
    """
    (left_first, right_first), (left_last, right_last) = (
        list(names.items())[i] for i in (0, -1)
    )
    left = materialize(left.dropna(subset=[*map(quoted, [*names, *on])]).distinct())
    right = materialize(
        right.dropna(subset=[*map(quoted, [*names.values(), *on])]).distinct()
    )

    is_large_block = (count("*") > _SMALL_BLOCK_SIZE).alias("_crowded")
    blocks = materialize(right.groupBy(quoted(right_last)).agg(is_large_block))
    name_pairs = _join_on_blocking_keys(
        _explode_blocking_keys(
            left.select(quoted(left_last)).distinct(), _probe_keys(left_last)
        ),
        _explode_blocking_keys(blocks, _index_keys(right_last)),
    )
    matched_names = materialize(
        name_pairs.where(
            _is_fuzzy_match(quoted(left_last), quoted(right_last))
        ).distinct()
    )

    def split_large_blocks(df: DataFrame, keys: Column) -> DataFrame:
        blocking_keys = when(col("_crowded"), keys).otherwise(F.expr("array(0L)"))
        return df.withColumn("_key", explode(blocking_keys)).drop("_crowded")

    probe_df = lookup_join(
        repartition_for_parallelism(left), matched_names, [left_last], "inner"
    )
    index_df = lookup_join(
        repartition_for_parallelism(right), blocks.where("_crowded"), [right_last]
    )
    candidates = _join_on_blocking_keys(
        split_large_blocks(probe_df, _probe_keys(left_first)),
        split_large_blocks(index_df, _index_keys(right_first)),
        [right_last, *on],
    )
    return candidates.select(
        *map(quoted, dict.fromkeys([*on, *left.columns, *right.columns]))
    )


def _explode_blocking_keys(df: DataFrame, keys: Column) -> DataFrame:
    return repartition_for_parallelism(df).withColumn("_key", explode_outer(keys))


def _join_on_blocking_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Force a sort-merge join over a broadcast, since Spark's size estimates ignore exploded keys."""
    return left.join(right.hint("merge"), ["_key", *on]).drop("_key")


def _edit_cost(a: str, b: str) -> str:
    distance = f"levenshtein({a}, {b})"
    is_swap = f"{distance} = 2 AND length({a}) = length({b}) AND {_sorted_chars(a)} = {_sorted_chars(b)}"
    return f"if({a} = {b}, 0, {distance} - int({is_swap}) + int(left({a}, 1) != left({b}, 1)))"


def _is_fuzzy_match(a: str, b: str) -> str:
    """Build the match predicate, pruning by length and first character before computing distance."""
    max_edits = f"1 + length({b}) DIV {CHARACTERS_PER_EDIT}"
    lower_bound = f"greatest(abs(length({a}) - length({b})), 2 * int(left({a}, 1) != left({b}, 1)))"
    return f"{lower_bound} <= {max_edits} AND {_edit_cost(a, b)} <= {max_edits}"


def _affixes_match(pairs: Sequence[tuple[str, str]]) -> str:
    short_affixes_match = " AND ".join(
        f"(left({a}, {_SHORT_AFFIX_LENGTH}) = left({b}, {_SHORT_AFFIX_LENGTH}) OR right({a}, {_SHORT_AFFIX_LENGTH}) = right({b}, {_SHORT_AFFIX_LENGTH}))"
        for a, b in pairs
    )
    mismatch_count = " + ".join(f"int({a} != {b})" for a, b in pairs)
    affix_within_one_edit = " OR ".join(
        f"{a} != {b} AND arrays_overlap("
        f"{_deletion_variants(f'{side}({a}, {_AFFIX_LENGTH})', _AFFIX_LENGTH)}, {_deletion_variants(f'{side}({b}, {_AFFIX_LENGTH})', _AFFIX_LENGTH)})"
        for a, b in pairs
        for side in ("left", "right")
    )
    return (
        f"({short_affixes_match} OR {mismatch_count} = 1 AND ({affix_within_one_edit}))"
    )


def _index_keys(column: str) -> Column:
    """Build blocking keys for an indexed name, whose length determines the allowed edits."""
    name = quoted(column)
    chunk_size = CHARACTERS_PER_EDIT
    return F.expr(f"""array_distinct(CASE
        WHEN length({name}) < {chunk_size} THEN {_one_edit_keys(name)}
        WHEN length({name}) < {2 * chunk_size} THEN {_two_edit_keys(name)}
        ELSE {_multi_edit_keys(name, chunk_size)}
    END)""")


def _probe_keys(column: str) -> Column:
    """Build blocking keys that overlap the ``_index_keys`` of every name this one fuzzy-matches."""
    name = quoted(column)
    chunk_size = CHARACTERS_PER_EDIT
    keys_by_length = {
        f"<= {chunk_size}": _one_edit_keys(name),
        f"BETWEEN {chunk_size - 2} AND {2 * chunk_size + 1}": _two_edit_keys(name),
        f">= {2 * chunk_size - 3}": _multi_edit_keys(name, 1),
    }
    keys = (
        f"if(length({name}) {condition}, {expr}, array())"
        for condition, expr in keys_by_length.items()
    )
    return F.expr(f"array_distinct(concat({', '.join(keys)}))")


def _one_edit_keys(name: str) -> str:
    """Hash the name, each single-character deletion, and its sorted characters to match swaps."""
    variant_hash = f"xxhash64({_delete_char(name, '_i')})"
    return (
        f"array_append(transform(sequence(1, length({name}) + 1), _i -> {variant_hash}),"
        f" xxhash64(left({name}, 1), {_sorted_chars(name)}))"
    )


def _two_edit_keys(name: str) -> str:
    """Hash each two-character deletion from the 12-character prefix.

    For shorter names, deleting a position past the end has no effect.
    """
    chunk_size = CHARACTERS_PER_EDIT
    variant_hash = f"xxhash64({_delete_char(_delete_char(f'left({name}, {chunk_size})', '_i'), '_j')})"
    variant_hashes = f"transform(sequence(1, _i - 1), _j -> {variant_hash})"
    return f"flatten(transform(sequence(2, {chunk_size}), _i -> {variant_hashes}))"


def _multi_edit_keys(name: str, stride: int) -> str:
    """Hash each single-character deletion from 12-character chunks taken every ``stride`` positions.

    A name that is allowed three or more edits has a full chunk with at most one edit.
    """
    chunk_size = CHARACTERS_PER_EDIT
    variant_hash = (
        f"xxhash64({_delete_char(f'substr({name}, _i, {chunk_size})', '_j')})"
    )
    chunk_hashes = f"transform(sequence(1, {chunk_size}), _j -> {variant_hash})"
    starts = f"sequence(1, greatest(length({name}) - {chunk_size - 2}, 1), {stride})"
    return f"flatten(transform({starts}, _i -> {chunk_hashes}))"


def _deletion_variants(text: str, length: int) -> str:
    return (
        f"array({text}, {', '.join(_delete_char(text, i + 1) for i in range(length))})"
    )


def _delete_char(text: str, position: int | str) -> str:
    return f"overlay({text}, '', {position}, 1)"


def _sorted_chars(text: str) -> str:
    return f"sort_array(split({text}, ''))"
