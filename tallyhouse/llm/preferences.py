"""Preference pairs for DPO-style training: one prompt, two completions, and their loss masks."""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    format_string,
    greatest,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import chunks
from tallyhouse.llm.tokens import BYTES_PER_ID, Encoder, broadcast_tokenizer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

SIDES = ("chosen", "rejected")

_SECTIONS = ["prompt", *SIDES]
_ENCODED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _SECTIONS),
        *((f"{name}_ids", pa.list_(pa.int32())) for name in _SECTIONS),
        *((f"{side}_mask", pa.list_(pa.bool_())) for side in SIDES),
    ]
)
_PARTS_PER_BATCH = 100


class ChatTemplate(NamedTuple):
    """The format of a turn: ``header`` with the role in place of ``%s``, text, then ``footer``."""

    header: str = "<|%s|>\n"
    footer: str = "<|endoftext|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Split each conversation pair into a prompt and two completions, then render and tokenize.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. Other columns are ignored. The prompt is the longest common prefix of turns, compared
    by number, role and text. The result has ``pair_id``, ``part``, ``prompt_turns``, the texts
    ``prompt``, ``chosen`` and ``rejected``, the token ``_ids`` of all three, and each completion's
    loss ``_mask``. A mask is true for the text and footer of trained roles. Special tokens are
    recognized only in the template, so a message cannot inject an end-of-turn token.

    Turns numbered ``turns_per_part`` or higher go into additional rows, indexed by a zero-based
    ``part``. This bounds row size, and concatenating the parts in order reconstructs the pair.

    Identical conversations produce empty completions. Pairs that differ at the first turn or lack
    a side produce an empty prompt. A null text is treated as empty and a null role defaults to
    ``missing_role``. Messages are deduplicated per side and turn number, keeping the one that sorts
    first by role and text. Rows without a pair id, valid side or turn number are dropped.
    """
    valid_turns = turns.dropna(subset=["pair_id", "turn"]).where(
        col("side").isin(*SIDES)
    )
    role = coalesce("role", lit(template.missing_role)).alias("role")
    messages = valid_turns.select(
        "pair_id",
        "side",
        "turn",
        greatest(expr(f"turn div {turns_per_part}"), lit(0)).alias("part"),
        struct(role, coalesce("text", lit("")).alias("text")).alias("message"),
    )
    sections = _split_at_divergence(messages, len(SIDES) * turns_per_part)
    segments = {name: _render_segments(col(name), template) for name in _SECTIONS}
    return _tokenize(sections.withColumns(segments), tokenizer_path)


def _group_into_parts(messages: DataFrame) -> DataFrame:
    """Collect both sides' ``turns`` per part, with the first differing turn number as ``fork``."""
    sides = [
        F.min(when(col("side") == side, col("message"))).alias(side) for side in SIDES
    ]
    return (
        messages.groupBy("pair_id", "part", "turn")
        .agg(*sides)
        .groupBy("pair_id", "part")
        .agg(
            sort_array(collect_list(struct("turn", *SIDES))).alias("turns"),
            expr("min(if(chosen <=> rejected, NULL, turn)) AS fork"),
        )
    )


def _split_at_divergence(messages: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each part's messages into ``prompt``, ``chosen`` and ``rejected`` arrays.

    Pairs known to fit in one part are grouped with a single shuffle. Larger pairs are aggregated
    by turn first, and the divergence point of the whole pair is joined back to each part.
    """
    is_large = ((F.max("part") > 0) | (count("*") > rows_per_part)).alias("is_large")
    large_pairs = materialize(
        messages.groupBy("pair_id").agg(is_large).where("is_large")
    )
    small_pair_parts = _group_into_parts(
        lookup_join(messages, large_pairs, ["pair_id"], "left_anti").repartition(
            "pair_id"
        )
    )
    large_pair_parts = materialize(
        _group_into_parts(lookup_join(messages, large_pairs, ["pair_id"], "left_semi"))
    )
    divergence_by_pair = large_pair_parts.groupBy("pair_id").agg(
        F.min("fork").alias("fork")
    )
    parts = small_pair_parts.unionByName(
        lookup_join(large_pair_parts.drop("fork"), divergence_by_pair, ["pair_id"])
    )

    divergence = col("fork")
    prompt_turns = F.filter(
        "turns", lambda turn: divergence.isNull() | (turn["turn"] < divergence)
    )
    completion_turns = F.filter("turns", lambda turn: turn["turn"] >= divergence)
    return parts.select(
        "pair_id",
        "part",
        size(prompt_turns).alias("prompt_turns"),
        prompt_turns["chosen"].alias("prompt"),
        *(array_compact(completion_turns[side]).alias(side) for side in SIDES),
    )


def _render_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as header, text and footer segments with ``markup`` and ``trained`` flags."""

    def build_segment(text: Column, is_markup: bool, is_trained: Column) -> Column:
        return struct(
            text.alias("text"),
            lit(is_markup).alias("markup"),
            is_trained.alias("trained"),
        )

    def render_message(message: Column) -> Column:
        is_trained = message["role"].isin(*template.trained_roles)
        role = regexp_replace(message["role"], r"[^\p{L}\p{N}_ -]", "_")
        return array(
            build_segment(format_string(template.header, role), True, lit(False)),
            build_segment(message["text"], False, is_trained),
            build_segment(lit(template.footer), True, is_trained),
        )

    return flatten(transform(messages, render_message))


def _tokenize(parts: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """Tokenize each segment separately so that no token crosses a loss mask boundary."""
    tokenizer = broadcast_tokenizer(parts.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = Encoder(tokenizer.value, trusted=False)
        encode_markup = lru_cache(Encoder(tokenizer.value).encode)

        def encode_part(part: dict) -> dict:
            row = {}
            for name, segments in part.items():
                ids = [
                    (encode_markup if s["markup"] else text_encoder.encode)(s["text"])
                    for s in segments
                ]
                is_trained = np.array(
                    [segment["trained"] for segment in segments], dtype=bool
                )
                row[name] = "".join(segment["text"] for segment in segments)
                row[f"{name}_ids"] = np.frombuffer(b"".join(ids), dtype="<i4")
                row[f"{name}_mask"] = is_trained.repeat(
                    [len(segment_ids) // BYTES_PER_ID for segment_ids in ids]
                )
            return row

        for batch in batches:
            for chunk in chunks(len(batch), _PARTS_PER_BATCH):
                sections = batch[chunk].select(_SECTIONS).to_pylist()
                encoded = pa.RecordBatch.from_pylist(
                    list(map(encode_part, sections)), _ENCODED_SCHEMA
                )
                passthrough = batch[chunk].drop_columns(_SECTIONS)
                yield pa.record_batch(
                    [*passthrough.columns, *encoded.columns], schema.names
                )
        text_encoder.close()

    schema = StructType(
        [*parts.drop(*_SECTIONS).schema, *from_arrow_schema(_ENCODED_SCHEMA)]
    )
    return parts.mapInArrow(tokenize_batches, schema)
