import random
import struct
import zlib
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tallyhouse.llm import queries, tokens
from tallyhouse.llm.packing import first_fit, pack_documents, padded_sequences
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokens import Encoder, token_ids_to_bytes, broadcast_tokenizer
from tests.helpers import group_by_first_column, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "É",
    "7",
    "!",
    "字",
    "🙂",
]
EDGE_CHARACTERS = "\r\0\x7f\u1680\u2003\u2028\u3000\u0301Z@[`{—"
BULK_FRAGMENTS = [*FRAGMENTS, *EDGE_CHARACTERS, "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_str(broadcast_tokenizer(spark).value)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = []
    for sequence_pieces in group_by_first_column(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length")
    ).values():
        end_offsets = [offset + length for _, offset, length in sequence_pieces]
        assert [offset for _, offset, _ in sequence_pieces] == [0, *end_offsets[:-1]]
        sizes.append(end_offsets[-1])
    return sizes


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, text):
    assert encoder.encode(text) == token_ids_to_bytes(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(BULK_FRAGMENTS)).map("".join)))
def test_batch_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [
        token_ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    for text_type in (pa.string(), pa.large_string()):
        assert (
            list(encoder.encode_all(pa.array(["before", *texts], text_type)[1:]))
            == expected
        )


def test_batch_encoding_is_independent_of_block_and_word_list_size(
    tokenizer, encoder, monkeypatch
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(BULK_FRAGMENTS, k=rng.choice([0, 2, 30])))
        for _ in range(2000)
    ]
    monkeypatch.setattr(tokens, "_BYTES_PER_BLOCK", 20)
    monkeypatch.setattr(tokens, "_BYTES_PER_WORD_LIST", 300)
    expected = [
        token_ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert list(encoder.encode_all(pa.array(texts))) == expected


def test_batch_encoding_deduplicates_words_with_cache_disabled(tokenizer, monkeypatch):
    encoder = Encoder(tokenizer.to_str())
    model = Mock(wraps=tokenizer.model)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 0)
    monkeypatch.setattr(encoder, "_model", model)
    assert (
        len(list(encoder.encode_all(pa.array(["one two, two.\none three!"] * 100))))
        == 100
    )
    assert model.tokenize.call_count == 3


def test_encode_all_falls_back_to_full_text_for_other_tokenizers(tokenizer):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.normalizer = normalizers.Strip()
    (ids,) = Encoder(custom_tokenizer.to_str()).encode_all(pa.array(["a b"]))
    assert ids == token_ids_to_bytes(custom_tokenizer.encode("a b").ids)


def test_encode_falls_back_to_full_text_for_other_tokenizers(tokenizer):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.normalizer = normalizers.Strip()
    assert Encoder(custom_tokenizer.to_str()).encode("a b") == token_ids_to_bytes(
        custom_tokenizer.encode("a b").ids
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_search(lengths):
    bin_sizes, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, size in enumerate(bin_sizes) if size + length <= 20)
        expected.append((bin_index, bin_sizes[bin_index]))
        bin_sizes[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir, tokenizer):
    pieces = queries.packed_pieces(spark, sample_dir).cache()
    expected = []
    docs = read_corpus_table(spark, sample_dir, "documents")
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            piece_token_ids = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_token_ids),
                    zlib.crc32(token_ids_to_bytes(piece_token_ids)),
                    len(ids),
                )
            )
    assert (
        collect_sorted_rows(
            pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)


def test_edge_case_rows_round_trip_through_padded_sequences(spark, tokenizer):
    long_text = generate_text(random.Random(0), 5000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, long_text),
        (4, "other"),
        *[(3, "again")] * 300,
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    pieces = pack_documents(docs, capacity=64, pieces_per_group=100).cache()
    assert max(sequence_sizes(pieces)) <= 64
    assert pieces.where("doc_id = 3").select("sequence_id").distinct().count() > 12

    actual = Counter()
    for _, data, lengths in padded_sequences(pieces, 64, pad_id=7).collect():
        ids = iter(struct.unpack("<64I", data))
        actual.update(tuple(next(ids) for _ in range(length)) for length in lengths)
        assert set(ids) <= {7}
    tokenized_docs = [(*tokenizer.encode(text or "").ids, 1) for _, text in rows]
    assert actual == Counter(
        ids[i : i + 64] for ids in tokenized_docs for i in range(0, len(ids), 64)
    )
