"""Tokenization on executors, using a vocabulary file that only needs to exist on the driver."""

import codecs
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import run_start_mask, chunks, offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BYTES_PER_ID = 4

_WORD_START = re.compile(r" (?=\S)")
_LETTERS_AND_REST = re.compile(r"([^\W\d_]++)([\x00-\x7f].*|)", re.DOTALL)
_MAX_REMEMBERED_WORDS = 500_000
_MAX_CACHED_LENGTH = 40
# Words that a byte-level tokenizer passes to its model as a single pre-token.
_PLAIN_WORD_PATTERN = r"\A ?(?:\pL+|[0-9]+)\z"
_BYTES_PER_WORD_LIST = 32 << 20
_BYTES_PER_BLOCK = 1 << 18
_WORDS_PER_STEP = 10_000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON file, defaulting to the byte-level one in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def token_ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Produces the same ids as a tokenizer, without adding special tokens, several times faster.

    A byte-level pre-tokenizer splits at every space that precedes a non-whitespace character and
    at the end of every run of letters. Words can therefore be encoded independently and cached,
    and runs of letters are passed directly to the model. Other tokenizers encode whole texts.

    Unless the input is ``trusted``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, trusted: bool = True) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not trusted
        self._by_word = _can_split_at_words(self._tokenizer)
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._words, self._endings = _BoundedCache(self._encode_word), _BoundedCache(
            self._encode_whole
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids in the ``token_ids_to_bytes`` format."""
        if not self._by_word:
            return self._encode_whole(text)
        try:
            return self._encode_split(text.split(" "))
        except _UnsafeSplitError:
            return self._encode_split(_WORD_START.split(text))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids in the ``token_ids_to_bytes`` format. Texts must not be null.

        Splitting texts into words and concatenating their ids is done in Arrow, so Python and the
        tokenizer process each distinct word only once per batch of tens of megabytes.
        """
        for batch in _slices(texts, _BYTES_PER_WORD_LIST):
            if self._by_word:
                yield from self._encode_by_distinct_words(batch.cast(pa.string()))
            else:
                yield from map(self._encode_whole, batch.to_pylist())

    def close(self) -> None:
        """Release the caches now, since the worker process is reused for other tasks."""
        del self._words, self._endings

    def _encode_by_distinct_words(self, texts: pa.StringArray) -> Iterator[bytes]:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        blocks = [
            _split_into_words(block, added_tokens)
            for block in _slices(texts, _BYTES_PER_BLOCK)
        ]
        dict_encoded = pa.chunked_array(
            [block.values for block in blocks]
        ).dictionary_encode()
        word_idx = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        words = (
            dict_encoded.chunks[-1].dictionary
            if len(dict_encoded)
            else pa.array([], pa.string())
        )
        ids_by_word = self._encode_each(words)
        for block, block_start in zip(
            blocks, offsets([len(block.values) for block in blocks])
        ):
            ids = ids_by_word.take(
                word_idx.slice(block_start, len(block.values)).to_numpy()
            )
            data, starts = _get_bytes_and_offsets(ids)
            for start, stop in pairwise(starts[block.offsets.to_numpy()].tolist()):
                yield data[start:stop].tobytes()

    def _encode_each(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        ids = array("I")
        ends = array("q", [0])
        tokenize = self._model.tokenize
        for batch in chunks(len(words), _WORDS_PER_STEP):
            plain_mask = (
                pc.match_substring_regex(words[batch], _PLAIN_WORD_PATTERN)
                .to_numpy(False)
                .tolist()
            )
            for word, is_plain in zip(
                words[batch].cast(pa.binary()).to_numpy(False), plain_mask
            ):
                if is_plain:
                    pre_token, _ = codecs.charmap_decode(word, "strict", self._alphabet)
                    ids.fromlist([token.id for token in tokenize(pre_token)])
                else:
                    encoding = self._tokenizer.encode(
                        word.decode(), add_special_tokens=False
                    )
                    ids.fromlist(encoding.ids)
                ends.append(len(ids))
        buffers = map(
            pa.py_buffer, (np.asarray(ends) * BYTES_PER_ID, np.asarray(ids, "<u4"))
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])

    def _encode_split(self, parts: list[str]) -> bytes:
        return self._encode_whole(parts.pop(0)) + b"".join(
            map(self._words.__getitem__, parts)
        )

    def _encode_word(self, word: str) -> bytes:
        match = _LETTERS_AND_REST.fullmatch(word)
        if not match or not match[1].isalpha():
            if not word[:1].strip():
                raise _UnsafeSplitError
            return self._encode_whole(f" {word}")
        if match[2]:
            return self._words[match[1]] + self._endings[match[2]]
        pre_token, _ = codecs.charmap_decode(
            f" {word}".encode(), "strict", self._alphabet
        )
        return token_ids_to_bytes(
            [token.id for token in self._model.tokenize(pre_token)]
        )

    def _encode_whole(self, text: str) -> bytes:
        return token_ids_to_bytes(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


class _UnsafeSplitError(Exception):
    """A space is trailing or followed by whitespace, so the text cannot be split on every space."""


class _BoundedCache(dict):
    """Caches encodings of short texts until full, relying on frequent texts appearing early."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) < _MAX_REMEMBERED_WORDS and len(text) <= _MAX_CACHED_LENGTH:
            self[text] = ids
        return ids


def _slices(texts: pa.Array, size: int) -> list[pa.Array]:
    """Batch consecutive whole texts whose start offsets fall in the same ``size``-byte range."""
    starts = offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(run_start_mask(starts // size)).tolist()
    return [texts[start:stop] for start, stop in pairwise([*batch_starts, len(texts)])]


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes, and their offsets including the final end."""
    values = values.cast(pa.large_binary())
    _, starts, data = values.buffers()
    starts = np.frombuffer(starts, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def _split_into_words(texts: pa.StringArray, added_tokens: list[str]) -> pa.ListArray:
    """Split texts wherever two adjacent bytes guarantee a byte-level pre-token boundary.

    Splits occur before a space or line feed that precedes a visible character, after such a line
    feed, and at the end of a run of ASCII letters. Texts containing an added token are not split.
    """
    data, starts = _get_bytes_and_offsets(texts)
    is_letter = ((data | 0x20) - ord("a")) < 26
    # In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
    is_visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_line_feed = (data[:-1] == ord("\n")) & is_visible[1:]
    is_separator = is_line_feed | (data[:-1] == ord(" ")) & is_visible[1:]

    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[starts] = True
    is_boundary = is_start.copy()
    is_boundary[:-2] |= is_separator & ~is_start[1:-1]
    is_boundary[1:-1] |= is_line_feed | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    )
    if added_tokens:
        has_added_token = pc.match_substring_regex(
            texts, "|".join(map(re.escape, added_tokens))
        )
        for text_idx in np.flatnonzero(has_added_token):
            is_boundary[starts[text_idx] + 1 : starts[text_idx + 1]] = False

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, starts), words)


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others from U+0100 up."""
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _can_split_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.match(r"\w|.* ", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
