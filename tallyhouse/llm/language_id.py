"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Every letter of every script has a fixed random bipolar vector. A trigram's vector binds its three
letter vectors by permuting each according to its position and multiplying them. A profile bundles
trigram vectors by summing them, each weighted by the square root of its count so that repeated
passages do not dominate. A language's prototype is the profile of all its training text.

Training is one aggregation over trigram counts, and prediction needs no shuffle.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import chunks, splitmix64
from tallyhouse.sizing import repartition_for_parallelism

UNDETERMINED = "und"
# Limit the number of prototypes because they are broadcast.
MAX_LANGUAGES = 2000

_BITS_PER_LETTER = 21
_SPACE = ord(" ")
_TRIGRAMS_PER_COUNT = 2_000_000
_TRIGRAMS_PER_CHUNK = 2048


class Prototypes(NamedTuple):
    """The languages in ascending order, and a matrix with one unit prototype vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(examples: DataFrame, dimensions: int = 2048) -> Prototypes:
    """Fit prototypes on rows with a ``lang`` and a letter in ``text``. Rows are not deduplicated."""
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least")

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_memory = _ItemMemory(dimensions)
        sums = defaultdict(float)
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            trigrams = batch["trigram"].to_numpy()
            counts = batch["n"].to_numpy()
            for index, language in enumerate(languages.dictionary.to_pylist()):
                mask = languages.indices.to_numpy() == index
                sums[language] += item_memory.bundle(
                    trigrams[mask], np.sqrt(counts[mask])
                )
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    labelled = examples.select("lang", make_valid_utf8("text").alias("text")).dropna()
    profiles = (
        repartition_for_parallelism(labelled)
        .mapInArrow(_count_trigrams, "lang string, trigram bigint, n bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(build_partial_profiles, "lang string, profile array<double>")
        .select("lang", posexplode("profile").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("axis", "value")))["value"].alias("profile")
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    vectors = np.array([row.profile for row in profiles]).reshape(-1, dimensions)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes([row.lang for row in profiles], vectors.astype(np.float32))


def with_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the full ``text``, and its cosine ``score``.

    Negative similarities are clipped to 0, and ties go to the first language. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. All rows
    and columns are preserved, except that existing columns with those two names are overwritten.
    """
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(tuple(prototypes))

    @arrow_udf("lang string, score double")
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, vectors = prototypes_bc.value
        item_memory = _ItemMemory(vectors.shape[1])

        def predict(text: str | None) -> tuple[str, float]:
            trigrams, counts = np.unique(_trigrams(text or ""), return_counts=True)
            if not len(trigrams) or not languages:
                return UNDETERMINED, 0.0
            profile = item_memory.bundle(trigrams, np.sqrt(counts, dtype=np.float32))
            cosines = vectors @ profile / np.linalg.norm(profile)
            return languages[cosines.argmax()], min(max(float(cosines.max()), 0.0), 1.0)

        prediction_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array([predict(text.as_py()) for text in texts], prediction_type)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    prediction = identify_language.asNondeterministic()(make_valid_utf8("text")).alias(
        "found"
    )
    scored = repartition_for_parallelism(docs).select(
        struct("*").alias("doc"), prediction
    )
    doc = col("doc").withField("lang_pred", col("found.lang"))
    return scored.select(
        doc.withField("score", col("found.score")).alias("doc")
    ).select("doc.*")


def filter_by_language_score(
    docs: DataFrame, prototypes: Prototypes, min_score: float | None = None
) -> DataFrame:
    """Keep the documents that match a known language, and set ``lang`` to the prediction.

    The default threshold is two standard deviations above the similarity of unrelated profiles. It
    rejects texts without letters or in an unknown script, but keeps even very short known-language texts.
    """
    if min_score is None:
        min_score = 2 / math.sqrt(prototypes.vectors.shape[1])
    scored = with_language(docs.select(struct("*").alias("doc"), "text"), prototypes)
    filtered = scored.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    relabelled = col("doc").withField("lang", col("lang_pred"))
    return filtered.select(relabelled.alias("doc")).select("doc.*")


def _trigrams(text: str) -> np.ndarray:
    """Encode character trigrams as integers, with words lowercased and delimited by single spaces."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1]
    letters = np.where(is_letter, characters.view("<u4"), _SPACE)[keep_mask].astype(
        np.int64
    )
    return (
        letters[:-2] << 2 * _BITS_PER_LETTER
        | letters[1:-1] << _BITS_PER_LETTER
        | letters[2:]
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, parts = buffers.popitem()
            trigrams, counts = np.unique(np.concatenate(parts), return_counts=True)
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch({"lang": labels, "trigram": trigrams, "n": counts})

    buffers, buffered_size = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[language].append(_trigrams(text.as_py()))
            buffered_size += len(buffers[language][-1]) + 1
            if buffered_size > _TRIGRAMS_PER_COUNT:
                yield from flush_counts()
                buffered_size = 0
    yield from flush_counts()


class _ItemMemory:
    """A per-task cache of letter vectors, bit-packed into 64-bit words where a set bit means -1.

    Vectors are derived from code points, so they are identical across tasks without shared state.
    """

    def __init__(self, dimensions: int) -> None:
        self._words = dimensions // 64
        self._row_of = np.full(sys.maxunicode + 1, -1, dtype=np.int32)
        self._permuted = np.empty((3, 0, self._words), dtype=np.uint64)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        negative_weight = 0
        for chunk in chunks(len(trigrams), _TRIGRAMS_PER_CHUNK):
            shifts = _BITS_PER_LETTER * np.arange(3)[:, None]
            rows = self._rows(
                (trigrams[chunk] >> shifts) & ((1 << _BITS_PER_LETTER) - 1)
            )
            last, middle, first = (
                table[row] for table, row in zip(self._permuted, rows)
            )
            sign_bits = np.unpackbits((first ^ middle ^ last).view(np.uint8), axis=1)
            negative_weight += np.einsum("i,ij->j", weights[chunk], sign_bits)
        return weights.sum() - 2 * negative_weight

    def _rows(self, letters: np.ndarray) -> np.ndarray:
        uncached = letters[self._row_of[letters] < 0]
        if len(uncached):
            new_letters = np.unique(uncached)
            self._row_of[new_letters] = self._permuted.shape[1] + np.arange(
                len(new_letters)
            )
            seeds = new_letters[:, None] * self._words + np.arange(self._words)
            vectors = splitmix64(splitmix64(seeds.astype(np.uint64)))
            permuted = [np.roll(vectors, position, axis=1) for position in range(3)]
            self._permuted = np.concatenate([self._permuted, permuted], axis=1)
        return self._row_of[letters]
