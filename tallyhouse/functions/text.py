"""Text tokenization and normalization for name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# English function words, contraction fragments, and common tokens from shared URLs.
STOP_WORDS = frozenset("""
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can com couldn d did didn do does doesn doing don down during
    each few for from further had hadn has hasn have haven having he her here hers herself him
    himself his how https i if ig_share in into is isn it its itself just ll m ma me mightn more
    most mustn my myself needn no nor not now o of off on once only or other our ours ourselves
    out over own re s same shan she should shouldn so some such t than that the their theirs them
    themselves then there these they this those through to too under until up utm ve very was wasn
    we were weren what when where which while who whom why will with won wouldn www y you your
    yours yourself yourselves
    """.split())

# Java's \w is ASCII only, so the Unicode classes are listed explicitly.
_WORD_CHARS = r"\p{L}\p{N}_"

# Maps each lowercase Latin letter that decomposes into an ASCII base and accents to that base.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def words(text: Column) -> Column:
    """Tokenize into lowercase runs of letters, numbers and underscores, in order and unstemmed."""
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARS}]+"), 0)


def words_and_breaks(text: Column) -> Column:
    """Tokenize like ``words``, emitting an empty string wherever punctuation separates words.

    A single punctuation mark with no adjacent space, as in "well-known" or "7:30", is not a break.
    """
    punctuation = rf"[^\s{_WORD_CHARS}]"
    token_pattern = (
        rf"([{_WORD_CHARS}]+)(?:{punctuation}(?=[{_WORD_CHARS}]))?|{punctuation}+"
    )
    return regexp_extract_all(lower(text), lit(token_pattern), 1)


def without_plural_s(word: Column) -> Column:
    """Strip a trailing "s" (but not "ss") from a lowercase word if at least three letters remain."""
    is_plural = word.endswith("s") & word.rlike(r"\p{L}{3}(?<!s)s\z")
    return when(is_plural, left(word, length(word) - 1)).otherwise(word)


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name."""
    return lower(trim(name))


def fold_accents(text: Column) -> Column:
    """Strip precomposed and combining accents from Latin letters in lowercase text."""
    translated = translate(
        text, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    folded = regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(folded)
