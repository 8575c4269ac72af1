"""Built-in expressions for finding and replacing stretches of a text.

Positions count code points from 0, and an end is exclusive. Nothing here leaves its row, and the
cost stays close to linear for texts with a hundred thousand matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 128
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once although ``use`` reads it for every array item."""
    return transform(array(value), lambda computed: use(computed))[0]


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches an empty string.

    Each is a struct of ``value``, ``start``, ``end``, and the unmatched text ``before`` and
    ``after`` it, up to the neighbouring match.
    """

    def locate(cut: Column) -> Column:
        values, gaps = cut["values"], cut["gaps"]

        def describe(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(evaluate_once(steps, _running_totals), describe)

    values = regexp_extract_all(text, lit(pattern), 0).alias("values")
    return evaluate_once(struct(values, split(text, pattern).alias("gaps")), locate)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Put ``label(span)`` in the place of each span. The spans must be sorted by their start.

    Overlapping spans are removed together, under the label of the first.
    """

    def rebuild(known: Column) -> Column:
        # Unlike UTF-8, a fixed width lets a piece be cut out without walking to it.
        wide, reach = known["wide"], known["reach"]

        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            covered = coalesce(get(reach, i - 1), lit(0))
            shown = concat(between(covered, span["start"]), label(span))
            return when(span["start"] >= covered, shown)

        rest = between(element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    reach = evaluate_once(
        spans["end"], lambda ends: _scan(ends, lambda a, b: greatest(a, b))
    )
    known = struct(encode(text, "UTF-32").alias("wide"), reach.alias("reach"))
    return when(size(spans) > 0, evaluate_once(known, rebuild)).otherwise(text)


def _running_totals(values: Column) -> Column:
    return _scan(values, lambda a, b: a + b)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold every prefix of an int array from 0. Appending copies an array, hence the blocks."""

    def fold_prefixes(items: Column, start: Column) -> Column:
        def extend(so_far: Column, item: Column) -> Column:
            return concat(so_far, array(combine(element_at(so_far, -1), item)))

        return aggregate(items, array(start), extend)

    def across(blocks: Column) -> Column:
        def within(block: Column, start: Column) -> Column:
            return F.slice(fold_prefixes(block, start), 2, _SCAN_BLOCK)

        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        starts = F.slice(fold_prefixes(totals, lit(0)), 1, size(blocks))
        return flatten(zip_with(blocks, starts, within))

    firsts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
    return evaluate_once(
        transform(firsts, lambda first: F.slice(values, first, _SCAN_BLOCK)), across
    )
