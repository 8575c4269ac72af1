"""Scalar expressions for recoding, binning and safe arithmetic."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def recode(value: Column, mapping: Mapping[object, object]) -> Column:
    """Recode values using ``mapping``; unmapped values become null."""
    return coalesce(*(when(value == old, new) for old, new in mapping.items()))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def labelled_bins(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value; null outside all bins."""
    bins = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *(when((value > low) & (value <= high), label) for (low, high), label in bins)
    )


def decade(value: Column, top: int = 9) -> Column:
    """Divide the value by 10, truncating toward zero and capping the result at ``top``."""
    return when(value >= top * 10, top).otherwise((value / 10).cast("int"))


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN; null input returns null."""
    return (value > -math.inf) & (value < math.inf)


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases as a case-sensitive substring."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))
