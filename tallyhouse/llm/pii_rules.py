"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.spans import matches, evaluate_once


class Rule(NamedTuple):
    """A regex ``pattern`` for one kind of PII, with a ``passes`` predicate to validate matches."""

    kind: str
    pattern: str
    passes: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = substring(digits, -position, 1).cast("int")
            doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
            return acc + when(position % 2 == 0, doubled).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return evaluate_once(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
KINDS = tuple(rule.kind for rule in RULES)


def rule_spans(text: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each rule match, in rule order.

    Each rule takes its leftmost non-overlapping matches and drops those that fail validation,
    without retrying their substrings. Spans of different kinds may overlap. A null text returns an
    empty array.
    """

    def apply_rule(rule: Rule) -> Column:
        def to_span(match: Column) -> Column:
            offsets = match["start"].alias("start"), match["end"].alias("end")
            return struct(lit(rule.kind).alias("kind"), *offsets)

        valid_matches = F.filter(
            matches(text, rule.pattern), lambda match: rule.passes(match["value"])
        )
        return transform(valid_matches, to_span)

    return when(text.rlike("[0-9@]"), concat(*map(apply_rule, RULES))).otherwise(
        array()
    )


def rule_kind(value: Column) -> Column:
    """Return the kind of the first rule that matches and validates the entire value, or null."""
    matched_kinds = (
        when(value.rlike(rf"\A{rule.pattern}\z") & rule.passes(value), rule.kind)
        for rule in RULES
    )
    return coalesce(*matched_kinds)
