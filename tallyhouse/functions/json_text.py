"""Strict JSON parsing.

On its own, ``from_json`` returns partial results for truncated input and ignores trailing content.
To detect both, the input is parsed as the first element of an array whose second element is a
sentinel. Either error displaces the sentinel, and the input cannot spoof it because it is randomly
generated in each process.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, get, lit, transform, when

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` as exactly one JSON object whose ``fields`` match their declared types.

    Return null for any other input.
    """
    struct_type = f"struct<{fields}, {_SENTINEL} string>"
    parsed = _parse_with_sentinel(
        text,
        struct_type,
        f'{{"{_SENTINEL}": "{_SENTINEL}"}}',
        lambda item: item[_SENTINEL],
    )
    return transform(parsed, lambda item: item.dropFields(_SENTINEL))[0]


def split_json_array(text: Column) -> Column:
    """Split a JSON array into one string per element; null unless ``text`` is exactly one array."""
    return _parse_with_sentinel(
        text, "array<string>", f'["{_SENTINEL}"]', lambda item: get(item, 0)
    )[0]


def _parse_with_sentinel(
    text: Column,
    data_type: str,
    sentinel_json: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Return the parsed value in a one-element array, so that Spark parses the text only once."""
    envelope = concat(lit(f'{{"{_SENTINEL}": ['), text, lit(f", {sentinel_json}]}}"))
    schema = f"{_SENTINEL} array<{data_type}>, damage string"

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (
            get_sentinel(get(parsed[_SENTINEL], 1)) == _SENTINEL
        )
        return when(is_valid, parsed[_SENTINEL][0])

    return transform(array(from_json(envelope, schema, _OPTIONS)), extract_payload)
