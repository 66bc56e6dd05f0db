"""Typed accessors for the fields of a parsed feed line.

A field is a struct of `text` and `quoted`. For a JSON string, `quoted` is true and `text` holds its content.
For any other value, `text` is the raw JSON without whitespace; type wrappers use double quotes.
Both are null if the field is null or missing. Accessors return null on a type mismatch.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtally.functions.clock import from_epoch_millis
from reviewtally.functions.text import NULL_KEY

# Extended JSON wraps ids, 64-bit integers, dates and decimals in objects with one of these keys.
EXTENDED_JSON_WRAPPERS = ("$oid", "$numberLong", "$date", "$numberDecimal")

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"-?\d++"
_NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _extract_full_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return a capture group if `pattern` matches all of `text`, otherwise null. Evaluates `text` only once."""
    return F.get(F.regexp_extract_all(text, F.lit(_anchor_pattern(pattern)), group), 0)


def _non_string_json(field: Column) -> Column:
    return F.when(~field["quoted"], field["text"])


def _wrapper_pattern(wrappers: Sequence[str], content: str = _SCALAR_PATTERN) -> str:
    """Build a regex for a wrapped scalar. Group 1 is the key and group 2 the value (the last, for duplicate keys)."""
    key_pattern = "|".join(map(re.escape, wrappers))
    return rf'\{{"({key_pattern})":(?:(?:{_SCALAR_PATTERN}),"\1":)*?({content})\}}'


def is_wrapper(json_text: Column) -> Column:
    """Check whether compact, double-quoted JSON is a type wrapper around a scalar."""
    return json_text.rlike(_anchor_pattern(_wrapper_pattern(EXTENDED_JSON_WRAPPERS)))


def _unwrap(field: Column, *wrappers: str, content: str = _SCALAR_PATTERN) -> Column:
    """Extract a wrapped value as a string if it matches the `content` regex."""
    value = _extract_full_match(
        _non_string_json(field), _wrapper_pattern(wrappers, content), 2
    )
    has_escapes = field["text"].contains("\\")
    return F.when(has_escapes, F.get_json_object(value, "$")).otherwise(
        F.btrim(value, F.lit('"'))
    )


def string_of(field: Column) -> Column:
    """Return the content of a JSON string."""
    return F.when(field["quoted"], field["text"])


def int_of(field: Column) -> Column:
    """Parse a plain JSON integer that fits in 32 bits."""
    return _extract_full_match(_non_string_json(field), _INTEGER_PATTERN).try_cast(
        "int"
    )


def long_of(field: Column) -> Column:
    """Parse a 64-bit integer from a `$numberLong` wrapper, a plain integer or a string of digits."""
    return _extract_full_match(
        F.coalesce(_unwrap(field, "$numberLong"), field["text"]), _INTEGER_PATTERN
    ).try_cast("long")


def extract_object_id(field: Column) -> Column:
    """Extract the string from an `$oid` wrapper."""
    return _unwrap(field, "$oid", content=_STRING_PATTERN)


def timestamp_of(field: Column) -> Column:
    """Parse a UTC timestamp from a `$date` wrapper containing epoch milliseconds."""
    return from_epoch_millis(
        _unwrap(field, "$date", content=_INTEGER_PATTERN).try_cast("long")
    )


def price_of(field: Column) -> Column:
    """Parse a wrapped or plain number as DECIMAL(10,2), rounding half away from zero."""
    number = _extract_full_match(
        F.coalesce(_unwrap(field, "$numberDecimal"), _non_string_json(field)),
        _NUMBER_PATTERN,
    )
    # Check the magnitude first, since a decimal cast would expand an extreme exponent digit by digit.
    magnitude = F.abs(number.try_cast("double"))
    return (
        F.when(magnitude < 1e-3, "0")
        .when(magnitude < 1e8, number)
        .try_cast("decimal(10,2)")
    )


def key_of(field: Column) -> Column:
    """Normalize an id of any type to a string key. 7, "7" and a wrapped 7 share a key; 7.0 does not."""
    return F.coalesce(
        _unwrap(field, "$numberLong", "$oid"), field["text"], F.lit(NULL_KEY)
    )


def get_json_type(field: Column) -> Column:
    """Return the JSON type of a field that is present. Type wrappers are reported by their key, such as `$oid`."""
    text = field["text"]
    object_keys = F.array_join(F.array_distinct(F.json_object_keys(text)), ",")
    # The wrapper regex is the fast path and handles all wrappers except those containing an object or array.
    wrapper = F.coalesce(
        _extract_full_match(text, _wrapper_pattern(EXTENDED_JSON_WRAPPERS), 1),
        _extract_full_match(
            object_keys, "|".join(map(re.escape, EXTENDED_JSON_WRAPPERS))
        ),
    )
    return (
        F.when(text.isNull(), "null")
        .when(field["quoted"], "string")
        .when(text.startswith('{"$'), F.coalesce(wrapper, F.lit("object")))
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(_anchor_pattern(_INTEGER_PATTERN)), "integer")
        .otherwise("float")
    )
