"""JSON parsing of feed lines, for both batch and streaming DataFrames.

A line is a document if it is exactly one JSON object. Single quotes and unquoted keys are allowed, keys are
case-sensitive, and a duplicate key takes its last value.

Spark's JSON parser reads every field as a string, so a type mismatch in one field never corrupts another.
However, this loses the distinction between `7` and `"7"`, and normalises `7.00` to `7.0`. The few lines where
this could matter are reparsed using a token index, which locates each field's raw value.
"""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reviewtally.functions.json_tokens import (
    extract_raw_value,
    is_string_token,
    build_token_index,
    tokenize_json,
)
from reviewtally.functions.json_values import is_wrapper

_READER_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}

# The key is random so that an input line cannot forge the envelope it is parsed in.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRING_MARKER = ":"


def _read(line: Column, value_type: DataType) -> Column:
    """Parse a line inside an envelope. Without it, the parser would ignore trailing content after a complete value."""
    sentinel = (
        f'["{_SENTINEL}"]'
        if isinstance(value_type, ArrayType)
        else f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
    )
    enveloped = F.concat(F.lit(f'{{"{_SENTINEL}":['), line, F.lit(f",{sentinel}]}}"))
    schema = (
        StructType().add(_SENTINEL, ArrayType(value_type)).add("damaged", StringType())
    )
    return F.from_json(enveloped, schema, _READER_OPTIONS)


def _extract_single_value(envelope: Column, seal_at: str | int = _SENTINEL) -> Column:
    """Return the line's parsed value, or null if the line has trailing content or is malformed."""
    items = envelope[_SENTINEL]
    sentinel = (
        F.get(F.get(items, 1), seal_at)
        if isinstance(seal_at, int)
        else F.get(items, 1)[seal_at]
    )
    return F.when(
        envelope["damaged"].isNull() & (F.size(items) == 2) & (sentinel == _SENTINEL),
        F.get(items, 0),
    )


def _mark_strings(line: Column) -> Column:
    """Prefix each string field value with a colon marker: `"a": "b"` becomes `"a":":b"`."""
    string_pattern = r"""(?:(:)[ \t\r\n]*+)?(["'])((?:[^"'\\]++|\\.|(?!\2)["'])*+\2?)"""
    return F.regexp_replace(line, string_pattern, "$1$2$1$3")


def _looks_like_object(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def _starts_like_number(text: Column) -> Column:
    return F.substring(text, 1, 1).between("-", "9")


def _may_be_unquoted(text: Column) -> Column:
    """Check whether the parser could have produced this text from a non-string value."""
    is_number = _starts_like_number(text) & text.rlike(r"\A-?\d[-.\dE]*+\z")
    is_literal = text.isin("true", "false", '"Infinity"', '"-Infinity"')
    return _looks_like_object(text) | text.like("[%]") | is_number | is_literal


def _needs_reparse(line: Column, texts: Sequence[Column]) -> Column:
    """Check whether any field in the line is ambiguous and needs a second parse.

    An integer, or a wrapper around an integer or string, is unambiguous if the line contains no string with
    the same suffix and no escape sequence that could encode one.
    """

    def has_string_suffix(suffix: Column) -> Column:
        suffix_matches = [
            line.contains(F.concat(suffix, F.lit(quote))) for quote in "\"'"
        ]
        return reduce(or_, suffix_matches, line.contains("\\u00"))

    def is_ambiguous_field(text: Column) -> Column:
        is_integer = text.rlike(r"\A-?[1-9]\d*+\z")
        is_plain_wrapper = text.rlike(
            r'\A\{"\$\w++":(?:"(?!-?Infinity)[^"]*+"|-?[1-9]\d*+)\}\z'
        )
        is_ambiguous_scalar = _may_be_unquoted(text) & (
            ~is_integer | has_string_suffix(text)
        )
        return F.when(_looks_like_object(text), ~is_plain_wrapper).otherwise(
            is_ambiguous_scalar
        )

    has_ambiguous_object = reduce(
        or_, map(_looks_like_object, texts)
    ) & has_string_suffix(F.lit("}"))
    return reduce(or_, map(is_ambiguous_field, texts), has_ambiguous_object)


def _build_field(text: Column, may_be_unquoted: Column, raw: Column) -> Column:
    """Build a `(text, quoted)` struct. Wrappers stay normalised except for numbers; other non-strings use `raw`."""
    number = F.regexp_extract(raw, r":-?\d[-+.\deE]*+\}\z", 0)
    wrapper = F.when(number == "", text).otherwise(
        F.concat(F.regexp_replace(text, r":[^:]*+\z", ""), number)
    )
    field_text = F.when(
        ~is_string_token(raw), F.when(is_wrapper(text), wrapper).otherwise(raw)
    ).otherwise(text)
    return F.struct(
        field_text.alias("text"),
        F.coalesce(is_string_token(raw), ~may_be_unquoted).alias("quoted"),
    )


def parse_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse `raw_line`, adding an `is_document` flag and a `doc` struct of the requested top-level fields.

    Read the fields with `reviewtally.functions.json_values`. Request only the fields you need: the
    others are checked for syntax and skipped.
    """
    line = F.col("raw_line")
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _SENTINEL)]
    )
    texts = [F.col("_first")[name] for name in names]
    tokens = F.col("_tokens")
    raw_values = [
        F.when(text.isNotNull(), extract_raw_value(tokens, F.col("_second")[name]))
        for name, text in zip(names, texts)
    ]
    fields = [
        _build_field(text, F.col("_may_be_unquoted")[i], F.col("_written")[i]).alias(
            name
        )
        for i, (name, text) in enumerate(zip(names, texts))
    ]
    parsed = F.struct(
        F.col("_first").isNotNull().alias("is_document"), F.struct(*fields).alias("doc")
    )
    return (
        lines.withColumn("_read", _read(line, schema))
        .withColumn("_first", _extract_single_value(F.col("_read")))
        .withColumn("_may_be_unquoted", F.array(*map(_may_be_unquoted, texts)))
        .withColumn("_tokens", F.when(_needs_reparse(line, texts), tokenize_json(line)))
        .withColumn(
            "_second", F.from_json(build_token_index(tokens), schema, _READER_OPTIONS)
        )
        .withColumn("_written", F.array(*raw_values))
        # The generator blocks predicate pushdown, which would otherwise parse every line again.
        .select(*lines.columns, F.inline(F.array(parsed)))
    )


def documents(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse lines with `parse_lines` and keep only the valid documents."""
    return parse_lines(lines, names).filter("is_document").drop("is_document")


def explode_array_elements(lines: DataFrame) -> DataFrame:
    """Explode each line that is exactly one JSON array into one row per element, stored in `raw_line`."""
    schema = ArrayType(StringType())
    tokens = F.col("_tokens")
    is_array = _extract_single_value(F.col("_read"), seal_at=0).isNotNull()
    token_index = F.from_json(build_token_index(tokens), schema, _READER_OPTIONS)
    return (
        lines.withColumn("_read", _read(F.col("raw_line"), schema))
        .withColumn("_tokens", F.when(is_array, tokenize_json(F.col("raw_line"))))
        .withColumn("_outlined", token_index)
        .withColumn(
            "_element",
            F.explode(
                F.slice("_outlined", 2, F.greatest(F.size("_outlined") - 2, F.lit(0)))
            ),
        )
        .withColumn("raw_line", extract_raw_value(tokens, F.col("_element")))
        .select(*lines.columns)
    )


def explode_document_fields(lines: DataFrame) -> DataFrame:
    """Explode each document into one row per top-level key, with `field_name` and `field`.

    `field` is intended for type detection: numbers may be normalised, and strings inside objects keep their marker.
    """
    envelope = _read(
        _mark_strings(F.col("raw_line")), MapType(StringType(), StringType())
    )
    entries = F.map_entries("_members")
    text = F.col("_text")
    names = F.map_keys("_members")
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(names, i + 2, F.size(names)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    is_quoted = text.startswith(_STRING_MARKER)
    content = F.when(is_quoted, F.substr(text, F.lit(2))).otherwise(text)
    return (
        lines.withColumn("_read", envelope)
        .withColumn("_members", _extract_single_value(F.col("_read")))
        .withColumn("_entries", F.when(has_duplicates, deduplicated).otherwise(entries))
        .select(*lines.columns, F.inline_outer("_entries").alias("field_name", "_text"))
        .filter(F.col("field_name").isNotNull())
        .select(
            *lines.columns,
            "field_name",
            F.struct(content.alias("text"), is_quoted.alias("quoted")).alias("field"),
        )
    )
