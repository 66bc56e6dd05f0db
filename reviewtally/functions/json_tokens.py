"""JSON tokenization, for the few lexical details that Spark's JSON reader does not expose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PUNCTUATION = list("{}[]:,")
STRING_LITERAL_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""

# An unterminated string consumes the rest of the input.
_TOKEN_PATTERN = (
    rf"""(?s){STRING_LITERAL_PATTERN}|["'].*+|[^ \t\r\n{{}}\[\]:,"']++|[^ \t\r\n]"""
)


def tokenize_json(text: Column) -> Column:
    """Split JSON text into raw string, bare word, number and punctuation tokens, skipping whitespace between them."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def is_string_token(token: Column) -> Column:
    return F.substring(token, 1, 1).isin('"', "'")


def build_token_index(tokens: Column) -> Column:
    """Build well-formed JSON with the same keys and nesting, replacing each value with its token positions.

    A scalar becomes its position. Arrays and objects also get the positions of their opening and closing tokens:
    in `{"a": [7.0]}`, `a` maps to `[3,4,5]`.
    """

    def encode_token(token: Column, position: Column) -> Column:
        key_prefix = F.when(token.isin("{", "}"), '"":').otherwise("")
        comma = F.when(F.get(tokens, position - 1).isin("{", "["), "").otherwise(",")
        return (
            F.when(token.isin(":", ",") | (F.get(tokens, position + 1) == ":"), token)
            .when(
                token.isin("{", "["), F.concat(token, key_prefix, position, F.lit(","))
            )
            .when(token.isin("}", "]"), F.concat(comma, key_prefix, position, token))
            .otherwise(position.cast("string"))
        )

    return F.array_join(F.transform(tokens, encode_token), "")


def extract_raw_value(tokens: Column, index_entry: Column) -> Column:
    """Return the raw JSON text of a value, given its entry in `build_token_index(tokens)`."""
    first, last = (
        F.regexp_extract(index_entry, pattern, 1).cast("int")
        for pattern in (r"(\d++)", r"(\d++)\D?\z")
    )
    return F.array_join(F.slice(tokens, first + 1, last - first + 1), "")
