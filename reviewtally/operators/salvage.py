"""Data recovery from feed lines that are not valid documents: arrays of documents and truncated JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.functions.json_tokens import (
    STRING_LITERAL_PATTERN,
    PUNCTUATION,
    is_string_token,
    tokenize_json,
)
from reviewtally.operators.documents import explode_array_elements
from reviewtally.operators.tallies import parse_titled_lines

_TRUNCATED_ESCAPE_PATTERN = (
    r"(?s)\A((?:[^\\]++|\\[^u]|\\u\p{XDigit}{4})*+)\\(?:u\p{XDigit}{0,3})?\z"
)
_TRUNCATED_LITERALS = [
    word[:n] for word in ("true", "false", "null") for n in range(1, len(word))
]


def recover_titles(lines: DataFrame) -> DataFrame:
    """Apply `parse_titled_lines` to the elements of JSON array lines and to repaired truncated lines."""
    lines = lines.select("line_id", "received_at", "raw_line")
    return parse_titled_lines(
        explode_array_elements(lines).unionByName(repair_truncated_lines(lines))
    )


def repair_truncated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with unclosed brackets, completed with the shortest suffix that can make them well-formed.

    To keep partial data from being read as valid, a key with no value is renamed and an unterminated string is
    wrapped in an array. Content before the truncation is unchanged, so earlier syntax errors are not repaired.
    """
    tokens = F.col("_tokens")
    closing_brackets = F.col("_closers")
    last_token = F.col("_last")
    in_object = closing_brackets.startswith("}")
    ends_in_colon = F.get(tokens, F.size(tokens) - 1) == ":"
    last_index = F.size(tokens) - 1 - ends_in_colon.cast("int")
    is_key = (
        in_object
        & F.get(tokens, last_index - 1).isin("{", ",")
        & ~last_token.isin(PUNCTUATION)
    )
    is_unterminated = is_string_token(last_token) & ~last_token.rlike(
        rf"\A(?:{STRING_LITERAL_PATTERN})\z"
    )
    terminated = F.concat(
        F.regexp_replace(last_token, _TRUNCATED_ESCAPE_PATTERN, "$1"),
        F.substring(last_token, 1, 1),
    )
    renamed_key = F.regexp_replace(
        F.when(is_unterminated, terminated).otherwise(last_token), r"""\A["']?""", "$0_"
    )
    suffix = (
        F.when(is_key, F.concat(renamed_key, F.lit(":0")))
        .when(ends_in_colon, F.concat(last_token, F.lit(":")))
        .when(last_token == ",", F.when(in_object, ",_:0").otherwise(",0"))
        .when(is_unterminated, F.concat(F.lit("["), terminated, F.lit("]")))
        .when(last_token.isin(_TRUNCATED_LITERALS), "null")
        .when(
            last_token.rlike(r"\A(?:-|-?\d.*[-+.eE])\z"),
            F.concat(last_token, F.lit("0")),
        )
        .otherwise(last_token)
    )
    tokenized = lines.withColumn(
        "_tokens", tokenize_json(F.col("raw_line"))
    ).withColumn("_closers", _missing_closing_brackets(tokens))
    repaired = F.concat_ws(
        " ", F.slice(tokens, 1, last_index), suffix, closing_brackets
    )
    return (
        tokenized.filter(closing_brackets != "")
        .withColumn("_last", F.get(tokens, last_index))
        .withColumn("raw_line", repaired)[lines.columns]
    )


def _missing_closing_brackets(tokens: Column) -> Column:
    """Return the closing brackets needed to balance `tokens`, innermost first."""

    def update_stack(stack: Column, token: Column) -> Column:
        pushed = F.when(
            token.isin("{", "["), F.concat(F.translate(token, "{[", "}]"), stack)
        )
        return pushed.when(token.isin("}", "]"), F.substr(stack, F.lit(2))).otherwise(
            stack
        )

    return F.aggregate(tokens, F.lit(""), update_stack)
