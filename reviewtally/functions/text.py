"""Column expressions for formatting ranking rows and for normalizing and tokenizing product titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Viewer text protocol: each brand ranking row ends with CRLF, and an empty line terminates the batch.
LINE_END = "\r\n"

# Placeholder for null in string keys.
NULL_KEY = "null"


def as_key(value: Column) -> Column:
    """Cast a value to a string key, replacing null with `NULL_KEY`."""
    return F.coalesce(value.cast("string"), F.lit(NULL_KEY))


def rank_line(key_col: str, line_end: str = "") -> Column:
    """Format a key and its count as `(key,n)`, without padding or escaping."""
    count = F.col("n").cast("string")
    return F.concat(
        F.lit("("), as_key(F.col(key_col)), F.lit(","), count, F.lit(")" + line_end)
    )


def normalize_title(title: Column) -> Column:
    """Normalize a title's character width (NFKC), lowercase it, and collapse and trim whitespace."""
    # Spark has no built-in Unicode normalization function, but it bundles the ICU library.
    nfkc_title = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), title, F.lit(True)
    )
    return F.when(
        title.isNotNull(),
        F.trim(F.regexp_replace(F.lower(nfkc_title), r"[ \t\r\n]+", " ")),
    )


def extract_terms(lowered: Column) -> Column:
    """Extract distinct runs of two or more ASCII letters or two or more Chinese characters, in order of appearance."""
    return F.array_distinct(
        F.regexp_extract_all(lowered, F.lit(r"[a-z]{2,}+|[\u4e00-\u9fff]{2,}+"), 0)
    )
