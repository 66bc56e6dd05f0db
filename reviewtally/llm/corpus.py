"""Document keys and helpers for joining per-document results back to the source rows.

A corpus is a table with an integer `doc_id` and a `text` column. The document key is derived from both, so null or
duplicate ids never conflate different texts, and rows that match on both are the same document. Documents are
ordered by id, nulls last, with a hash of the text as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"

_MAX_DOC_ID = 2**63 - 1


def text_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return the non-null `DOC_KEY` columns, which identify and order documents."""
    doc_id = docs["doc_id"].cast("long")
    variant = F.xxhash64(text_bytes(docs["text"]), doc_id.isNull())
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc"),
        variant.alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `DOC_KEY`, `doc_id`, `text` as bytes, and any `extra_cols`."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return docs.select(
        *doc_key_columns(docs),
        doc_id,
        text_bytes(docs["text"]).alias("text"),
        *extra_cols
    )


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and nest the input columns in a `row` struct to avoid name collisions with operator columns."""
    return docs.select(*doc_key_columns(docs), F.struct("*").alias("row"))


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold` of a deterministic hash split by id. Null ids belong to no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_folds == fold, F.lit(False))


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id`, ignoring other values and documents with conflicting labels."""
    typed_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    valid_df = typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return min_max_df.filter("label = highest").drop("highest")
