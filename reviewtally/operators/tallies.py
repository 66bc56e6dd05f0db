"""Specs for counting the feed by product, brand and comment id, and their validation rules."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtally.functions.brands import BRANDS
from reviewtally.functions.clock import arrival_batch_id
from reviewtally.functions.json_values import (
    int_of,
    key_of,
    extract_object_id,
    string_of,
)
from reviewtally.functions.text import LINE_END
from reviewtally.operators.branding import with_brand
from reviewtally.operators.documents import documents, parse_lines
from reviewtally.operators.ranking import count_by

MALFORMED = "malformed"
NOT_A_STRING = "not_a_string"
NULL_TITLE = "null_title"


def with_title(parsed: DataFrame) -> DataFrame:
    """Add `reference_name` to parsed lines; null unless the document's title is a string."""
    return parsed.withColumn("reference_name", string_of(F.col("doc.reference_name")))


def with_comment_key(parsed: DataFrame) -> DataFrame:
    """Add `comment_key`, the comment id as a string, to parsed lines."""
    return parsed.withColumn("comment_key", key_of(F.col("doc.comment_id")))


def _with_title_brand(parsed: DataFrame) -> DataFrame:
    return with_brand(with_title(parsed))


def with_time_stamp(parsed: DataFrame) -> DataFrame:
    """Add `time_stamp` to parsed lines; null unless the document's value is a plain 32-bit integer."""
    return parsed.withColumn("time_stamp", int_of(F.col("doc.time_stamp")))


@dataclass(frozen=True)
class CountSpec:
    """Spec for counting the feed by the `key` column, which `with_key` derives from the document's `field`."""

    name: str
    field: str
    key: str
    with_key: Callable[[DataFrame], DataFrame]
    rejects: tuple[str, ...]
    preview_rows: int
    ranked: bool = True
    most_keys: int | None = None
    line_end: str = ""

    def reject_reason(self) -> Column:
        """Return the reject reason for a parsed line, or null if the line is valid."""
        field = F.col("doc")[self.field]
        conditions = {
            MALFORMED: ~F.col("is_document"),
            NOT_A_STRING: ~field["quoted"],
            NULL_TITLE: field["text"].isNull(),
        }
        return F.coalesce(
            *(F.when(conditions[reason], reason) for reason in self.rejects)
        )

    def check(self, lines: DataFrame, batch_seconds: int = 1) -> DataFrame:
        """Validate feed lines, returning each with its `batch_id`, key and reject `reason` (null if valid)."""
        keyed = self.with_key(parse_lines(lines, [self.field]))
        batch_id = arrival_batch_id(batch_seconds).alias("batch_id")
        reason = self.reject_reason().alias("reason")
        return keyed.select(
            "line_id", "received_at", "raw_line", batch_id, self.key, reason
        )

    def accepted(self, lines: DataFrame, batch_seconds: int = 1) -> DataFrame:
        """Return the valid feed lines with their `batch_id` and key."""
        return (
            self.check(lines, batch_seconds)
            .filter(F.col("reason").isNull())
            .drop("reason")
        )


PRODUCT = CountSpec(
    name="product",
    field="reference_name",
    key="reference_name",
    with_key=with_title,
    rejects=(MALFORMED, NOT_A_STRING),
    preview_rows=3,
)
BRAND = CountSpec(
    name="brand",
    field="reference_name",
    key="brand",
    with_key=_with_title_brand,
    rejects=(MALFORMED, NOT_A_STRING, NULL_TITLE),
    preview_rows=9,
    most_keys=len(BRANDS),
    line_end=LINE_END,
)
COMMENT_ID = CountSpec(
    name="comment_id",
    field="comment_id",
    key="comment_key",
    with_key=with_comment_key,
    rejects=(MALFORMED,),
    preview_rows=10,
    ranked=False,
)
COUNT_SPECS = (PRODUCT, BRAND, COMMENT_ID)


def counts_with_rejects(validated: DataFrame, key: str) -> DataFrame:
    """Count validated lines by batch and key. Each rejected line forms its own group and is stored in `bad`.

    This yields both counts and rejects in a single scan of the feed, without retaining the text of valid lines.
    """
    reject_record = F.struct("line_id", "received_at", "raw_line", "reason")
    return count_by(
        validated,
        "batch_id",
        key,
        F.when(F.col("reason").isNotNull(), reject_record).alias("bad"),
    )


def extract_rejects(counts: DataFrame) -> DataFrame:
    """Extract the rejected lines from the output of `counts_with_rejects`."""
    return counts.filter("bad IS NOT NULL").selectExpr(
        "inline(array_repeat(bad, int(n)))", "batch_id"
    )


def parse_with_count_keys(lines: DataFrame) -> DataFrame:
    """Parse each line once and add the key column of every count spec."""
    parsed = parse_lines(lines, sorted({spec.field for spec in COUNT_SPECS}))
    for spec in COUNT_SPECS:
        parsed = spec.with_key(parsed)
    return parsed


def parse_titled_lines(lines: DataFrame) -> DataFrame:
    """Return feed lines whose title is a string, with the title and a one-second `batch_id`."""
    titled = with_title(
        documents(lines, ["reference_name"]).filter(F.col("doc.reference_name.quoted"))
    )
    return titled.select(
        "line_id", "received_at", arrival_batch_id().alias("batch_id"), "reference_name"
    )


def parse_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Return feed lines that have a valid timestamp, adding `time_stamp` and a one-second `batch_id`."""
    timestamped = with_time_stamp(documents(lines, ["time_stamp"])).filter(
        F.col("time_stamp").isNotNull()
    )
    return timestamped.select(
        *lines.columns, arrival_batch_id().alias("batch_id"), "time_stamp"
    )


def parse_comment_key_lines(lines: DataFrame) -> DataFrame:
    """Return the feed's documents with their `comment_key`, title and one-second `batch_id`."""
    keyed = with_title(
        with_comment_key(documents(lines, ["comment_id", "reference_name"]))
    )
    return keyed.select(
        "line_id",
        "received_at",
        arrival_batch_id().alias("batch_id"),
        "comment_key",
        "reference_name",
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse every feed line, adding `is_document` and the review's `object_id`, title and timestamp."""
    parsed = with_time_stamp(
        with_title(parse_lines(lines, ["_id", "reference_name", "time_stamp"]))
    )
    return parsed.withColumn("object_id", extract_object_id(F.col("doc._id"))).drop(
        "doc"
    )
