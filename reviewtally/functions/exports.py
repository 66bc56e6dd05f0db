"""Serialize stored reviews to Extended JSON lines and deserialize them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtally.functions.clock import epoch_millis, from_epoch_millis


def _wrap_extended_json(wrapper: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(value.alias(wrapper)))


def review_as_json(keep_nulls: bool = True) -> Column:
    """Serialize a review as a JSON line in the feed format. Null fields are omitted if `keep_nulls` is false."""
    document = F.struct(
        _wrap_extended_json("$oid", F.col("object_id")).alias("_id"),
        _wrap_extended_json("$numberLong", F.col("comment_id").cast("string")).alias(
            "comment_id"
        ),
        "reference_name",
        "time_stamp",
        _wrap_extended_json("$date", epoch_millis(F.col("crawled_at"))).alias(
            "crawled_at"
        ),
        "score",
        "body",
        _wrap_extended_json("$numberDecimal", F.col("price").cast("string")).alias(
            "price"
        ),
        "is_mobile",
        "tags",
        "spec",
    )
    return F.to_json(document, {"ignoreNullFields": str(not keep_nulls).lower()})


def review_columns() -> list[Column]:
    """Return the projection from the export schema to the stored review schema."""
    return [
        F.col("_id")["$oid"].alias("object_id"),
        F.col("comment_id")["$numberLong"].try_cast("long").alias("comment_id"),
        F.col("reference_name"),
        F.col("time_stamp"),
        from_epoch_millis(F.col("crawled_at")["$date"]).alias("crawled_at"),
        F.col("score"),
        F.col("body"),
        F.col("price")["$numberDecimal"].try_cast("decimal(10,2)").alias("price"),
        F.col("is_mobile"),
        F.col("tags"),
        F.col("spec"),
    ]
