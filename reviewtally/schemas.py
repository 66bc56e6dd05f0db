"""Explicit input schemas. Schema inference is never used."""

# Stored reviews. `reference_name` is the product title and `time_stamp` is the review time in
# epoch seconds. Only `object_id` is guaranteed to be non-null and unique.
REVIEWS_SCHEMA = """
    object_id STRING, comment_id BIGINT, reference_name STRING, time_stamp INT,
    crawled_at TIMESTAMP_NTZ, score INT, body STRING, price DECIMAL(10,2), is_mobile BOOLEAN,
    tags ARRAY<STRING>, spec STRUCT<color: STRING, memory_gb: INT, screen_in: DOUBLE>
"""

# A review as exported by a document store, with extended JSON wrappers for types that JSON lacks.
EXPORTED_REVIEW_SCHEMA = """
    _id STRUCT<`$oid`: STRING>, comment_id STRUCT<`$numberLong`: STRING>, reference_name STRING,
    time_stamp INT, crawled_at STRUCT<`$date`: BIGINT>, score INT, body STRING,
    price STRUCT<`$numberDecimal`: STRING>, is_mobile BOOLEAN,
    tags ARRAY<STRING>, spec STRUCT<color: STRING, memory_gb: INT, screen_in: DOUBLE>
"""

# The raw feed: one row per text line, with its arrival time in UTC.
FEED_SCHEMA = "line_id BIGINT, received_at TIMESTAMP_NTZ, raw_line STRING"

# User-defined brand rules. The matching rule with the lowest priority value takes precedence.
BRAND_RULES_SCHEMA = "priority BIGINT, brand STRING, aliases ARRAY<STRING>"

# Manually assigned brand labels for product titles.
TITLE_LABELS_SCHEMA = "reference_name STRING, checked_brand STRING"
