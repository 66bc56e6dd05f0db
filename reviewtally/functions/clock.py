"""Epoch arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The first and last millisecond of the years 1 to 9999, the range of a timestamp column.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _decimal_epoch_seconds(moment: Column) -> Column:
    return (moment - _epoch()).cast("decimal(19,6)")


def epoch_seconds(moment: Column) -> Column:
    """Whole seconds from 1970 to a zoneless UTC timestamp, rounded down."""
    return F.floor(_decimal_epoch_seconds(moment)).cast("long")


def epoch_millis(moment: Column) -> Column:
    """Whole milliseconds from 1970 to a zoneless UTC timestamp, rounded down."""
    return F.floor(_decimal_epoch_seconds(moment) * 1_000).cast("long")


def epoch_micros(moment: Column) -> Column:
    """Microseconds from 1970 to a zoneless UTC timestamp."""
    return (_decimal_epoch_seconds(moment) * 1_000_000).cast("long")


def from_epoch_millis(millis: Column) -> Column:
    """The zoneless UTC timestamp at `millis`; null outside the years 1 to 9999."""
    in_range = F.when(millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    return F.timestamp_add("MILLISECOND", in_range, _epoch())


def to_batch_id(seconds: Column, width: int | Column) -> Column:
    """Number of the tumbling batch of `width` seconds that holds a moment; negative before 1970."""
    return F.floor(seconds / width)


def arrival_batch_id(width: int = 1) -> Column:
    """The batch in which a feed line arrived."""
    return to_batch_id(epoch_seconds(F.col("received_at")), width)


def from_epoch_days(day_number: Column) -> Column:
    """The date of a day-wide batch."""
    return F.date_from_unix_date(day_number.cast("int"))


def review_day() -> Column:
    """The UTC date on which a review was written."""
    return from_epoch_days(to_batch_id(F.col("time_stamp"), DAY))
