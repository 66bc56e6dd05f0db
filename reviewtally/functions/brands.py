"""The ordered brand dictionary and column expressions for matching product titles to brands.

A title is assigned to the first entry with an alias that is a case-insensitive substring of it, even within a
longer word. Precedence follows dictionary order, not position in the title.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class BrandEntry(NamedTuple):
    """A brand label and the lowercase aliases that match it."""

    label: str
    aliases: tuple[str, ...]


# The built-in laptop brands, in order of precedence, and the fallback label ("other") for unmatched titles.
BUILT_IN_BRANDS = (
    BrandEntry("联想", ("联想", "lenovo")),
    BrandEntry("戴尔", ("戴尔", "dell")),
    BrandEntry("华硕", ("华硕", "asus")),
    BrandEntry("惠普", ("惠普", "hp")),
    BrandEntry("小米", ("小米",)),
    BrandEntry("宏碁", ("宏碁", "acer")),
    BrandEntry("苹果", ("苹果", "apple", "macbook")),
    BrandEntry("华为", ("华为", "huawei")),
    BrandEntry("三星", ("三星", "samsung")),
    BrandEntry("神舟", ("神舟", "hasee")),
)
FALLBACK_BRAND = "其他"

BRANDS = [*(entry.label for entry in BUILT_IN_BRANDS), FALLBACK_BRAND]

Matcher = Callable[[Column, str], Column]


def anywhere(lowered: Column, alias: str) -> Column:
    """Check whether `alias` is a substring of a lowercased title."""
    return lowered.contains(alias)


def as_whole_word(lowered: Column, alias: str) -> Column:
    """Like `anywhere`, but an alias of only ASCII letters must not be adjacent to another ASCII letter."""
    if alias.isascii() and alias.isalpha():
        return lowered.contains(alias) & lowered.rlike(f"(?<![a-z]){alias}(?![a-z])")
    return anywhere(lowered, alias)


def matches_entry(
    lowered: Column, entry: BrandEntry, matcher: Matcher = anywhere
) -> Column:
    """Check whether any alias of `entry` matches a lowercased title."""
    return reduce(
        or_, (matcher(lowered, alias) for alias in entry.aliases), F.lit(False)
    )


def first_matching_entry_no(
    lowered: Column,
    dictionary: Sequence[BrandEntry] = BUILT_IN_BRANDS,
    matcher: Matcher = anywhere,
) -> Column:
    """Return the 1-based index of the first entry matching a lowercased title, or null if none matches."""
    match_indices = [
        F.when(matches_entry(lowered, entry, matcher), i)
        for i, entry in enumerate(dictionary, 1)
    ]
    return F.coalesce(*match_indices, F.lit(None).cast("int"))


def get_brand_label(
    entry_no: Column, dictionary: Sequence[BrandEntry] = BUILT_IN_BRANDS
) -> Column:
    """Return the label for a 1-based entry index, or the fallback label if the index is null."""
    labels = [*(entry.label for entry in dictionary), FALLBACK_BRAND]
    return F.element_at(F.lit(labels), F.coalesce(entry_no, F.lit(len(labels))))
