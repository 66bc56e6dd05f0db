"""Brute-force Python reference implementations used to verify the library's results."""

import re
import unicodedata

from reviewtally.functions.brands import BUILT_IN_BRANDS, FALLBACK_BRAND


def get_expected_brand(title: str) -> str:
    return next(
        (
            brand
            for brand, aliases in BUILT_IN_BRANDS
            if any(alias in title.lower() for alias in aliases)
        ),
        FALLBACK_BRAND,
    )


def get_expected_normalized_title(title: str) -> str:
    return re.sub(
        r"[ \t\r\n]+", " ", unicodedata.normalize("NFKC", title).lower()
    ).strip(" ")


def extract_terms(title: str) -> set[str]:
    return set(re.findall("[a-z]{2,}|[一-鿿]{2,}", title.lower()))


def greedy_set_cover(
    weighted_sets: list[tuple[set[str], int]], max_terms: int
) -> list[tuple[str, int]]:
    selected = []
    while len(selected) < max_terms and (
        candidates := set().union(*(terms for terms, _ in weighted_sets))
    ):
        gains = {
            term: sum(weight for terms, weight in weighted_sets if term in terms)
            for term in candidates
        }
        best_term = min(gains, key=lambda term: (-gains[term], term))
        selected.append((best_term, gains[best_term]))
        weighted_sets = [
            (terms, weight) for terms, weight in weighted_sets if best_term not in terms
        ]
    return selected
