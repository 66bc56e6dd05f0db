"""Greedy maximum coverage: select a small set of terms that covers the most weight."""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewtally.folders import checkpointed
from reviewtally.operators.ranking import sum_counts, ranking_order

# This many terms have at most 2**16 subsets, which bounds the collected overlaps regardless of input size.
_SHORTLIST_SIZE = 16


def greedy_cover(term_sets: DataFrame, max_terms: int) -> list[tuple[str, int]]:
    """Greedily select terms from rows of distinct `terms` with weight `n`, and return each with its marginal gain.

    Each step selects the term with the most uncovered weight, breaking ties in code-point order. One pass
    over the data can select several terms: marginal gains never increase, so selection can continue within a
    shortlist of the top terms as long as the best of them outranks the best term outside the shortlist.
    """
    uncovered = checkpointed(term_sets)
    picks: list[tuple[str, int]] = []
    while len(picks) < max_terms:
        gains = sum_counts(
            uncovered.select(F.explode("terms").alias("term"), "n"), "term"
        )
        top_terms = gains.orderBy(*ranking_order("term")).take(_SHORTLIST_SIZE + 1)
        if not top_terms:
            break
        shortlist = F.lit([row.term for row in top_terms[:_SHORTLIST_SIZE]])
        overlaps = sum_counts(
            uncovered, F.array_intersect(shortlist, "terms").alias("terms")
        ).collect()
        best_excluded = (
            top_terms[_SHORTLIST_SIZE] if len(top_terms) > _SHORTLIST_SIZE else None
        )
        new_picks = list(
            islice(
                _iter_guaranteed_picks(overlaps, best_excluded), max_terms - len(picks)
            )
        )
        picks += new_picks
        uncovered = uncovered.filter(
            ~F.arrays_overlap("terms", F.lit([term for term, _ in new_picks]))
        )
    return picks


def _iter_guaranteed_picks(
    overlaps: list[Row], best_excluded: Row | None
) -> Iterator[tuple[str, int]]:
    while True:
        gains: Counter[str] = Counter()
        for terms, n in overlaps:
            gains.update(dict.fromkeys(terms, n))
        if best_excluded:
            gains[best_excluded.term] = best_excluded.n
        best_term = min(gains, key=lambda term: (-gains[term], term), default=None)
        if best_term is None or (best_excluded and best_term == best_excluded.term):
            return
        yield best_term, gains[best_term]
        overlaps = [row for row in overlaps if best_term not in row.terms]
