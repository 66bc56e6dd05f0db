"""URL filter tests. All URLs are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewtally.llm.jobs import URL_RULES
from reviewtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df_from_columns, collect_tuples


def pages(spark, urls):
    return with_conflicting_columns(
        make_df_from_columns(spark, page_id=range(len(urls)), url=urls)
    )


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "https://É.com/fr/\n://b.com/de/": ("É.com", "/fr/\n://b.com/de/", "com/fr/"),
        "https://a.com/de/" + "x" * 50_000: ("a.com", "/de/" + "x" * 50_000, "com/de/"),
        "https://example.org?/es/": ("example.org", "", None),
        "https://example.org:80/": ("example.org:80", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = pages(spark, list(cases))
    classified_rows = classify_urls(
        pages_df.union(pages_df.withColumn("page_id", F.lit(None))), URL_RULES
    ).collect()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert to_multiset(row[1:4] for row in classified_rows) == to_multiset(
        [*cases.values()] * 2
    )
    assert all(
        row.verdict
        == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )
        for row in classified_rows
    )


def log_likelihood(
    url: str, training_urls: list[str], alphabet_size: int, order: int
) -> float:
    """Return the URL's mean per-character log-likelihood under an n-gram model with Witten-Bell smoothing."""

    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            [(padded[n - k : n], padded[n]) for k in range(order + 1)]
            for n in range(order, len(padded))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    distinct_counts = Counter(context for context, _ in counts)
    totals = Counter(context for context, _ in counts.elements())
    log_prob = 0
    for ngrams in extract_ngrams(url):
        prob = 1 / alphabet_size
        for context, character in ngrams:
            if distinct_counts[context]:
                prob = (
                    counts[context, character] + distinct_counts[context] * prob
                ) / (totals[context] + distinct_counts[context])
        log_prob += math.log(prob)
    return log_prob / (len(url) + 1)


def test_unmatched_urls_fall_back_to_ngram_model(spark):
    allowed_urls = [f"https://library{n}.good.test/articles/{n}" for n in range(40)]
    blocked_urls = [f"https://win-{n}.bad.test/casino?bonus={n}" for n in range(40)]
    urls = [
        "https://library7.new.test/articles/99",
        "https://win-3.new.test/casino?bonus=99",
        *allowed_urls,
        *blocked_urls,
    ]
    pages_df = pages(spark, urls)
    classified_df = classify_urls(
        pages_df,
        [UrlRule(ALLOW, "good.test", "/"), UrlRule(BLOCK, "bad.test", "/")],
        order=3,
    )
    allowed_row, blocked_row, *_ = classified_df.orderBy("page_id").collect()
    assert (allowed_row.verdict, blocked_row.verdict) == (ALLOW, BLOCK)
    assert allowed_row.block_probability < 0.1 and blocked_row.block_probability > 0.9

    training_urls = {
        url
        for (url,) in collect_tuples(
            pages_df.filter("pmod(xxhash64(url), 5) != 0").select("url")
        )
    }
    alphabet_size = len(set("".join(urls))) + 1
    for url, row in zip(urls, (allowed_row, blocked_row)):
        block_score, allow_score = (
            log_likelihood(url, list(training_urls & set(class_urls)), alphabet_size, 3)
            for class_urls in (blocked_urls, allowed_urls)
        )
        assert row.log_ratio == pytest.approx(block_score - allow_score)


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages_df = pages(spark, ["https://a.test/"])
    assert collect_tuples(
        classify_urls(pages_df, []).select("verdict", "block_probability")
    ) == [(ALLOW, 0.5)]
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []
