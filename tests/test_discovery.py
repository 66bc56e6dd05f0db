"""Verify title analysis jobs against brute-force implementations or held-out ground truth."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reviewtally.functions.brands import FALLBACK_BRAND
from reviewtally.plans.discovery import aliases, clusters, learning
from reviewtally.plans.rankings.products import normalized_title_ranking
from reviewtally.sources.tables import stored_reviews, title_labels
from tests import models
from tests.support import to_multiset, make_reviews_df, read_stored_rows, collect_tuples


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def count_reviews_per_title(data_dir: str) -> Counter:
    return Counter(
        row["reference_name"]
        for row in read_stored_rows(data_dir)
        if row["reference_name"] is not None
    )


def test_ranking_groups_variants_by_normalized_title(spark, data_dir):
    variants = defaultdict(list)
    for title, n in count_reviews_per_title(data_dir).items():
        if key := models.get_expected_normalized_title(title):
            variants[key].append((-n, title))
    ranked = sorted(
        (sum(n for n, _ in group), key, min(group)[1], len(group))
        for key, group in variants.items()
    )
    expected = [
        (key, display_title, -n, n_variants, rank)
        for rank, (n, key, display_title, n_variants) in enumerate(ranked, 1)
    ]
    assert to_multiset(normalized_title_ranking(spark, data_dir)) == to_multiset(
        expected
    )


def test_alias_candidates_match_greedy_set_cover(spark, data_dir):
    titles = [
        (models.extract_terms(t), n, models.get_expected_brand(t) == FALLBACK_BRAND)
        for t, n in count_reviews_per_title(data_dir).items()
    ]
    net_unbranded_counts = Counter()
    for terms, n, is_unbranded in titles:
        net_unbranded_counts.update(dict.fromkeys(terms, n if is_unbranded else -n))
    candidates = models.greedy_set_cover(
        [
            (terms & set(+net_unbranded_counts), n)
            for terms, n, is_unbranded in titles
            if is_unbranded
        ],
        20,
    )
    cumulative_gains = accumulate(gain for _, gain in candidates)
    expected = [
        (rank, *candidate, total)
        for rank, (candidate, total) in enumerate(zip(candidates, cumulative_gains), 1)
    ]
    assert (
        collect_tuples(aliases.greedy_alias_candidates(spark, data_dir))
        == expected
        != []
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_classifies_held_out_titles_accurately(spark, request, tables, capsys):
    accuracy = learning.held_out_accuracy(
        learning.learn_brand_from_title(spark, request.getfixturevalue(tables))
    )
    assert accuracy >= 0.9
    assert str(accuracy) in capsys.readouterr().out


def test_predicts_training_set_brand_for_every_title_in_either_table(
    spark, awkward_dir
):
    rows_by_title = {
        title: values
        for title, *values in collect_tuples(
            learning.learn_brand_from_title(spark, awkward_dir)
        )
    }
    assert rows_by_title.keys() == {
        *count_reviews_per_title(awkward_dir),
        "only checked, never stored",
    }
    assert {predicted for _, _, predicted in rows_by_title.values()} == {"戴尔", "惠普"}
    assert rows_by_title["DELL XPS"] == ["train", "戴尔", "戴尔"]
    assert rows_by_title["ＤＥＬＬ　ＸＰＳ"] == ["unlabelled", None, "戴尔"]
    assert rows_by_title["Xiaomi Air"][:2] == ["test", "小米"]


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    labels_df = title_labels(spark, sample_dir)
    reviews_df = stored_reviews(spark, sample_dir)
    corrupted_label = F.when(F.length("reference_name") % 5 == 0, "wrong").otherwise(
        F.col("checked_brand")
    )
    results = [
        to_multiset(
            learning.learn_brands(input_labels_df, reviews_df, str(tmp_path)).select(
                "reference_name", "predicted_brand"
            )
        )
        for input_labels_df in (
            labels_df,
            labels_df.withColumn("checked_brand", corrupted_label),
        )
    ]
    assert results[0] == results[1]


def test_brand_aliases_form_one_cluster_regardless_of_common_terms(spark):
    branded_titles = [
        f"【新品】{brand} 轻薄本 游戏本 黑色"
        for brand in ("lenovo", "dell", "asus", "acer")
    ]
    zorvan_titles = [
        "佐凡(Zorvan) Z1 轻薄本",
        "【新品】佐凡(Zorvan) Z2 游戏本",
        "佐凡 Z3 黑色",
        "ＺＯＲＶＡＮ Z4 轻薄本",
    ]
    quillon_titles = ["Quillon Q1 轻薄本 黑色", "【新品】quillon Q2 游戏本"]
    titles = [
        *branded_titles,
        *zorvan_titles,
        *quillon_titles,
        *quillon_titles,
        "轻薄本 黑色",
        None,
    ]
    clustered_df = clusters.cluster_titles(
        make_reviews_df(spark, ({"reference_name": title} for title in titles))
    )
    assert to_multiset(clustered_df) == to_multiset(
        [
            *((title, 1, "佐凡", 4, 4) for title in zorvan_titles),
            *((title, 2, "quillon", 2, 4) for title in quillon_titles),
            ("轻薄本 黑色", 1, "", 1, 1),
        ]
    )


def test_clusters_agree_with_held_out_brand_rules(spark, large_sample_dir):
    rules = sorted(
        read_stored_rows(large_sample_dir, "brand_rules"),
        key=lambda rule: rule["priority"],
    )
    alias_brand_pairs = [
        (alias.lower(), rule["brand"])
        for rule in rules
        for alias in rule["aliases"] or []
        if alias
    ]
    rows = collect_tuples(
        clusters.cluster_unbranded_titles(spark, large_sample_dir).select(
            "reference_name", "cluster_name"
        )
    )
    unbranded_titles = [
        title
        for title in count_reviews_per_title(large_sample_dir)
        if models.get_expected_brand(title) == FALLBACK_BRAND
    ]
    assert sorted(title for title, _ in rows) == sorted(unbranded_titles)

    brand_counts_by_cluster = defaultdict(Counter)
    for title, cluster in rows:
        if matched_brand := next(
            (
                brand
                for alias, brand in alias_brand_pairs
                if alias in models.get_expected_normalized_title(title)
            ),
            None,
        ):
            brand_counts_by_cluster[cluster][matched_brand] += 1
    matched_count = sum(counts.total() for counts in brand_counts_by_cluster.values())
    assert (
        sum(max(counts.values()) for counts in brand_counts_by_cluster.values())
        / matched_count
        >= 0.9
    )
    assert matched_count / len(brand_counts_by_cluster) >= 5
