from datetime import date, datetime

from pyspark.sql import functions as F

from reviewtally.functions import clock
from reviewtally.functions.brands import BrandEntry, as_whole_word
from reviewtally.functions.text import normalize_title, rank_line, extract_terms
from reviewtally.operators.branding import with_brand
from tests import models
from tests.awkward_data import TITLES
from tests.support import make_df_from_columns, collect_tuples


def test_brand_is_first_dictionary_entry_with_a_substring_match(spark):
    cases = {
        "联想(Lenovo)轻薄本": "联想",
        "DELL XPS": "戴尔",
        "HP 对比 Lenovo": "联想",
        "华为 对比 MacBook": "苹果",
        "Xiaomi Air": "其他",
        "Xiaomi TouchPad": "惠普",
        "Racer 15": "宏碁",
        "pineapple": "苹果",
        "宏基 商务本": "其他",
        "ＨＰ": "其他",
        "": "其他",
        None: None,
    }
    assert (
        dict(
            collect_tuples(
                with_brand(make_df_from_columns(spark, reference_name=cases))
            )
        )
        == cases
    )


def test_whole_word_matching_treats_digits_and_chinese_as_boundaries(spark):
    cases = {
        "TouchPad": "其他",
        "hp15": "惠普",
        "新hp本": "惠普",
        "touchpad hp": "惠普",
        "racer apple": "苹果",
    }
    assert (
        dict(
            collect_tuples(
                with_brand(
                    make_df_from_columns(spark, reference_name=cases),
                    matcher=as_whole_word,
                )
            )
        )
        == cases
    )


def test_supports_custom_brand_dictionary(spark):
    dictionary = [BrandEntry("unused", ()), BrandEntry("ThinkPad", ("thinkpad", "x1"))]
    cases = {"X1 Carbon": "ThinkPad", "Lenovo": "其他"}
    assert (
        dict(
            collect_tuples(
                with_brand(
                    make_df_from_columns(spark, reference_name=cases), dictionary
                )
            )
        )
        == cases
    )


def test_rank_line_leaves_keys_unescaped_and_renders_null_as_text(spark):
    counts_df = make_df_from_columns(spark, key=["a, (b)", None, ""], n=[3, 2, 10**10])
    assert collect_tuples(counts_df.select(rank_line("key"))) == [
        ("(a, (b),3)",),
        ("(null,2)",),
        ("(,10000000000)",),
    ]


def test_title_normalization_matches_standard_library(spark):
    titles = [*TITLES, " ﬁne ① ㎏　", "é ｶﾞ ™", "\x0bkept "]
    normalized_df = make_df_from_columns(spark, title=titles).select(
        "title", normalize_title(F.col("title"))
    )
    assert collect_tuples(normalized_df) == [
        (title, None if title is None else models.get_expected_normalized_title(title))
        for title in titles
    ]


def test_extracts_distinct_single_script_terms(spark):
    titles_df = make_df_from_columns(spark, title=["联想lenovo x1 本 air13air"])
    assert collect_tuples(titles_df.select(extract_terms(F.col("title")))) == [
        (["联想", "lenovo", "air"],)
    ]


def test_epoch_conversions_floor_and_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ]
    timestamp_col = F.col("at")
    converted_df = make_df_from_columns(spark, at=timestamps).select(
        clock.epoch_seconds(timestamp_col),
        clock.epoch_micros(timestamp_col),
        clock.from_epoch_millis(clock.epoch_millis(timestamp_col)),
    )
    assert collect_tuples(converted_df) == [
        (-1, -500, datetime(1969, 12, 31, 23, 59, 59, 999_000)),
        (1_710_037_800, 1_710_037_800_000_000, datetime(2024, 3, 10, 2, 30)),
        (
            253_402_300_799,
            253_402_300_799_999_999,
            datetime.max.replace(microsecond=999_000),
        ),
    ]


def test_review_day_is_utc_date_including_before_1970(spark):
    days_df = make_df_from_columns(spark, time_stamp=[-1, 0, 86_399]).select(
        clock.review_day()
    )
    assert collect_tuples(days_df) == [
        (date(1969, 12, 31),),
        (date(1970, 1, 1),),
        (date(1970, 1, 1),),
    ]
