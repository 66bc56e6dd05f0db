"""Tests for the tables that batch jobs write and how reruns affect them."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from reviewtally.operators.history import daily_brand_counts
from reviewtally.operators.tallies import PRODUCT
from reviewtally.plans.collection import copies, transfer
from reviewtally.plans.collection.daily_counts import DailyProductCounts
from reviewtally.plans.dictionary import user_rules
from reviewtally.plans.feed import validation
from reviewtally.plans.feed.compaction import RankingHistory
from reviewtally.plans.rankings import batches
from reviewtally.sinks.json_lines import export_reviews
from reviewtally.sources.tables import feed_lines, read_dump, stored_reviews
from reviewtally.streaming.leaderboards.publishing import QUARANTINE, start_leaderboard
from reviewtally.streaming.leaderboards.recovery import recover_quarantine
from reviewtally.streaming.runner import run_available_now
from tests.support import (
    START_EPOCH_SECONDS,
    Inbox,
    to_multiset,
    list_data_files,
    make_feed_rows,
    make_table_df,
    epoch_to_datetime,
    make_reviews_df,
    read_stored_rows,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


def make_daily_reviews_df(spark, *days_and_titles: tuple[int, str | None]):
    return make_reviews_df(
        spark,
        (
            {"time_stamp": day * SECONDS_PER_DAY, "reference_name": title}
            for day, title in days_and_titles
        ),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("keep_nulls", [True, False])
def test_export_import_round_trip_preserves_all_reviews(
    spark, request, tmp_path, tables, keep_nulls
):
    data_dir = request.getfixturevalue(tables)
    dump_path = export_reviews(
        stored_reviews(spark, data_dir), str(tmp_path), keep_nulls
    )
    transfer.import_dump(spark, dump_path, str(tmp_path))
    expected = read_stored_rows(data_dir)
    for review in expected:
        if crawled_at := review["crawled_at"]:
            review["crawled_at"] = crawled_at.replace(
                microsecond=crawled_at.microsecond // 1_000 * 1_000
            )
    assert to_multiset(stored_reviews(spark, str(tmp_path))) == to_multiset(
        tuple(review.values()) for review in expected
    )


def test_export_encodes_four_fields_as_extended_json_and_writes_nulls(spark, tmp_path):
    review = {
        "object_id": "ab",
        "comment_id": 7,
        "crawled_at": epoch_to_datetime(-0.0005),
        "price": 5,
        "tags": [None],
        "spec": {},
    }
    path = export_reviews(make_reviews_df(spark, [review]), str(tmp_path))
    assert json.loads(spark.read.text(path).first().value) == {
        "_id": {"$oid": "ab"},
        "comment_id": {"$numberLong": "7"},
        "crawled_at": {"$date": -1},
        "price": {"$numberDecimal": "5.00"},
        "tags": [None],
        "spec": dict.fromkeys(["color", "memory_gb", "screen_in"]),
        **dict.fromkeys(["reference_name", "time_stamp", "score", "body", "is_mobile"]),
    }


def test_export_job_returns_one_valid_json_line_per_review(spark, awkward_dir):
    exported_df = transfer.export_json_lines(spark, awkward_dir)
    source_columns = [name for name in exported_df.columns if name != "json_line"]
    assert to_multiset(exported_df.select(*source_columns)) == to_multiset(
        stored_reviews(spark, awkward_dir).select(*source_columns)
    )
    assert all(
        json.loads(line)["body"] == body
        for line, body in collect_tuples(exported_df.select("json_line", "body"))
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_reviews(make_reviews_df(spark, [{}] * 3), str(tmp_path))
    assert (
        spark.read.text(
            export_reviews(make_reviews_df(spark, [{}] * 2), str(tmp_path))
        ).count()
        == 2
    )


def test_import_fails_on_malformed_dump(spark, tmp_path):
    # Synthetic dump with a truncated last line.
    (tmp_path / "dump.json").write_text('{"score": 5}\n{"score": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_dump(spark, str(tmp_path)).collect()


@pytest.fixture
def small_files(spark):
    settings = {
        "spark.sql.files.maxRecordsPerFile": "25",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_sorted_copy_row_order_matches_positions_across_files(
    spark, awkward_dir, tmp_path, small_files
):
    reviews_df = stored_reviews(spark, awkward_dir)
    positions_df = transfer.write_sorted_copy(reviews_df, str(tmp_path))
    files = sorted((tmp_path / "sorted_reviews").glob("part-*"))
    written_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 20 and list(written_rows[0]) == reviews_df.columns
    assert sorted(collect_tuples(positions_df.select("pos", "object_id"))) == [
        (pos, row["object_id"]) for pos, row in enumerate(written_rows, 1)
    ]
    assert written_rows == sorted(
        written_rows,
        key=lambda row: (
            row["time_stamp"] is None,
            row["time_stamp"],
            row["object_id"],
        ),
    )


def test_deduplication_keeps_rows_intact_and_is_idempotent(spark, awkward_dir):
    reviews_df = stored_reviews(spark, awkward_dir)
    latest_df = copies.get_latest_reviews(reviews_df)
    assert to_multiset(latest_df.drop("n_copies")) <= to_multiset(reviews_df)
    assert to_multiset(
        copies.get_latest_reviews(latest_df).drop("n_copies")
    ) == to_multiset(latest_df.drop("n_copies"))


def test_backfill_overwrites_only_input_batches(spark, tmp_path):
    def backfill(*reviews):
        counts_df = batches.product_counts(make_daily_reviews_df(spark, *reviews))
        return batches.backfill_ranking(counts_df, "reference_name", str(tmp_path))

    backfill((-1, "a"), (0, "a"), (0, "b"))
    assert to_multiset(backfill((0, "c"))) == to_multiset(
        [(-1, 1, "a", 1), (0, 1, "c", 1)]
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table = DailyProductCounts(spark, str(tmp_path))
    table.build(make_daily_reviews_df(spark, (0, "a"), (1, None)))
    unaffected_partition = tmp_path / "daily_product_counts" / "review_day=1970-01-01"
    files_before = list_data_files(unaffected_partition)
    increments = {"first": [(1, None), (2, "b")], "second": [(2, "b")]}
    for name in ("first", "first", "second", "first"):
        table.merge(make_daily_reviews_df(spark, *increments[name]), name)
    assert files_before and list_data_files(unaffected_partition) == files_before
    assert to_multiset(table.read()) == to_multiset(
        [
            (date(1970, 1, 1), "a", 1, 1),
            (date(1970, 1, 2), None, 1, 2),
            (date(1970, 1, 3), "b", 1, 2),
        ]
    )


def test_merge_can_be_retried_after_post_write_failure(spark, tmp_path):
    class FailingDailyProductCounts(DailyProductCounts):
        def replace(self, df):
            super().replace(df)
            raise InterruptedError

    DailyProductCounts(spark, str(tmp_path)).build(
        make_daily_reviews_df(spark, (0, "a"))
    )
    increment_df = make_daily_reviews_df(spark, (0, "a"), (1, "a"))
    with pytest.raises(InterruptedError):
        FailingDailyProductCounts(spark, str(tmp_path)).merge(increment_df, "crawl")
    table = DailyProductCounts(spark, str(tmp_path))
    table.merge(increment_df, "crawl")
    assert to_multiset(table.read().select("n_before", "n")) == to_multiset(
        [(1, 2), (0, 1)]
    )


def test_restate_removes_zero_count_rows_and_is_idempotent(spark, tmp_path):
    reviews_df = make_daily_reviews_df(spark, (0, "TouchPad"), (0, "dell"))
    rules_df = make_table_df(
        spark, "brand_rules", [{"priority": 1, "brand": "戴尔", "aliases": ["DELL"]}]
    )
    table = user_rules.published_brand_counts(spark, str(tmp_path))
    table.overwrite(daily_brand_counts(reviews_df))
    changes_df = user_rules.restate(reviews_df, rules_df, str(tmp_path))
    assert to_multiset(changes_df.drop("review_day")) == to_multiset(
        [("惠普", 1, 0), ("其他", 0, 1)]
    )
    assert to_multiset(table.read().drop("review_day")) == to_multiset(
        [("戴尔", 1), ("其他", 1)]
    )

    files_before = list_data_files(tmp_path)
    assert user_rules.restate(reviews_df, rules_df, str(tmp_path)).isEmpty()
    assert list_data_files(tmp_path) == files_before


def test_each_line_is_accepted_or_rejected_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    lines_df = feed_lines(spark, awkward_dir)
    validation.split_valid_and_rejected_lines(lines_df, str(tmp_path))
    valid_df, rejected_df = validation.split_valid_and_rejected_lines(
        lines_df, str(tmp_path)
    )
    assert to_multiset(valid_df.select(*lines_df.columns)) + to_multiset(
        rejected_df.select(*lines_df.columns)
    ) == to_multiset(lines_df)


def test_strict_validation_counts_valid_batches_and_reports_first_bad_line_of_failed_batches(
    spark, sample_dir, tmp_path
):
    lines_df = feed_lines(spark, sample_dir)
    validation_df = validation.validate_batches(lines_df, str(tmp_path))
    counts_df = (
        spark.read.parquet(str(tmp_path / "counts")).groupBy("job", "batch_id").sum("n")
    )
    assert (
        to_multiset(counts_df)
        == to_multiset(
            validation_df.filter("passed").select("job", "batch_id", "n_lines")
        )
        != to_multiset([])
    )

    failures_df = spark.read.parquet(str(tmp_path / "failures")).select(
        "job", "batch_id", "raw_line"
    )
    first_bad_lines_df = validation_df.join(
        lines_df, F.col("first_bad_line_id") == F.col("line_id")
    )
    assert (
        to_multiset(failures_df)
        == to_multiset(first_bad_lines_df.select("job", "batch_id", "raw_line"))
        != to_multiset([])
    )


def test_compaction_recovers_from_failure_skips_latest_minute_and_is_idempotent(
    spark, tmp_path
):
    class FailingRankingHistory(RankingHistory):
        def replace(self, df):
            super().replace(df.filter("pos = 1"))
            raise InterruptedError

    lines = [
        (second, json.dumps({"reference_name": title}))
        for second, title in zip([0, 1, 59, 60, 61], "baaaa")
    ]
    history = RankingHistory(spark, str(tmp_path))
    history.publish(make_table_df(spark, "feed_lines", make_feed_rows(lines)))
    latest_minute_files = {
        name
        for name in list_data_files(tmp_path)
        if f"minute={START_EPOCH_SECONDS // 60 + 1}" in name
    }
    with pytest.raises(InterruptedError):
        FailingRankingHistory(spark, str(tmp_path)).compact()
    history.compact()
    expected = [
        (START_EPOCH_SECONDS, 60, 1, "a", 2),
        (START_EPOCH_SECONDS, 60, 2, "b", 1),
        (START_EPOCH_SECONDS + 60, 1, 1, "a", 1),
        (START_EPOCH_SECONDS + 61, 1, 1, "a", 1),
    ]
    assert to_multiset(history.read().drop("minute")) == to_multiset(expected)

    files_before = list_data_files(tmp_path)
    history.compact()
    assert (
        latest_minute_files
        and latest_minute_files < files_before == list_data_files(tmp_path)
    )


def test_quarantine_recovery_corrects_only_affected_batches_and_is_idempotent(
    spark, tmp_path
):
    # Synthetic input; the last three lines are intentionally malformed.
    valid_lines = [
        (0, '{"reference_name": "a"}'),
        (0, "{}"),
        (1, '{"reference_name": "a"}'),
    ]
    malformed_lines = [
        (0, '[{"reference_name": "b"}, {"reference_name": null}]'),
        (0, '{"reference_name": "b", "sc'),
        (1, "}"),
    ]
    source = Inbox(spark, tmp_path)
    source.deliver(make_feed_rows(valid_lines + malformed_lines))
    output_dir = run_available_now(
        start_leaderboard, source.feed(), tally=PRODUCT, on_bad_line=QUARANTINE
    )
    corrected_rows = [
        (START_EPOCH_SECONDS, 1, "b", 2, 2),
        (START_EPOCH_SECONDS, 2, "a", 1, 0),
        (START_EPOCH_SECONDS, 3, None, 1, 0),
    ]
    for _ in range(2):
        assert to_multiset(recover_quarantine(spark, output_dir)) == to_multiset(
            [*corrected_rows, (START_EPOCH_SECONDS + 1, 1, "a", 1, 0)]
        )
    assert spark.read.parquet(f"{output_dir}/corrected_rankings").count() == len(
        corrected_rows
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/still_quarantined").select("raw_line")
    ) == [("}",)]
