"""Recovery tests for every streaming job, using chunked input, restarts between chunks and a retried trigger."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest

from reviewtally import schemas
from reviewtally.operators.tallies import BRAND, COMMENT_ID, PRODUCT
from reviewtally.sinks.json_lines import export_reviews
from reviewtally.sources.streams import read_dump_stream, read_file_stream
from reviewtally.sources.tables import stored_reviews
from reviewtally.streaming.alerts import board_changes, bursts, first_seen, repeats
from reviewtally.streaming.leaderboards import live, recorded, replay, time_stamps
from reviewtally.streaming.leaderboards.publishing import (
    QUARANTINE,
    Leaderboard,
    start_leaderboard,
)
from reviewtally.streaming.runner import AVAILABLE_NOW
from reviewtally.streaming.serving import (
    archive,
    product_changelog,
    product_totals,
    review_store,
)
from reviewtally.streaming.trends import brands, event_time, products
from tests.awkward_data import TABLES
from tests.support import (
    START_EPOCH_SECONDS,
    Inbox,
    assert_matches_reference_sql,
    to_multiset,
    run_reference_sql,
    delete_last_commit,
    epoch_to_datetime,
)


class Case(NamedTuple):
    job: Callable
    start: Callable
    read: Callable
    needs_history: bool = False


def make_table_reader(table_factory: Callable) -> Callable:
    return lambda spark, output_dir: table_factory(spark, output_dir).read()


def leaderboard(job: Callable, count_spec) -> Case:
    def start_query(feed_df, output_dir, interval):
        return start_leaderboard(
            feed_df,
            output_dir,
            count_spec,
            on_bad_line=QUARANTINE,
            sinks=[],
            interval=interval,
        )

    return Case(
        job,
        start_query,
        lambda spark, output_dir: Leaderboard(spark, output_dir, count_spec).counts(),
    )


RECOVERY_CASES = [
    leaderboard(recorded.product_leaderboard_job, PRODUCT),
    leaderboard(recorded.brand_leaderboard_job, BRAND),
    leaderboard(recorded.comment_id_count_job, COMMENT_ID),
    Case(
        time_stamps.sort_time_stamps,
        time_stamps.start_stamp_sort,
        lambda spark, output_dir: time_stamps.get_sorted_timestamps_table(
            spark, output_dir
        )
        .read()
        .drop("line_id"),
    ),
    Case(
        archive.stream_text_lines,
        archive.start_archive,
        lambda spark, output_dir: archive.compute_archive_volume(
            archive.archive(spark, output_dir).read()
        ),
    ),
    Case(
        product_totals.stream_product_totals_upsert,
        product_totals.start_product_totals,
        make_table_reader(product_totals.product_totals),
    ),
    Case(
        review_store.upsert_feed_into_store,
        review_store.start_review_store,
        review_store.read_store,
        needs_history=True,
    ),
    Case(
        brands.stream_running_brand_totals,
        brands.start_running_totals,
        make_table_reader(brands.standings),
    ),
    Case(
        brands.stream_brand_share_vs_history,
        brands.start_brand_lifts,
        make_table_reader(brands.brand_lifts),
        needs_history=True,
    ),
    Case(
        products.stream_sliding_top_products,
        products.start_sliding_top,
        make_table_reader(products.window_leaders),
    ),
    Case(
        products.stream_decayed_product_scores,
        products.start_decayed_scores,
        products.current_heat,
    ),
    Case(
        event_time.stream_event_time_counts,
        event_time.start_event_time_counts,
        make_table_reader(event_time.daily_counts),
    ),
    Case(
        first_seen.stream_first_seen_comments,
        first_seen.start_first_comments,
        first_seen.passed_comments,
    ),
    Case(
        first_seen.stream_new_products,
        first_seen.start_new_products,
        first_seen.product_debuts,
        needs_history=True,
    ),
    Case(
        repeats.stream_repeat_alerts,
        repeats.start_repeat_alerts,
        lambda spark, output_dir: repeats.repeat_alerts(spark, output_dir)
        .read()
        .drop("batch_id"),
    ),
    Case(
        board_changes.stream_top_product_changes,
        board_changes.start_board_changes,
        make_table_reader(board_changes.all_changes),
    ),
    Case(
        product_changelog.product_count_changelog_job,
        product_changelog.start_product_changelog,
        make_table_reader(product_changelog.changelog),
        needs_history=True,
    ),
]


def make_chunks_with_late_data() -> list[list[dict]]:
    """Return half the feed in arrival order, split mid-second around an empty chunk, then the rest as late data."""
    shuffled = random.Random(5).sample(TABLES["feed_lines"], len(TABLES["feed_lines"]))
    on_time_lines = sorted(
        shuffled[::2], key=lambda line: (line["received_at"], line["line_id"])
    )
    split_index = (
        sum(
            line["received_at"] < epoch_to_datetime(START_EPOCH_SECONDS + 2.1)
            for line in on_time_lines
        )
        + 2
    )
    return [
        on_time_lines[:split_index],
        [],
        on_time_lines[split_index:],
        shuffled[1::2],
    ]


def make_shuffled_chunks(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[:5], shuffled[5:200], shuffled[200:]]


def run_chunks_with_simulated_crash(
    source: Inbox, chunks: list[list[dict]], output_dir, start_query: Callable
) -> None:
    for index, chunk in enumerate(chunks):
        source.deliver(chunk)
        start_query().awaitTermination()
        if index == len(chunks) - 2:
            delete_last_commit(output_dir)
            start_query().awaitTermination()


@pytest.mark.parametrize("case", RECOVERY_CASES, ids=lambda case: case.job.__name__)
def test_result_is_independent_of_chunking_restarts_and_retries(
    spark, awkward_dir, tmp_path, case
):
    source = Inbox(spark, tmp_path)
    output_dir = tmp_path / "output"
    extra_kwargs = (
        {"history": stored_reviews(spark, awkward_dir)} if case.needs_history else {}
    )

    def start_query():
        return case.start(
            source.feed(), str(output_dir), interval=AVAILABLE_NOW, **extra_kwargs
        )

    run_chunks_with_simulated_crash(
        source, make_chunks_with_late_data(), output_dir, start_query
    )
    assert_matches_reference_sql(
        case.read(spark, str(output_dir)), case.job, awkward_dir
    )


def test_late_reviews_merge_separate_sessions(spark, awkward_dir, tmp_path):
    source = Inbox(spark, tmp_path, "stored_reviews")
    output_dir = tmp_path / "output"

    def start_query():
        reviews_df = read_file_stream(spark, str(source.folder), schemas.REVIEWS_SCHEMA)
        return bursts.start_review_sessions(
            reviews_df, str(output_dir), interval=AVAILABLE_NOW
        )

    # Reviews at HH:10 arrive last and bridge the session gap between those at HH:00 and HH:20.
    late_mask = [
        (review.get("time_stamp") or 0) % 3_600 == 600
        for review in TABLES["stored_reviews"]
    ]
    on_time_rows, late_rows = (
        [
            row
            for row, flag in zip(TABLES["stored_reviews"], late_mask)
            if flag == is_late
        ]
        for is_late in (False, True)
    )
    run_chunks_with_simulated_crash(
        source,
        [*make_shuffled_chunks(on_time_rows), late_rows],
        output_dir,
        start_query,
    )
    sessions_df = bursts.review_sessions(spark, str(output_dir)).read()
    assert_matches_reference_sql(
        sessions_df.filter("n >= 5"), bursts.stream_review_bursts, awkward_dir
    )


def test_retried_micro_batch_overwrites_its_own_ranking(spark, awkward_dir, tmp_path):
    source = Inbox(spark, tmp_path)
    output_dir = tmp_path / "output"

    def start_query():
        return live.start_micro_batches(
            source.feed(), str(output_dir), interval=AVAILABLE_NOW
        )

    run_chunks_with_simulated_crash(
        source, make_shuffled_chunks(TABLES["feed_lines"]), output_dir, start_query
    )
    published_df = spark.read.parquet(str(output_dir / "results"))
    expected_by_product = run_reference_sql(
        recorded.product_leaderboard_job, awkward_dir
    ).group_by("reference_name")
    assert to_multiset(published_df.groupBy("reference_name").sum("n")) == to_multiset(
        expected_by_product.aggregate([("n", "sum")])
    )
    assert to_multiset(published_df.filter("pos = 1").select("trigger")) == to_multiset(
        [(0,), (1,), (2,)]
    )


def test_replay_with_one_file_per_trigger_matches_reference_after_retry(
    spark, awkward_dir, tmp_path
):
    export_path = export_reviews(stored_reviews(spark, awkward_dir), str(tmp_path))
    output_dir = tmp_path / "output"
    stream_df = read_dump_stream(spark, export_path, {"maxFilesPerTrigger": "1"})
    query = replay.start_replay(stream_df, str(output_dir), interval=AVAILABLE_NOW)
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    delete_last_commit(output_dir)
    replay.start_replay(
        stream_df, str(output_dir), interval=AVAILABLE_NOW
    ).awaitTermination()
    assert_matches_reference_sql(
        replay.summarize_replay(spark, str(output_dir)),
        replay.replay_collection_job,
        awkward_dir,
    )
