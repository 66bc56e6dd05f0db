"""Tests for the streaming jobs' console, sink and quarantine output. The malformed lines are synthetic."""

import io
import json
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from reviewtally.operators.tallies import BRAND, COMMENT_ID, PRODUCT
from reviewtally.plans.feed.messages import format_batch_message
from reviewtally.plans.rankings.batches import sink_console_preview
from reviewtally.sinks.tables import quarantine
from reviewtally.sources.streams import open_feed
from reviewtally.streaming.alerts import board_changes, first_seen, repeats
from reviewtally.streaming.leaderboards import live, recorded, viewer
from reviewtally.streaming.leaderboards.publishing import (
    QUARANTINE,
    Leaderboard,
    start_leaderboard,
)
from reviewtally.streaming.runner import (
    AVAILABLE_NOW,
    FolderInUseError,
    stop_gracefully,
)
from reviewtally.streaming.serving import archive, review_store
from reviewtally.streaming.trends import event_time
from tests.support import (
    START_EPOCH_SECONDS,
    Inbox,
    to_multiset,
    list_data_files,
    run_reference_sql,
    make_feed_rows,
    delete_last_commit,
    make_review_rows,
    make_reviews_df,
    collect_tuples,
    write_data_dir,
)


def make_title_lines(offset: float, *titles: str) -> list[tuple[float, str]]:
    return [(offset, json.dumps({"reference_name": title})) for title in titles]


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(inbox, output):
    """Return a helper that writes input lines and runs a job until all available data is processed."""

    def write_and_process(start_query, lines, *args, **kwargs):
        if lines:
            inbox.deliver(make_feed_rows(lines))
        query = start_query(
            inbox.feed(), output, *args, interval=AVAILABLE_NOW, **kwargs
        )
        query.awaitTermination()
        return query

    return write_and_process


def test_viewer_receives_each_second_once_with_end_marker_even_if_empty(
    spark, run, output
):
    viewer_output = io.StringIO(newline="")
    run(
        viewer.start_viewer_feed,
        make_title_lines(0, "Lenovo A", "联想 B", "Dell C")
        + make_title_lines(2, "Dell C", "HP D"),
        viewer_output,
    )
    run(
        viewer.start_viewer_feed,
        make_title_lines(2.5, "Dell C", "Other E")
        + make_title_lines(0.5, "too late")
        + [(3, "}")],
        viewer_output,
    )
    assert (
        viewer_output.getvalue()
        == "(联想,2)\r\n(戴尔,1)\r\n\r\n\r\n(戴尔,2)\r\n(其他,1)\r\n(惠普,1)\r\n\r\n"
    )
    reasons_df = quarantine(spark, output).read().select("line_id", "reason")
    assert to_multiset(reasons_df) == to_multiset(
        [(2, viewer.SECOND_ALREADY_SENT), (3, "malformed")]
    )


def test_stored_reviews_are_previewed_in_daily_batches(spark, tmp_path, capsys):
    reviews = [
        {"time_stamp": 86_400 * (title == "e"), "reference_name": title}
        for title in "dcbbae"
    ]
    sink_console_preview(
        spark, write_data_dir(tmp_path, stored_reviews=make_review_rows(reviews))
    )
    assert capsys.readouterr().out == "batch 0\n(b,2)\n(a,1)\n(c,1)\nbatch 1\n(e,1)\n"


def test_full_day_of_batches_is_written_to_one_directory_and_previewed_in_order(
    spark, run, output, tmp_path, capsys
):
    run(
        start_leaderboard,
        [line for second in range(86_400) for line in make_title_lines(second, "a")],
        PRODUCT,
    )
    assert capsys.readouterr().out == "".join(
        f"batch {START_EPOCH_SECONDS + second}\n(a,1)\n" for second in range(86_400)
    )
    assert len(list((tmp_path / "output" / "product_counts").iterdir())) == 1
    assert Leaderboard(spark, output, PRODUCT).read().count() == 86_400


def test_preview_prints_top_rows_of_published_ranking(spark, run, output, capsys):
    run(
        start_leaderboard,
        make_title_lines(0, "d", "c", "b", "b", "a", None) + make_title_lines(1, None),
        PRODUCT,
    )
    assert (
        capsys.readouterr().out
        == f"batch {START_EPOCH_SECONDS}\n(b,2)\n(a,1)\n(c,1)\nbatch {START_EPOCH_SECONDS + 1}\n(null,1)\n"
    )
    published_df = Leaderboard(spark, output, PRODUCT).read().orderBy("batch_id", "pos")
    assert (
        "".join(row.rank_line for row in published_df.collect())
        == "(b,2)(a,1)(c,1)(d,1)(null,1)(null,1)"
    )


def test_brand_preview_has_nine_rows_and_no_end_marker(run, capsys):
    all_brands = (
        "lenovo dell asus hp 小米 acer apple huawei samsung hasee other".split()
    )
    run(
        start_leaderboard,
        make_title_lines(0, *all_brands) + make_title_lines(1, "hp"),
        BRAND,
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == 12 and stdout_lines[-2:] == [
        f"batch {START_EPOCH_SECONDS + 1}",
        "(惠普,1)",
    ]


def test_comment_preview_has_ten_rows_and_table_has_all_rows(
    spark, run, output, capsys
):
    run(
        start_leaderboard,
        [(0, f'{{"comment_id": {comment_id}}}') for comment_id in range(25)],
        COMMENT_ID,
    )
    assert len(capsys.readouterr().out.splitlines()) == 11
    assert Leaderboard(spark, output, COMMENT_ID).read().count() == 25


def test_batch_seconds_groups_multiple_seconds_into_one_batch(spark, run, output):
    run(
        start_leaderboard,
        make_title_lines(0, "a")
        + make_title_lines(4.9, "a")
        + make_title_lines(5, "a"),
        PRODUCT,
        batch_seconds=5,
    )
    published_df = Leaderboard(spark, output, PRODUCT).read().select("batch_id", "n")
    assert to_multiset(published_df) == to_multiset(
        [(START_EPOCH_SECONDS // 5, 2), (START_EPOCH_SECONDS // 5 + 1, 1)]
    )


def test_bad_line_fails_job_before_publishing_its_micro_batch_by_default(
    spark, run, output
):
    run(start_leaderboard, make_title_lines(0, "hp"), BRAND)
    with pytest.raises(StreamingQueryException, match="null_title: line 1"):
        run(start_leaderboard, make_title_lines(1, "dell", None), BRAND)
    assert collect_tuples(
        Leaderboard(spark, output, BRAND).counts().select("brand")
    ) == [("惠普",)]

    run(start_leaderboard, [], BRAND, on_bad_line=QUARANTINE)
    assert to_multiset(
        Leaderboard(spark, output, BRAND).counts().select("brand")
    ) == to_multiset([("惠普",), ("戴尔",)])


def test_quarantine_stores_each_bad_line_with_its_reason(spark, run, output):
    reason_by_line = {
        "{": "malformed",
        '{"reference_name": 7}': "not_a_string",
        "{}": "null_title",
    }
    run(
        start_leaderboard,
        [(0, line) for line in reason_by_line],
        BRAND,
        on_bad_line=QUARANTINE,
    )
    assert to_multiset(
        quarantine(spark, output).read().select("raw_line", "reason")
    ) == to_multiset(reason_by_line.items())


@pytest.mark.parametrize("settings", [{"on_bad_line": "ignore"}, {"batch_seconds": 0}])
def test_rejects_invalid_settings(inbox, output, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        start_leaderboard(inbox.feed(), output, PRODUCT, **settings)


def test_rejects_output_directory_reuse_with_different_job_or_batch_duration(run):
    run(start_leaderboard, make_title_lines(0, "hp"), BRAND)
    for start_query, *args in [
        (start_leaderboard, PRODUCT),
        (start_leaderboard, BRAND, 5),
        (archive.start_archive,),
    ]:
        with pytest.raises(FolderInUseError, match="by=brand,batch_seconds=1"):
            run(start_query, [], *args)


def test_sinks_receive_same_ranking_in_order_without_data_loss_after_failure(
    spark, run, output
):
    def failing_sink(_ranking_df, _revision):
        raise ConnectionError("viewer went away")

    run(start_leaderboard, make_title_lines(0, "a"), PRODUCT, sinks=[])
    with pytest.raises(StreamingQueryException, match="viewer went away"):
        run(
            start_leaderboard, make_title_lines(0.5, "a"), PRODUCT, sinks=[failing_sink]
        )

    sink_calls = []
    sinks = [
        lambda ranking_df, _, name=name: sink_calls.append(
            (name, collect_tuples(ranking_df))
        )
        for name in ("first", "second")
    ]
    run(start_leaderboard, [], PRODUCT, sinks=sinks)
    published_rows = collect_tuples(Leaderboard(spark, output, PRODUCT).read())
    assert published_rows == [(START_EPOCH_SECONDS, 1, "a", 2, "(a,2)")]
    assert sink_calls == [("first", published_rows), ("second", published_rows)]


def test_published_ranking_is_recomputed_identically_after_cache_eviction(spark, run):
    received_rows = []
    sinks = [
        lambda *_: spark.catalog.clearCache(),
        lambda ranking_df, _: received_rows.extend(
            collect_tuples(ranking_df.select("rank_line"))
        ),
    ]
    run(start_leaderboard, make_title_lines(0, "a"), PRODUCT, sinks=sinks)
    run(start_leaderboard, make_title_lines(0.5, "a"), PRODUCT, sinks=sinks)
    assert received_rows == [("(a,1)",), ("(a,2)",)]


def test_resumed_job_reads_only_new_lines_and_rewrites_only_affected_batches(
    spark, run, tmp_path
):
    table_path = tmp_path / "output" / "product_counts"
    run(
        start_leaderboard,
        make_title_lines(0, "a", "b") + make_title_lines(1, "a"),
        PRODUCT,
    )
    first_run_files = list_data_files(table_path)
    resumed_query = run(start_leaderboard, make_title_lines(1.5, "a"), PRODUCT)
    assert [progress["numInputRows"] for progress in resumed_query.recentProgress] == [
        1
    ]
    assert first_run_files < list_data_files(table_path)
    rewritten_df = spark.read.parquet(
        *(
            str(table_path / name)
            for name in list_data_files(table_path) - first_run_files
        )
    )
    assert collect_tuples(rewritten_df.select("batch_id", "n")) == [
        (START_EPOCH_SECONDS + 1, 2)
    ]

    all_files = list_data_files(table_path)
    run(start_leaderboard, [], PRODUCT)
    assert list_data_files(table_path) == all_files


def test_plain_text_lines_are_batched_by_processing_time(spark, tmp_path, output):
    (tmp_path / "feed.jsonl").write_text(
        '{"reference_name": "hp"}\n{"reference_name": "惠普"}\n', encoding="utf-8"
    )
    start_time = int(time.time())
    feed_df = open_feed(spark, str(tmp_path / "feed.jsonl"), "text")
    start_leaderboard(feed_df, output, BRAND, interval=AVAILABLE_NOW).awaitTermination()
    [row] = Leaderboard(spark, output, BRAND).counts().collect()
    assert (row.brand, row.n) == (
        "惠普",
        2,
    ) and start_time <= row.batch_id <= time.time()


@pytest.fixture
def text_feed(spark, tmp_path):
    """Return a stream over eight text files whose lines all have the same comment id."""
    (tmp_path / "lines").mkdir()
    for file_index in range(8):
        (tmp_path / "lines" / f"{file_index}.jsonl").write_text(
            '{"comment_id": 7}\n' * 50
        )
    return open_feed(spark, str(tmp_path / "lines"), "text")


def test_text_micro_batch_is_archived_by_multiple_tasks(
    spark, text_feed, output, tmp_path
):
    archive.start_archive(text_feed, output, interval=AVAILABLE_NOW).awaitTermination()
    assert len(list_data_files(tmp_path / "output" / "archive")) > 1
    assert (
        archive.archive(spark, output).read().select("line_id").distinct().count()
        == 400
    )


def test_text_line_ids_in_alerts_are_stable_across_micro_batch_replay(
    spark, text_feed, output, tmp_path
):
    def run_and_collect_alerts() -> list[tuple]:
        repeats.start_repeat_alerts(
            text_feed, output, interval=AVAILABLE_NOW
        ).awaitTermination()
        return sorted(
            collect_tuples(
                repeats.repeat_alerts(spark, output)
                .read()
                .select("previous_line_id", "line_id")
            )
        )

    first_run_alerts = run_and_collect_alerts()
    assert len(first_run_alerts) == 399 and all(
        previous_line_id < line_id for previous_line_id, line_id in first_run_alerts
    )
    delete_last_commit(tmp_path / "output")
    assert run_and_collect_alerts() == first_run_alerts


def test_socket_feed_schema_matches_recorded_feed(spark, inbox):
    # Defining the source does not open a connection.
    assert open_feed(spark, "feed.invalid:9999", "socket").dtypes == inbox.feed().dtypes


def test_graceful_stop_waits_for_in_flight_micro_batch(spark, inbox, output):
    batch_started = threading.Event()

    def rank_with_delay(batch_df):
        batch_started.set()
        time.sleep(1)
        return live.rank_trigger(batch_df, BRAND)

    inbox.deliver(
        make_feed_rows(make_title_lines(0, "hp") + make_title_lines(50, "hp", "dell"))
    )
    query = live.start_micro_batches(inbox.feed(), output, rank_with_delay)
    assert batch_started.wait(60)
    stop_gracefully(query)
    assert not query.isActive and query.exception() is None
    assert to_multiset(spark.read.parquet(f"{output}/results")) == to_multiset(
        [("惠普", 2, 1, 0), ("戴尔", 1, 2, 0)]
    )


def test_two_line_feed_is_replayed_in_two_micro_batches(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, feed_lines=make_feed_rows(make_title_lines(0, "a", "a"))
    )
    assert collect_tuples(live.stream_micro_batch(spark, data_dir)) == [("a", 2, 2, 1)]


def test_single_file_feed_is_split_into_micro_batches(spark, tmp_path):
    stream_input = Inbox(spark, tmp_path)
    stream_input.deliver(make_feed_rows(make_title_lines(0, "a", "a", "a")))
    (stream_input.folder / "0.parquet").rename(tmp_path / "feed_lines.parquet")
    assert collect_tuples(live.stream_micro_batch(spark, str(tmp_path))) == [
        ("a", 3, 2, 1)
    ]


def totals(job, data_dir: str, key: str):
    return to_multiset(
        run_reference_sql(job, data_dir).group_by(key).aggregate([("n", "sum")])
    )


def test_micro_batch_totals_include_every_valid_line(spark, awkward_dir):
    result_df = live.stream_micro_batch(spark, awkward_dir)
    expected = totals(recorded.product_leaderboard_job, awkward_dir, "reference_name")
    assert to_multiset(result_df.select("reference_name", "total_n")) == expected
    assert result_df.filter(
        "NOT n_batches BETWEEN 1 AND total_n OR best_pos < 1"
    ).isEmpty()


def test_viewer_receives_a_message_for_every_second_of_recorded_feed(
    spark, awkward_dir
):
    viewer_output = io.StringIO(newline="")
    traffic_df = viewer.live_socket_leaderboard(spark, awkward_dir, viewer_output)
    messages = sorted(
        collect_tuples(run_reference_sql(format_batch_message, awkward_dir))
    )
    assert viewer_output.getvalue() == "".join(text for _, text in messages)
    assert to_multiset(traffic_df.select("batch_id", "n_bytes")) == to_multiset(
        (batch_id, len(text.encode())) for batch_id, text in messages
    )


def test_archive_can_be_replayed_into_a_job(spark, run, output, tmp_path):
    run(
        archive.start_archive,
        [*make_title_lines(0, "hp"), (1, ""), *make_title_lines(1, "hp")],
    )
    feed_df = open_feed(spark, archive.archive(spark, output).path)
    replay_output_dir = str(tmp_path / "replayed")
    start_leaderboard(
        feed_df,
        replay_output_dir,
        BRAND,
        on_bad_line=QUARANTINE,
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    assert to_multiset(
        Leaderboard(spark, replay_output_dir, BRAND).counts().select("batch_id")
    ) == to_multiset([(START_EPOCH_SECONDS,), (START_EPOCH_SECONDS + 1,)])


def test_watermark_uses_only_earlier_seconds_and_late_lines_are_stored(
    spark, run, output
):
    def make_timestamp_lines(offset, *timestamps):
        return [(offset, f'{{"time_stamp": {timestamp}}}') for timestamp in timestamps]

    run(event_time.start_event_time_counts, make_timestamp_lines(0, 500_000, 2**31 - 1))
    run(
        event_time.start_event_time_counts,
        make_timestamp_lines(0.5, 1)
        + make_timestamp_lines(1, 500_000 - 86_400, 500_000 - 86_401),
    )
    assert collect_tuples(
        event_time.late_lines(spark, output).read().select("raw_line")
    ) == [('{"time_stamp": 413599}',)]


def test_line_is_reclassified_as_late_after_out_of_order_delivery(spark, run, output):
    run(event_time.start_event_time_counts, [(1_000, '{"time_stamp": 1}')])
    run(event_time.start_event_time_counts, [(0, '{"time_stamp": 500000}')])
    assert collect_tuples(
        event_time.late_lines(spark, output).read().select("line_id", "time_stamp")
    ) == [(0, 1)]
    assert to_multiset(
        event_time.daily_counts(spark, output).read().drop("review_day")
    ) == to_multiset([(0, 1), (1, 0)])


def test_comment_is_emitted_once_despite_out_of_order_duplicates(spark, run, output):
    for second in (1_000, 0, 500):
        run(first_seen.start_first_comments, [(second, '{"comment_id": 7}')])
    comments = first_seen.first_comments(spark, output)
    assert collect_tuples(comments.announced().select("batch_id")) == [
        (START_EPOCH_SECONDS + 1_000,)
    ]
    assert collect_tuples(comments.earliest().select("batch_id")) == [
        (START_EPOCH_SECONDS,)
    ]


def test_rank_changes_are_sent_once_and_only_after_batch_closes(spark, run, output):
    sent_table = board_changes.sent_changes(spark, output)
    run(board_changes.start_board_changes, make_title_lines(0, "a"))
    assert collect_tuples(sent_table.read()) == []
    run(
        board_changes.start_board_changes,
        make_title_lines(0.5, "b", "b") + make_title_lines(3, "a"),
    )
    initial_changes = [
        (START_EPOCH_SECONDS, "b", None, 1, "entered"),
        (START_EPOCH_SECONDS, "a", None, 2, "entered"),
    ]
    assert to_multiset(sent_table.read()) == to_multiset(initial_changes)

    # Two lines arrive late for the closed batch. They count toward it, but the viewer's next changes are relative to the ranking already sent.
    run(
        board_changes.start_board_changes,
        make_title_lines(0.7, "a", "a") + make_title_lines(4, "a"),
    )
    assert to_multiset(sent_table.read()) == to_multiset(
        [
            *initial_changes,
            (START_EPOCH_SECONDS + 3, "a", 2, 1, "up"),
            (START_EPOCH_SECONDS + 3, "b", 1, None, "left"),
        ]
    )
    restated_changes = [
        (START_EPOCH_SECONDS, "a", None, 1, "entered"),
        (START_EPOCH_SECONDS, "b", None, 2, "entered"),
        (START_EPOCH_SECONDS + 3, "b", 2, None, "left"),
    ]
    assert to_multiset(board_changes.all_changes(spark, output).read()) == to_multiset(
        restated_changes
    )


def test_store_quarantines_lines_without_an_id_and_ignores_redelivery(
    spark, run, output
):
    history_df = make_reviews_df(
        spark, [{"object_id": "a", "reference_name": "old", "time_stamp": 1}]
    )
    lines = [
        (0, "}"),
        (0, '{"_id": "a"}'),
        (2, '{"_id": {"$oid": "a"}}'),
        (1, '{_id: {$oid: "a"}, time_stamp: 5}'),
    ]
    run(review_store.start_review_store, lines, history_df)
    assert to_multiset(
        quarantine(spark, output).read().select("reason")
    ) == to_multiset([("malformed",), ("no_object_id",)])
    run(review_store.start_review_store, lines, history_df)
    assert collect_tuples(review_store.read_store(spark, output)) == [
        ("a", None, None, "updated")
    ]
