import os
import signal
import threading
import time
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from reviewtally import catalog
from reviewtally.cli import main
from reviewtally.operators.tallies import BRAND
from reviewtally.plans.feed.messages import format_batch_message
from reviewtally.sinks.tables import quarantine
from reviewtally.streaming.alerts import first_seen
from reviewtally.streaming.leaderboards.publishing import Leaderboard
from tests.support import (
    assert_matches_reference_sql,
    run_reference_sql,
    read_stored_rows,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("reviewtally.cli.build_session", lambda master: spark)


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog.discover_jobs())


def test_export_is_valid_input_for_import_and_leaderboard(
    spark, awkward_dir, tmp_path, capsys
):
    source_path = f"{awkward_dir}/stored_reviews.parquet"
    lines_dir = str(tmp_path / "lines")
    leaderboard_dir = str(tmp_path / "board")
    main(
        [
            "export",
            "--source",
            source_path,
            "--option",
            "mergeSchema=false",
            "--output",
            str(tmp_path),
        ]
    )
    main(["import", "--source", lines_dir, "--output", str(tmp_path / "data")])
    reviews = read_stored_rows(awkward_dir)
    assert capsys.readouterr().out == f"{lines_dir}\n{len(reviews)} reviews\n"

    options = [
        "--format",
        "text",
        "--batch-seconds",
        "60",
        "--on-bad-line",
        "quarantine",
        "--drain",
    ]
    main(
        [
            "leaderboard",
            "brand",
            "--source",
            lines_dir,
            "--output",
            leaderboard_dir,
            *options,
        ]
    )
    null_title_count = sum(review["reference_name"] is None for review in reviews)
    assert quarantine(spark, leaderboard_dir).read().count() == null_title_count
    assert (
        Leaderboard(spark, leaderboard_dir, BRAND)
        .counts()
        .groupBy()
        .sum("n")
        .first()[0]
        == len(reviews) - null_title_count
    )


def test_sends_each_completed_batch_to_viewer_address(
    awkward_dir, tmp_path, monkeypatch
):
    received_path = tmp_path / "received.txt"
    addresses = []

    def create_fake_connection(address):
        addresses.append(address)
        return nullcontext(SimpleNamespace(makefile=received_path.open))

    monkeypatch.setattr(
        "reviewtally.cli.socket",
        SimpleNamespace(create_connection=create_fake_connection),
    )
    feed_path = f"{awkward_dir}/feed_lines.parquet"
    main(
        [
            "viewer",
            "--source",
            feed_path,
            "--output",
            str(tmp_path),
            "--send-to",
            "viewer.invalid:9090",
            "--drain",
        ]
    )
    *completed_messages, _ = (
        run_reference_sql(format_batch_message, awkward_dir)
        .sort_by("batch_id")["message"]
        .to_pylist()
    )
    assert addresses == [("viewer.invalid", 9090)]
    assert received_path.read_bytes().decode() == "".join(completed_messages) != ""


def test_malformed_line_exits_with_two_line_error(awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "leaderboard",
                "product",
                "--source",
                f"{awkward_dir}/feed_lines.parquet",
                "--output",
                str(tmp_path),
            ]
        )
    _, error_detail = capsys.readouterr().err.splitlines()
    assert error_detail.startswith("malformed: line") and error_detail.endswith("'}'")


def test_stream_runs_until_sigterm(spark, awkward_dir, tmp_path):
    def terminate_after_first_trigger():
        while not any(query.lastProgress for query in spark.streams.active):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_trigger, daemon=True).start()
    input_args = [
        "--source",
        f"{awkward_dir}/feed_lines.parquet",
        "--history",
        f"{awkward_dir}/stored_reviews.parquet",
    ]
    main(["stream", "new-products", *input_args, "--output", str(tmp_path)])
    assert not spark.streams.active
    assert_matches_reference_sql(
        first_seen.product_debuts(spark, str(tmp_path)),
        first_seen.stream_new_products,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["stream", "new-products"], "needs --history"),
        (["leaderboard", "colour"], "invalid choice"),
        (["leaderboard", "brand", "--option", "oops"], "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main([*arguments, "--source", "in", "--output", "out"])
    assert complaint in capsys.readouterr().err
