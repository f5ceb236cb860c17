"""Each stream is interrupted after writing a batch's output but before the checkpoint commit, then restarted."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.memos import CHANGES_SCHEMA, CHANGES, timestamp_at_hour
from undertone import Analyzer, load_index, load_model
from undertone.sources.tables import create_small_table
from undertone.streaming import feeds, monitoring
from undertone.streaming.feeds import REQUEST_SCHEMA, read_feed


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends one Parquet file per batch to a feed and returns it as a streaming DataFrame."""

    def write_batches(feed_name: str, schema: str, *batches: list[tuple]):
        feed_dir = tmp_path / feed_name
        feed_dir.mkdir(exist_ok=True)
        for file_number, rows in enumerate(batches, len(list(feed_dir.iterdir())) + 1):
            pq.write_table(
                create_small_table(spark, rows, schema).toArrow(),
                feed_dir / f"{file_number}.parquet",
            )
            os.utime(feed_dir / f"{file_number}.parquet", (file_number, file_number))
        return read_feed(spark, feed_dir, schema, files_per_batch=1)

    return write_batches


@pytest.fixture
def run_with_a_stop(monkeypatch):
    def fail_and_restart(module, start_query) -> None:
        def start_failing_query(stream, path, process, interval):
            def process_and_fail(batch_df, batch_id):
                process(batch_df, batch_id)
                raise InterruptedError("stopped for the test")

            return feeds.start_batches(stream, path, process_and_fail, interval)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(module, "start_batches", start_failing_query)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def make_request(
    request_id: int,
    text: str | None,
    top_n: int | None = 1,
    at: float = 0,
    delay: float = 0,
) -> tuple:
    return request_id, text, top_n, timestamp_at_hour(at), timestamp_at_hour(at + delay)


def test_late_changes_update_drift_for_their_event_date(
    spark, memo_model, land, run_with_a_stop, tmp_path
):
    late_changes = [
        (12, 5, "upsert", "novelty", timestamp_at_hour(23.9)),
        (13, 5, "upsert", None, timestamp_at_hour(48)),
    ]
    changes_df = land("changes", CHANGES_SCHEMA, CHANGES, CHANGES + late_changes)
    run_with_a_stop(
        monitoring,
        lambda: monitoring.track_vocabulary_drift(changes_df, memo_model, tmp_path),
    )
    expected_metrics = [(5, 14, 13, 11, 13 / 14), (1, 2, 0, 0, 0.0), (1, 0, 0, 0, None)]
    expected_rows = [
        (timestamp_at_hour(24 * day).date(), *metrics)
        for day, metrics in enumerate(expected_metrics)
    ]
    assert_rows_equal(monitoring.read_daily_report(spark, tmp_path), expected_rows)


def test_query_trends_deduplicate_requests_and_quarantine_late_arrivals(
    spark, land, run_with_a_stop, tmp_path
):
    first_batch = [
        make_request(1, "cats cat dog"),
        make_request(2, "dog", at=23, delay=24),
        make_request(3, "eel", delay=24.01),
    ]
    requests_df = land(
        "requests",
        REQUEST_SCHEMA,
        first_batch,
        [*first_batch, make_request(4, "ant", at=1), make_request(5, "eel", at=24)],
    )
    run_with_a_stop(
        monitoring,
        lambda: monitoring.track_query_trends(
            requests_df, Analyzer(()), tmp_path, top=2
        ),
    )
    expected_rows = [
        (timestamp_at_hour(0).date(), 1, "dog", 2),
        (timestamp_at_hour(0).date(), 2, "ant", 1),
        (timestamp_at_hour(24).date(), 1, "eel", 1),
    ]
    assert_rows_equal(monitoring.read_daily_report(spark, tmp_path), expected_rows)
    assert collect_sorted_rows(
        monitoring.open_late_request_log(spark, tmp_path).read().select("request_id")
    ) == [(3,)]


def test_empty_feed_produces_empty_tables(spark, land, tmp_path):
    monitoring.track_query_trends(
        land("requests", REQUEST_SCHEMA), Analyzer(()), tmp_path
    ).awaitTermination()
    assert monitoring.read_daily_report(spark, tmp_path).count() == 0
    assert monitoring.open_late_request_log(spark, tmp_path).read().count() == 0
