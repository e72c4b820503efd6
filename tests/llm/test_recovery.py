"""Results must not change when shuffle output is lost and has to be recomputed."""

import time
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tallyhouse.llm import queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_output(spark, interval_seconds: float):
    """Unregister all shuffle output up to three times; a fourth loss could make Spark abort the stage."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def unregister_shuffle_output():
        for _ in range(3):
            if not stop_event.wait(interval_seconds):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.near_duplicate_components,
        queries.shard_manifest,
        queries.deduplicated_lines,
        queries.document_languages,
        queries.nearest_embeddings,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    start_time = time.monotonic()
    expected = query(spark, str(sample_dir)).toArrow()
    with losing_shuffle_output(spark, (time.monotonic() - start_time) / 4):
        assert_same_rows(query(spark, str(sample_dir)).toArrow(), expected)
