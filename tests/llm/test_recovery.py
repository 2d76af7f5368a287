"""Check that results are unchanged when shuffle outputs are lost mid-job, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from shoptrail.llm import queries
from tests.support import job_name


@contextmanager
def losing_shuffles(spark, every_s: float):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(every_s):
            tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


QUERIES_WITH_SHUFFLES = [
    queries.simhash_groups,
    queries.token_export,
    queries.line_dedup_report,
    queries.packing_plan,
    queries.nearest_embeddings,
]


@pytest.mark.exhaustive
@pytest.mark.parametrize("query", QUERIES_WITH_SHUFFLES, ids=job_name)
def test_results_unchanged_after_shuffle_output_loss(spark, sample_corpus, query):
    with losing_shuffles(spark, every_s=1.3):
        recovered_rows = query(spark, sample_corpus).collect()
    assert sorted(recovered_rows) == sorted(query(spark, sample_corpus).collect())
