"""Fault injection helpers that simulate losing the node holding shuffle files and cached blocks."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


def simulate_node_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and mark the only worker's shuffle output as lost in the scheduler."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)
    java_context.sc().dagScheduler().workerRemoved(
        "worker", block_manager.blockManagerId().host(), "test"
    )


@contextmanager
def losing_machines(spark: SparkSession, every_jobs: int = 3) -> Iterator[None]:
    """Simulate a node loss each time `every_jobs` more Spark jobs have started in this context."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    stop_event = Event()

    def inject_failures(last_job_count: int) -> int:
        failure_count = 0
        while not stop_event.wait(0.01):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + every_jobs:
                simulate_node_loss(spark)
                last_job_count = job_count
                failure_count = failure_count + 1
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0, "The job ended before any loss."
