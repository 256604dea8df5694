"""Check that job results are unchanged when shuffle files are lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from bankloom.jobs import sql
from bankloom.jobs.catalog import JOBS
from tests.comparing import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSSES = 3


@contextmanager
def losing_shuffle_files(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(EXECUTOR_LOSSES):
            if not stop_event.wait(timeout=1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", ["similar_bank_names", "resolve_institutions"])
def test_shuffle_file_loss_does_not_change_results(spark, awkward_dir, job):
    with losing_shuffle_files(spark):
        assert_matches_sql(
            JOBS[job](spark, awkward_dir), sql.load_statement(job), awkward_dir
        )
