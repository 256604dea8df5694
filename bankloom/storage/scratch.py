"""Working space that every executor can reach, for results that must outlive any one of them."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from bankloom.session import changed_settings
from bankloom.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folders that `materialize` has made during the innermost call of a `self_cleaning` function.
_STEPS: ContextVar[list[str]] = ContextVar("steps")


def is_local_mode(spark: SparkSession) -> bool:
    """Tell whether tasks run inside the application's own JVM rather than on a cluster."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a folder that nothing has used yet, beneath the session's `spark.checkpoint.dir`.

    Only a session in a single process may go without that setting; it gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    application = spark.sparkContext.applicationId
    return (
        f"{root.rstrip('/')}/bankloom-{application}/{purpose}_{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Compute a frame once, keep it as Parquet in the shared folder, and go on from there.

    This cuts the lineage and survives the loss of executors. Unlike a checkpoint, the result can
    be read column by column and has a known size, from which Spark decides whether to broadcast it.
    Unless the session says otherwise, Spark frees the step's shuffle files once it is written.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    is_decided = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    with changed_settings(spark, {} if is_decided else {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(folder)
    _STEPS.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def self_cleaning(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store its result, and then remove the steps that it stored on the way."""

    @wraps(compute)
    def compute_and_clean(*arguments, **options) -> DataFrame:
        token = _STEPS.set(steps := [])
        try:
            rows = compute(*arguments, **options)
        finally:
            _STEPS.reset(token)
        result = materialize(rows, compute.__name__.strip("_"))
        for folder in steps:
            filesystem.delete_folder(result.sparkSession, folder)
        return result

    return compute_and_clean
