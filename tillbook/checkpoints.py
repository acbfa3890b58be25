"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

CheckpointFn = Callable[[DataFrame], DataFrame]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_columnar(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` as Parquet files that are deleted when the application exits.

    Prefer this to ``materialize`` for large DataFrames that are read several times:
    the files are much smaller and support column pruning.
    """
    return _checkpoint_to_parquet(
        frame, _get_checkpoint_path(frame.sparkSession).folder_until_exit()
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function for iterative algorithms. Its files are deleted when the context exits.

    Results are written as Parquet so the optimizer sees their actual size. A native checkpoint
    inherits a size estimate, and estimates compound across the joins of successive iterations.
    """
    with _get_checkpoint_path(spark).temporary_folder() as temp_dir:
        yield lambda frame: _checkpoint_to_parquet(frame, temp_dir)


def _get_checkpoint_path(spark: SparkSession) -> SharedPath:
    return SharedPath(spark, get_checkpoint_dir(spark))


def _checkpoint_to_parquet(frame: DataFrame, checkpoint_dir: SharedPath) -> DataFrame:
    path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measured(
    store: CheckpointFn, frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` with ``store`` and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = store(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get
