"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.session import runs_locally
from tallyhouse.storage.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    A local session falls back to a temporary directory. On a cluster that would not be shared
    between nodes, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not runs_locally(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused location under the checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so join planning has accurate size statistics."""
    return new_scratch_dir(frame.sparkSession, "table").replace(frame)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    exprs = (expr.alias(name) for name, expr in aggregates.items())
    return materialize(frame.observe(observation, *exprs)), observation.get
