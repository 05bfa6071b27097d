"""Intermediate results, written to the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.errors import StorageError
from ledgerwing.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwing-"))
    return checkpoint_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing to Parquet and reading it back.

    The copy supports column pruning and has a known size, which is checked before any
    broadcast. It is deleted when the application exits.
    """
    materialized_df, scratch_dir = _write_to_new_folder(rows, purpose)
    scratch_dir.delete_on_exit()
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, read_once: bool = False
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on block exit, for long-running applications.

    With ``read_once``, a copy has no benefit, so the DataFrame is yielded unchanged.
    """
    if read_once:
        yield rows
        return
    materialized_df, scratch_dir = _write_to_new_folder(rows, purpose)
    try:
        yield materialized_df
    finally:
        scratch_dir.delete()


def _write_to_new_folder(rows: DataFrame, purpose: str) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    scratch_dir = Location(spark, new_scratch_path(spark, purpose))
    rows.write.parquet(scratch_dir.path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(scratch_dir.path), scratch_dir
