"""Atomic, write-once outputs and snapshots."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.errors import StorageError
from ledgerwing.sources.files import Location

Result = TypeVar("Result")

SUCCESS_MARKER = "_SUCCESS"
_SNAPSHOT_NAME_PATTERN = re.compile(r"edition-(\d{6})-([0-9a-f]+)")
_MAX_CONCURRENT_JOBS = 8


def is_published(destination: Location) -> bool:
    """Return whether a completed output exists. Raise if the path has no success marker but exists."""
    if (destination / SUCCESS_MARKER).exists():
        return True
    if destination.exists():
        raise StorageError(f"{destination.path} exists but is not a finished output")
    return False


def publish(
    rows: DataFrame, destination: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write the rows to a Parquet directory, unless a previous run already published it.

    Data is written to a hidden staging directory next to the destination and then renamed, so an
    interrupted job never exposes partial output to readers or reruns.
    """
    if is_published(destination):
        return
    staging = destination.parent / f"_staging-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(staging.path, partitionBy=list(partition_by) or None)
        (staging / SUCCESS_MARKER).touch()
        staging.rename(destination)
    except Exception:
        staging.delete()
        raise


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def open_snapshot(
    target: Location, input_paths: Sequence[str], settings: str = ""
) -> Location:
    """Return the snapshot directory under ``target`` for these input files and settings.

    A rerun reuses the previous run's directory and only has to write the missing outputs. A changed
    input file or setting starts a new snapshot, so results are never stale or mixed.
    """
    fingerprint = f"{_fingerprint_files(target.spark, input_paths)} {settings}"
    digest = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
    version = 1
    if snapshots := _list_snapshots(target):
        latest_version, latest_digest = _SNAPSHOT_NAME_PATTERN.fullmatch(
            snapshots[-1]
        ).groups()
        version = int(latest_version) + (latest_digest != digest)
    return target / f"edition-{version:06d}-{digest}"


def commit_snapshot(snapshot: Location) -> None:
    """Mark a snapshot as complete, making it the current one for readers."""
    (snapshot / SUCCESS_MARKER).touch()


def find_uncommitted_snapshot(target: Location) -> Location | None:
    """Return the latest snapshot under ``target`` if it is uncommitted, otherwise ``None``."""
    latest = [target / name for name in _list_snapshots(target)[-1:]]
    return next(
        (snapshot for snapshot in latest if not (snapshot / SUCCESS_MARKER).exists()),
        None,
    )


def get_current_snapshot(spark: SparkSession, target: str) -> str:
    """Return the path of the latest committed snapshot under ``target``."""
    root = Location(spark, target)
    for name in reversed(_list_snapshots(root)):
        if (root / name / SUCCESS_MARKER).exists():
            return (root / name).path
    raise StorageError(f"{target} holds no complete edition")


def _list_snapshots(target: Location) -> list[str]:
    return [name for name in target.names() if _SNAPSHOT_NAME_PATTERN.fullmatch(name)]


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
