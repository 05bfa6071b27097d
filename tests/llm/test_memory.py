"""Tests that Python workers release unused memory to the operating system."""

import platform
import subprocess
import sys
from pathlib import Path

import pyarrow.compute as pc
from pyspark.sql import functions as F

from ledgerwing.llm import frames
from tests.llm.corpus import documents

RELEASE_MEMORY_SCRIPT = """
import mmap
from pathlib import Path
from ledgerwing.llm.memory import release_memory

def resident():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

blocks = [b"x" * size for size in [50_000] * 2000][::50]
before = resident()
release_memory()
print(before - resident())
"""


def test_releases_free_pages_from_fragmented_heap():
    frames.release_memory()
    if platform.libc_ver()[0] == "glibc":
        repo_root = Path(frames.__file__).parents[2]
        freed_bytes = subprocess.check_output(
            [sys.executable, "-c", RELEASE_MEMORY_SCRIPT], cwd=repo_root
        )
        assert int(freed_bytes) > 50_000_000


def test_apply_in_batches_releases_memory_after_task(spark, monkeypatch, tmp_path):
    marker_file = tmp_path / "released"
    monkeypatch.setattr(frames, "release_memory", lambda: marker_file.touch())
    length_col = frames.apply_in_batches(
        lambda texts: pc.utf8_length(texts), "int", 4, F.col("text")
    )
    rows = (
        documents(spark, [(1, "abc"), (2, "defgh")])
        .coalesce(1)
        .select(length_col)
        .collect()
    )
    assert [row[0] for row in rows] == [3, 5]
    assert marker_file.exists()
