"""Checkpointing, caching and spilling of intermediate results, resilient to executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Small row groups let later scans split a spill evenly, even if the write tasks were skewed. Check
# the row group size from the first row, since a single row can be megabytes.
_SPILL_OPTIONS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}

_tracked_spill_paths: ContextVar[list[str]] = ContextVar("own_spills")


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back to a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="sensorlake-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, truncating its lineage."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def spill(frame: DataFrame, *partition_by: str, tight: bool = False) -> DataFrame:
    """Materialize ``frame`` like ``checkpoint``, but as Parquet to allow column pruning.

    The files are deleted when the application or an enclosing ``temporary_spills`` block exits.
    ``tight`` enables zstd compression, trading slightly slower writes and reads for smaller files.
    """
    spark = frame.sparkSession
    spill_dir = new_scratch_path(spark, "spill")
    _tracked_spill_paths.get([]).append(spill_dir)
    writer = frame.write.options(**_SPILL_OPTIONS).partitionBy(*partition_by)
    writer.parquet(spill_dir, compression="zstd" if tight else None)
    fs, path = filesystem.resolve_path(spark, spill_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(spill_dir)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Spill the result of ``compute`` with zstd compression and delete its intermediate spills."""
    outer_context = copy_context()
    with temporary_spills(spark):
        return outer_context.run(spill, compute(), tight=True)


@contextmanager
def temporary_spills(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``spill`` created inside the block."""
    spill_dirs: list[str] = []
    token = _tracked_spill_paths.set(spill_dirs)
    try:
        yield
    finally:
        _tracked_spill_paths.reset(token)
        for spill_dir in spill_dirs:
            fs, path = filesystem.resolve_path(spark, spill_dir)
            fs.delete(path, True)
