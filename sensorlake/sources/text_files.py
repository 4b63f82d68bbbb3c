"""Readers for delivered text files.

A *delivery* is one headerless sensor file and one label file. The two file types are stored in
separate directories, and ``delivery_id=<n>`` anywhere in a file's path identifies its delivery. A
large file may be split into parts, which are read in file name order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    zeroifnull,
)

from sensorlake.session import unless_set

_TEXT_SCHEMA = "value string"


def _extract_id_from_path(key: str) -> Column:
    return regexp_extract("_metadata.file_path", rf".*{key}=(-?\d+)", 1).try_cast(
        "bigint"
    )


def _require_id_in_path(key: str) -> Column:
    error_message = concat(
        lit(f"No {key}=<n> in the path "), col("_metadata.file_path")
    )
    return coalesce(_extract_id_from_path(key), raise_error(error_message))


def _with_file_metadata(text_df: DataFrame, delivery_id: Column) -> DataFrame:
    return text_df.select(
        delivery_id.alias("delivery_id"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


@contextmanager
def loading_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to read many files with the same input splits on every scan."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        # Pin this value, because the default varies with the number of active executors.
        "spark.sql.files.minPartitionNum": parallelism,
        # Parsing a file costs far more than opening it, so tasks are balanced by size.
        "spark.sql.files.openCostInBytes": "512k",
        # Concurrent writers let tasks write accepted and rejected lines without sorting first.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        # The default launches one listing task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    with unless_set(spark, settings):
        yield


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``delivery_id, file_path, split_start, line_text``.

    ``delivery_id`` defaults to 0 if the path has none, so a standalone file can be loaded too.
    """
    text_df = spark.read.schema(_TEXT_SCHEMA).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return _with_file_metadata(
        text_df, zeroifnull(_extract_id_from_path("delivery_id"))
    )


def list_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """List the ``delivery_id`` of each file under ``path``, however small, without opening it."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(
        zeroifnull(_extract_id_from_path("delivery_id")).alias("delivery_id")
    )


def stream_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines like ``read_delivery_files``, but require ``delivery_id=<n>`` in every path."""
    text_df = spark.readStream.schema(_TEXT_SCHEMA).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return _with_file_metadata(text_df, _require_id_in_path("delivery_id"))


def read_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read each free-text file as one row of ``tool_id, body, n_lines, n_chars``.

    ``tool_id`` is parsed from ``tool_id=<n>`` in the file's path, and is null if that is absent.
    """
    files_df = spark.read.schema(_TEXT_SCHEMA).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    return files_df.select(
        _extract_id_from_path("tool_id").alias("tool_id"),
        col("value").alias("body"),
        regexp_count("value", lit("\n")).cast("bigint").alias("n_lines"),
        length("value").cast("bigint").alias("n_chars"),
    )
