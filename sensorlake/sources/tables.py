"""Schemas and readers for input tables stored in a single directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# ``tested_units`` is not listed: it has one column per sensor, so its schema is inferred.
SCHEMAS = {
    "sensor_lines": "delivery_id bigint, line_no bigint, line_text string",
    "label_lines": "delivery_id bigint, line_no bigint, line_text string",
    "description_lines": "tool_id bigint, line_no bigint, line_text string",
    "raw_sensors": "row_id bigint, tool_id bigint, readings array<double>, loaded_at timestamp_ntz",
    "raw_labels": "row_id bigint, label bigint, ts_text string, loaded_at timestamp_ntz",
    "label_feed": (
        "message_id bigint, row_id bigint, tool_id bigint, label bigint, ts_text string,"
        " received_at timestamp_ntz"
    ),
    "reading_feed": (
        "message_id bigint, row_id bigint, tool_id bigint, sensor_idx int, reading double,"
        " measured_at timestamp_ntz, received_at timestamp_ntz"
    ),
}


class TableSource(Protocol):
    """A source that reads tables by name, such as a ``TableFolder`` or a ``Zone``."""

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a Parquet file or directory, ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in SCHEMAS:
            reader = reader.schema(SCHEMAS[table])
        return reader.parquet(f"{self.path}/{table}.parquet")

    def stream(self, table: str, batch_files: int | None = None) -> DataFrame:
        """Read the table's existing and newly added files as a stream.

        Unless ``batch_files`` sets a limit, all pending files are processed in one micro-batch.
        """
        reader = self.spark.readStream.schema(
            SCHEMAS.get(table) or self.read(table).schema
        )
        if batch_files:
            reader = reader.option("maxFilesPerTrigger", batch_files)
        # File streams need a directory or a glob. The braces form a glob that also matches a file.
        return reader.parquet(f"{self.path}/{{{table}.parquet}}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(table)


def local_table(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
