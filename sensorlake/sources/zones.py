"""Zones: sets of Parquet tables that are committed together atomically.

A job writes its tables to new directories and then commits a small release manifest, which lists
the directories of every table in the zone. Readers use the latest manifest. As a result, a failed
job publishes nothing, a job may read the table that it overwrites, and nothing is ever deleted::

    <zone>/<table>/<write id>/part-*.parquet
    <zone>/_releases/0000000001.json

A zone supports only one writer at a time. It may also maintain a catalog view of each table, so
that plain SQL can query the latest release by a stable name.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sensorlake.concurrency import run_concurrently
from sensorlake.scratch import new_scratch_path
from sensorlake.sources import filesystem

RUN_METADATA_KEYS = ("run_id", "attempt", "made_from")

_PARTITION = "partition"


class Release:
    """A snapshot of a zone's tables, also used to stage changes for the next release."""

    def __init__(self, zone: Zone, number: int, tables: dict, notes: dict) -> None:
        self.zone = zone
        self.number = number
        self.tables = tables
        self.notes = notes

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self.tables:
            raise LookupError(f"{self.zone.path} has no table {table}.")
        entry = self.tables[table]
        paths = [
            f"{self.zone.path}/{folder}"
            for name, folder in entry["folders"].items()
            if partitions is None or name in partitions
        ]
        return self.zone.spark.read.schema(
            StructType.fromJson(entry["schema"])
        ).parquet(*paths)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table and its schema. ``partition_by`` names a column of short strings."""
        self._write(table, df, partition_by, kept={})

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.zone.spark, *(partial(self.replace, *item) for item in dfs.items())
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it doesn't exist."""
        self._write(table, df, None, kept=self._folders_to_extend(table, df))

    def write_divided(
        self,
        df: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Overwrite or append to several tables in one pass, routing rows by column ``table``."""
        write_id = self._new_write_id()
        spark = self.zone.spark
        folder = f"{next(iter(columns_by_table))}/{write_id}"
        df.write.partitionBy("table").parquet(f"{self.zone.path}/{folder}")
        written_partitions = filesystem.list_names(spark, f"{self.zone.path}/{folder}")
        for table, columns in columns_by_table.items():
            table_df = df.select(*columns)
            name = f"table={table}"
            folders = self._folders_to_extend(table, table_df) if append else {}
            new_folders = (
                {write_id: f"{folder}/{name}"} if name in written_partitions else {}
            )
            self.tables[table] = {
                "schema": table_df.schema.jsonValue(),
                "folders": folders | new_folders,
            }

    def view_statements(self, schema_name: str) -> Iterator[str]:
        """Yield the DDL that creates a ``<schema_name>.<table>`` view over each table's files."""
        location = self.zone.path.replace("\\", "\\\\").replace("'", "\\'")
        yield f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{location}/_schema'"
        for table, entry in self.tables.items():
            schema = StructType.fromJson(entry["schema"])
            if entry["folders"]:
                path_glob = _quote_identifier(
                    f"{self.zone.path}/{{{','.join(entry['folders'].values())}}}"
                )
                select_body = f"{', '.join(map(_quote_identifier, schema.names))} FROM parquet.{path_glob}"
            else:
                select_body = f"inline(CAST(array() AS array<{schema.simpleString()}>))"
            yield f"CREATE OR REPLACE VIEW {schema_name}.{table} AS SELECT {select_body}"

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``df``. Other partitions are not rewritten."""
        folders = self._folders_to_extend(table, df)
        retained_folders = {
            name: folder for name, folder in folders.items() if name not in partitions
        }
        self._write(table, df, partition_by, retained_folders)

    def _folders_to_extend(self, table: str, df: DataFrame) -> dict[str, str]:
        if table not in self.tables:
            return {}
        stored_schema = StructType.fromJson(self.tables[table]["schema"])
        if [
            (field.name, field.dataType.simpleString()) for field in stored_schema
        ] != df.dtypes:
            raise ValueError(f"The new rows don't have the columns of table {table}.")
        return self.tables[table]["folders"]

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, kept: dict[str, str]
    ) -> None:
        """Write ``df`` to new directories and point the table at them plus those in ``kept``."""
        write_id = self._new_write_id()
        folder = f"{table}/{write_id}"
        path = f"{self.zone.path}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            new_folders = {write_id: folder}
        else:
            output_df = df.withColumn(_PARTITION, col(partition_by))
            output_df.write.partitionBy(_PARTITION).parquet(path)
            names = filesystem.list_names(self.zone.spark, path)
            new_folders = {
                name.removeprefix(f"{_PARTITION}="): f"{folder}/{name}"
                for name in names
            }
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": kept | new_folders,
        }

    def _new_write_id(self) -> str:
        return f"{self.number:010d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Zone:
    """A directory of tables that are published together, with views in ``schema_name`` if given."""

    spark: SparkSession
    path: str
    schema_name: str | None = None

    def latest(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        number = self._n_releases()
        if number == 0:
            return Release(self, 0, {}, {})
        return Release(
            self, **filesystem.read_json(self.spark, self._release_file(number))
        )

    def has(self, table: str) -> bool:
        return table in self.latest().tables

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def release(self, **notes: str | int | None) -> Iterator[Release]:
        """Stage changes and commit them, with ``notes`` as metadata, if the block succeeds.

        Notes carry over to later releases until overwritten, except for ``RUN_METADATA_KEYS``.
        """
        latest = self.latest()
        inherited_notes = {
            key: note
            for key, note in latest.notes.items()
            if key not in RUN_METADATA_KEYS
        }
        staged = Release(
            self, latest.number + 1, latest.tables, inherited_notes | notes
        )
        yield staged
        manifest = {
            "number": staged.number,
            "tables": staged.tables,
            "notes": staged.notes,
        }
        filesystem.create_json(self.spark, self._release_file(staged.number), manifest)
        self.point_views()

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in a new release and return the stored table."""
        with self.release() as release:
            release.replace(table, df)
        return release.read(table)

    def point_views(self) -> None:
        """Update the zone's catalog views to the latest release, if ``schema_name`` is set."""
        if self.schema_name:
            for statement in self.latest().view_statements(self.schema_name):
                self.spark.sql(statement)

    def _release_file(self, number: int) -> str:
        return f"{self.path}/_releases/{number:010d}.json"

    def _n_releases(self) -> int:
        """Count releases by binary search, since a stream creates too many to list every time."""

        def is_unused(number: int) -> bool:
            return not filesystem.exists(self.spark, self._release_file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold zones, plus an analysis zone for reports and fitted models."""

    path: str
    bronze: Zone
    silver: Zone
    gold: Zone
    analysis: Zone

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None = None, in_catalog: bool = False
    ) -> Lake:
        """Return the lake at ``path``, defaulting to a new one in the shared scratch directory.

        With ``in_catalog``, publishing also updates catalog views such as ``gold.gold_summary``.
        """
        path = (path or new_scratch_path(spark, "lake")).rstrip("/")
        zones = (
            Zone(spark, f"{path}/{name}", name if in_catalog else None)
            for name in ("bronze", "silver", "gold", "analysis")
        )
        return cls(path, *zones)

    def stream(self, name: str) -> Zone:
        """Return the dedicated zone for the named stream."""
        return Zone(self.bronze.spark, f"{self.path}/streams/{name}")

    def create_views(self) -> None:
        """Register each zone's latest tables as temp views and update any catalog views."""
        for zone in (self.analysis, self.bronze, self.silver, self.gold):
            release = zone.latest()
            for table in release.tables:
                release.read(table).createOrReplaceTempView(table)
            zone.point_views()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
