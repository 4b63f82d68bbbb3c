"""Export lake data for the analysis jobs, which read a directory of tables with one ID per unit."""

from __future__ import annotations

from pyspark.sql.functions import lit, localtimestamp

from sensorlake.operators.numbering import number_rows
from sensorlake.plans.bronze import RAW_LABELS, RAW_SENSORS
from sensorlake.plans.silver import DELIVERY_POSITION_COLUMNS, SILVER_DATA
from sensorlake.sources.zones import Lake


def export_tables(lake: Lake, data_dir: str) -> None:
    """Export ``raw_sensors``, ``raw_labels`` and ``tested_units`` from a lake loaded from files.

    Units get a zero-based surrogate key ordered by delivery and position; both columns are kept
    for lineage. Source files do not identify a tool, so ``tool_id`` is null. Existing tables are
    never overwritten.
    """
    silver_data = lake.silver.read(SILVER_DATA)
    unit_ids = number_rows(
        silver_data.select(DELIVERY_POSITION_COLUMNS),
        [],
        DELIVERY_POSITION_COLUMNS,
        "id",
    )
    null_tool_id = {"tool_id": lit(None).cast("bigint")}
    load_timestamp = {"loaded_at": localtimestamp()}
    tables = {
        "raw_sensors": (
            lake.bronze.read(RAW_SENSORS).withColumns(null_tool_id | load_timestamp),
            "row_id",
        ),
        "raw_labels": (
            lake.bronze.read(RAW_LABELS).withColumns(load_timestamp),
            "row_id",
        ),
        "tested_units": (silver_data.withColumns(null_tool_id), "unit_id"),
    }
    for name, (df, id_col) in tables.items():
        with_ids = unit_ids.withColumnRenamed("id", id_col).join(
            df, DELIVERY_POSITION_COLUMNS
        )
        with_ids.write.parquet(f"{data_dir}/{name}.parquet")
