"""Run the bronze, silver and gold stages in order, with support for resuming after a failure."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from sensorlake.operators.cleaning import CleaningRules
from sensorlake.plans.bronze import run_bronze, run_strict_bronze
from sensorlake.plans.gold import run_gold
from sensorlake.plans.silver import SILVER_DATA, run_silver
from sensorlake.sources import filesystem
from sensorlake.sources.tables import TableSource
from sensorlake.sources.zones import Lake, Zone

log = logging.getLogger(__name__)


def run_medallion(
    lake: Lake,
    sensor_path: str,
    label_path: str,
    *,
    run_id: str | None = None,
    rules: CleaningRules = CleaningRules(),
    strict: bool = False,
) -> None:
    """Build all three zones from the source files.

    Each stage reads only the stored upstream zone, and records the run id and its lineage in the
    release metadata. A failed stage publishes nothing and aborts the run. Retrying with the same
    ``run_id`` skips a stage if its zone still holds that run's output for the same paths, rules
    and input release. A new or omitted id rebuilds everything from the source files.
    """
    run_id = run_id or uuid.uuid4().hex
    run_metadata = {"run_id": run_id, "attempt": _begin_attempt(lake, run_id)}
    log.info("Run %(run_id)s, attempt %(attempt)d", run_metadata)

    def run_stage(zone: Zone, lineage: tuple, build: Callable[..., None]) -> None:
        metadata = run_metadata | {"made_from": repr(lineage)}
        stored_metadata = zone.latest().notes
        if all(
            stored_metadata.get(key) == metadata[key] for key in ("run_id", "made_from")
        ):
            zone.point_views()
        else:
            build(**metadata)

    ingest = (
        partial(run_strict_bronze, ts_format=rules.ts_format) if strict else run_bronze
    )
    paths = sensor_path, label_path
    run_stage(
        lake.bronze,
        (*paths, strict and rules.ts_format),
        partial(ingest, lake.bronze, *paths),
    )
    bronze_release = lake.bronze.latest()
    run_stage(
        lake.silver,
        (bronze_release.number, rules),
        partial(run_silver, bronze_release, lake.silver, rules),
    )
    silver_release = lake.silver.latest()
    run_stage(
        lake.gold,
        (silver_release.number,),
        partial(run_gold, silver_release.read(SILVER_DATA), lake.gold),
    )


def rebuild_from_bronze(
    lake: Lake,
    bronze: TableSource | None = None,
    rules: CleaningRules = CleaningRules(),
) -> None:
    """Rebuild silver and gold after bronze changes. ``bronze`` overrides the lake's bronze zone."""
    run_silver(bronze or lake.bronze.latest(), lake.silver, rules)
    run_gold(lake.silver.read(SILVER_DATA), lake.gold)


def _begin_attempt(lake: Lake, run_id: str) -> int:
    spark = lake.bronze.spark
    run_dir = f"{lake.path}/_runs/{run_id}"
    attempt = len(filesystem.list_names(spark, run_dir)) + 1
    attempt_metadata = {"application_id": spark.sparkContext.applicationId}
    filesystem.create_json(spark, f"{run_dir}/attempt-{attempt}.json", attempt_metadata)
    return attempt
