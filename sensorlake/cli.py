"""Build and analyse a lake of process-sensor data."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import DAY_FIRST
from sensorlake.models import jobs as model_jobs
from sensorlake.monitoring import jobs as monitoring_jobs
from sensorlake.operators.cleaning import MAX_MISSING_RATIO, CleaningRules
from sensorlake.operators.parsing import number_lines
from sensorlake.plans import jobs as plan_jobs
from sensorlake.plans.bronze import (
    RAW_SENSORS,
    WIDE_SENSORS,
    rejected_lines,
    run_bronze,
    run_strict_bronze,
    to_wide_sensors,
)
from sensorlake.plans.export import export_tables
from sensorlake.plans.gold import N_TOP_SENSORS, run_gold
from sensorlake.plans.medallion import rebuild_from_bronze, run_medallion
from sensorlake.plans.silver import DELIVERY_POSITION_COLUMNS, SILVER_DATA, run_silver
from sensorlake.profiling import jobs as profiling_jobs
from sensorlake.profiling.audits import alignment_audit
from sensorlake.profiling.exploration import profile_files
from sensorlake.reports import log_report
from sensorlake.selection import jobs as selection_jobs
from sensorlake.session import build_session
from sensorlake.sources import text_files
from sensorlake.sources.zones import Lake, Zone
from sensorlake.streaming import jobs as streaming_jobs
from sensorlake.streaming.ingest import ingest_sensor_files
from sensorlake.streaming.sinks import run_available_now

_JOB_MODULES = (
    plan_jobs,
    profiling_jobs,
    monitoring_jobs,
    selection_jobs,
    model_jobs,
    streaming_jobs,
)

# Maps each command or job parameter to its CLI flag, type and help text.
_OPTIONS = {
    "lake_dir": ("--lake", str, "folder that holds the zones"),
    "data_dir": ("--tables", str, "folder of tables, each named <table>.parquet"),
    "sensors": ("--sensors", str, "sensor file, or folder of delivery_id=<n> files"),
    "labels": ("--labels", str, "label file, or folder of delivery_id=<n> files"),
    "descriptions": (
        "--descriptions",
        str,
        "free-text file, or folder of tool_id=<n> files",
    ),
    "strict": ("--strict", bool, "refuse every delivery that has a faulty line"),
    "run_id": (
        "--run-id",
        str,
        "name of the run; give it again to resume after a failure",
    ),
    "max_missing": (
        "--max-missing",
        float,
        "keep the sensors whose missing ratio is below this",
    ),
    "tolerance": (
        "--median-tolerance",
        float,
        "share of values by which a median may be off",
    ),
    "ts_format": (
        "--time-format",
        str,
        f"format of the test times, by default {DAY_FIRST}",
    ),
    "in_catalog": ("--catalog", bool, "keep views such as gold.gold_summary current"),
    "top": ("--top", int, "number of sensors to list"),
    "sigmas": ("--sigmas", float, "limit, in standard deviations"),
    "threshold": (
        "--min-correlation",
        float,
        "least absolute correlation that links two sensors",
    ),
    "batch_files": (
        "--batch-files",
        int,
        "most files that a stream takes in at a time",
    ),
    "baseline_end": (
        "--baseline-end",
        datetime.fromisoformat,
        "when the baseline's loads end",
    ),
    "zone": ("--zone", str, "bronze, silver, gold, analysis or streams/<name>"),
    "table": ("--table", str, "name of a table in the zone"),
    "query": ("--query", str, "Spark SQL, in which each stored table goes by its name"),
}


def run(
    spark: SparkSession,
    lake_dir: str,
    sensors: str,
    labels: str,
    run_id: str | None = None,
    strict: bool = False,
    max_missing: float = MAX_MISSING_RATIO,
    tolerance: float = 0.0,
    ts_format: str = DAY_FIRST,
    in_catalog: bool = False,
) -> None:
    """Run bronze, silver and gold in order."""
    lake = Lake.at(spark, lake_dir, in_catalog)
    rules = CleaningRules(max_missing, tolerance, ts_format)
    run_medallion(lake, sensors, labels, run_id=run_id, rules=rules, strict=strict)


def bronze(
    spark: SparkSession,
    lake_dir: str,
    sensors: str,
    labels: str,
    strict: bool = False,
    ts_format: str = DAY_FIRST,
    in_catalog: bool = False,
) -> None:
    """Load delivered files into the bronze zone."""
    load = partial(run_strict_bronze, ts_format=ts_format) if strict else run_bronze
    load(Lake.at(spark, lake_dir, in_catalog).bronze, sensors, labels)


def silver(
    spark: SparkSession,
    lake_dir: str,
    max_missing: float = MAX_MISSING_RATIO,
    tolerance: float = 0.0,
    ts_format: str = DAY_FIRST,
    in_catalog: bool = False,
) -> None:
    """Rebuild the silver zone from bronze."""
    lake = Lake.at(spark, lake_dir, in_catalog)
    run_silver(
        lake.bronze.latest(),
        lake.silver,
        CleaningRules(max_missing, tolerance, ts_format),
    )


def gold(
    spark: SparkSession,
    lake_dir: str,
    top: int = N_TOP_SENSORS,
    in_catalog: bool = False,
) -> None:
    """Rebuild the gold zone from silver."""
    lake = Lake.at(spark, lake_dir, in_catalog)
    run_gold(lake.silver.read(SILVER_DATA), lake.gold, top)


def rebuild(
    spark: SparkSession,
    lake_dir: str,
    max_missing: float = MAX_MISSING_RATIO,
    tolerance: float = 0.0,
    ts_format: str = DAY_FIRST,
    in_catalog: bool = False,
) -> None:
    """Rebuild the silver and gold zones from bronze."""
    rules = CleaningRules(max_missing, tolerance, ts_format)
    rebuild_from_bronze(Lake.at(spark, lake_dir, in_catalog), rules=rules)


def widen(spark: SparkSession, lake_dir: str, in_catalog: bool = False) -> None:
    """Publish the loaded sensor matrix with one column per sensor."""
    zone = Lake.at(spark, lake_dir, in_catalog).bronze
    zone.publish(
        WIDE_SENSORS,
        to_wide_sensors(zone.read(RAW_SENSORS), *DELIVERY_POSITION_COLUMNS),
    )


def explore(
    spark: SparkSession,
    lake_dir: str,
    sensors: str,
    labels: str,
    descriptions: str | None = None,
) -> None:
    """Profile delivered files without ingesting them; write the reports to the analysis zone."""
    analysis_zone = Lake.at(spark, lake_dir).analysis
    profile_files(analysis_zone, sensors, labels)
    if descriptions:
        df = analysis_zone.publish(
            "descriptions", text_files.read_descriptions(spark, descriptions)
        )
        log_report("descriptions", df)


def audit(spark: SparkSession, lake_dir: str, sensors: str, labels: str) -> None:
    """Write reports of misaligned deliveries and rejected lines to the analysis zone."""
    analysis_zone = Lake.at(spark, lake_dir).analysis
    with text_files.loading_files(spark):
        files = (
            text_files.read_delivery_files(spark, path) for path in (sensors, labels)
        )
        lines = list(map(number_lines, files))
        for table, check in (
            ("alignment", alignment_audit),
            ("rejected_lines", rejected_lines),
        ):
            log_report(table, analysis_zone.publish(table, check(*lines)))


def ingest(spark: SparkSession, lake_dir: str, sensors: str) -> None:
    """Incrementally ingest new sensor files into the streams/bronze zone."""
    file_stream = text_files.stream_delivery_files(spark, sensors)
    run_available_now(
        ingest_sensor_files(file_stream, Lake.at(spark, lake_dir).stream("bronze"))
    )


def export(spark: SparkSession, lake_dir: str, data_dir: str) -> None:
    """Export bronze and silver to a folder of tables for use as job input."""
    export_tables(Lake.at(spark, lake_dir), data_dir)


def show(
    spark: SparkSession, lake_dir: str, zone: str, table: str | None = None
) -> None:
    """Print the first rows of a stored table, or the names of a zone's tables."""
    release = Zone(spark, f"{lake_dir}/{zone}").latest()
    if table:
        release.read(table).show(truncate=False)
    else:
        print(*sorted(release.tables), sep="\n")


def sql(spark: SparkSession, lake_dir: str, query: str) -> DataFrame:
    """Query the stored tables."""
    Lake.at(spark, lake_dir).create_views()
    return spark.sql(query)


def views(spark: SparkSession, lake_dir: str) -> None:
    """Print the SQL that registers the latest tables as views in any Spark client."""
    lake = Lake.at(spark, lake_dir, in_catalog=True)
    for zone in (lake.bronze, lake.silver, lake.gold):
        print(*zone.latest().view_statements(zone.schema_name), sep=";\n", end=";\n")


def list_jobs() -> list[Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules."""
    return [
        function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorlake").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    result = options.function(
        build_session(options.master), **_get_provided_options(options)
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sensorlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--quiet", action="store_true", help="don't log the reports")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    stages = (run, bronze, silver, gold, rebuild, widen, ingest)
    for command in (*stages, explore, audit, show, sql, views, export):
        _add_options(
            commands.add_parser(command.__name__, help=_get_help_summary(command)),
            command,
        )

    job_parser = commands.add_parser("job", help="Run one job on a folder of tables.")
    job_commands = job_parser.add_subparsers(required=True, metavar="JOB")
    for job in list_jobs():
        _add_options(
            job_commands.add_parser(job.__name__, help=_get_help_summary(job)), job
        )
    return parser


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add an option to ``parser`` for each parameter of ``function`` listed in ``_OPTIONS``."""
    parser.description = function.__doc__
    parser.set_defaults(function=function)
    signature = inspect.signature(function, eval_str=True)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    for name, parameter in signature.parameters.items():
        if name in _OPTIONS:
            flag, arg_type, help_text = _OPTIONS[name]
            kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag, dest=name, required=required, help=help_text, **kwargs
            )


def _get_provided_options(options: Namespace) -> dict:
    values = vars(options).items()
    return {
        name: value for name, value in values if name in _OPTIONS and value is not None
    }


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")
