"""Command-line interface: ``python -m wardhouse <command>``, or ``spark-submit wardhouse/__main__.py <command>``.

Exits with 0 on success, and 1 if an input is missing or has the wrong schema, or if data quality checks fail.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardhouse.checks import ChecksFailedError
from wardhouse.cleaning.deliveries import IncrementalCleanTable
from wardhouse.cleaning.thresholds import MissingThresholdsError
from wardhouse.domain import VolumeExpectations
from wardhouse.plans import clean, dashboard, explore, load, phases, trace
from wardhouse.schema import FEED_SCHEMA
from wardhouse.session import build_session
from wardhouse.sources import csv_lines, inputs, storage
from wardhouse.sources.jdbc import URL_CONF_KEY, open_database
from wardhouse.sources.outputs import OutputFolder
from wardhouse.streaming import intake, monitors
from wardhouse.streaming.feed import read_feed
from wardhouse.warehouse.catalog import DatabaseConflictError
from wardhouse.warehouse.mirror import mirror
from wardhouse.warehouse.star import Warehouse

logger = logging.getLogger("wardhouse")

Query = Callable[[SparkSession, str], DataFrame]
Options = argparse.Namespace

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "profiling",
    "cleaning",
    "warehouse",
    "analytics",
    "streaming",
    "matching",
    "models",
)

_EXPECTED_ERRORS = (
    FileNotFoundError,
    inputs.SchemaMismatchError,
    MissingThresholdsError,
    DatabaseConflictError,
    trace.WarehouseNotEmpty,
    ChecksFailedError,
)

_FEED_CONSUMERS = {
    "records": intake.Deduplicator,
    "monthly-kpis": monitors.MonthlyKpis,
    "quality": monitors.QualityMonitor,
    "amendments": monitors.AmendmentMonitor,
}

_ARGUMENTS = {
    "extract": {
        "help": "a raw extract: a CSV file, a folder of them, or a Parquet table"
    },
    "export": {"help": "a clean export: CSV files or a Parquet table"},
    "feed": {"help": "the folder in which the feed's Parquet files arrive"},
    "warehouse": {"help": "the warehouse's folder"},
    "output": {"help": "the folder for this job's tables and reports"},
    "data_dir": {"help": "a folder that holds each table as <name>.parquet"},
    "name": {"help": "the name of a ready-made query"},
    "statement": {
        "help": "a Spark SQL statement over the warehouse's tables and views"
    },
    "url": {"help": "a JDBC URL that every executor can reach"},
    "kind": {"choices": list(_FEED_CONSUMERS), "help": "what to keep track of"},
    "--csv": {
        "action": "store_true",
        "help": "also write the clean table as CSV files",
    },
    "--phase": {
        "choices": phases.PHASES,
        "action": "append",
        "help": "run only this phase; may be repeated",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '1 minute'"
    },
    "--database": {
        "default": "warehouse",
        "help": "the name under which the tables enter the catalog",
    },
    "--min-admissions": {
        "type": int,
        "default": VolumeExpectations.min_admissions,
        "help": "fewer admissions than this fail the row count checks (default: %(default)s)",
    },
}


def discover_queries() -> dict[str, Query]:
    """Return the public query functions defined in the ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"wardhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def _get_output_folder(spark: SparkSession, options: Options) -> OutputFolder:
    return OutputFolder(spark, options.output)


def _get_expectations(options: Options) -> VolumeExpectations:
    return VolumeExpectations(min_admissions=options.min_admissions)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, storage.require_path(spark, options.warehouse, "warehouse"))


def _cmd_ingest(spark: SparkSession, options: Options) -> None:
    """Ingest raw CSV files into a typed table, quarantine malformed rows and write per-file reports."""
    lines_df = inputs.read_extract_lines(spark, options.extract)
    output = _get_output_folder(spark, options)
    csv_lines.ingest(lines_df, output)
    output.csv("file_manifest", csv_lines.file_manifest(lines_df))
    output.csv("column_types", csv_lines.column_types(lines_df))


def _cmd_explore(spark: SparkSession, options: Options) -> None:
    """Profile a raw extract and list its quality issues."""
    explore.explore(
        spark, options.extract, _get_output_folder(spark, options)
    ).issues.show(truncate=False)


def _cmd_clean(spark: SparkSession, options: Options) -> None:
    """Clean a raw extract and validate the result."""
    result = clean.clean(
        spark,
        options.extract,
        _get_output_folder(spark, options),
        _get_expectations(options),
    )
    if options.csv:
        _get_output_folder(spark, options).csv(f"{clean.CLEAN_TABLE}_csv", result.rows)
    result.checks.require_pass()


def _report_load_result(result: load.LoadResult) -> None:
    result.summary.show(truncate=False)
    result.checks.require_pass()


def _cmd_load(spark: SparkSession, options: Options) -> None:
    """Load a clean export into the warehouse, creating it if needed, and validate the result."""
    warehouse = Warehouse(spark, options.warehouse)
    _report_load_result(
        load.load(
            options.export,
            warehouse,
            _get_output_folder(spark, options),
            _get_expectations(options),
        )
    )


def _cmd_build(spark: SparkSession, options: Options) -> None:
    """Clean and load a raw extract, quarantining rows that can't be loaded into the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    _report_load_result(
        load.build(
            options.extract,
            warehouse,
            _get_output_folder(spark, options),
            _get_expectations(options),
        )
    )


def _cmd_run(spark: SparkSession, options: Options) -> None:
    """Explore, clean and load a raw extract, stopping at the first phase that fails its checks."""
    warehouse = Warehouse(spark, options.warehouse)
    selected_phases = options.phase or phases.PHASES
    report = phases.run_phases(
        options.extract,
        warehouse,
        _get_output_folder(spark, options),
        selected_phases,
        _get_expectations(options),
    )
    report.statuses.show(truncate=False)
    if not report.succeeded:
        raise ChecksFailedError("a phase failed its checks")


def _cmd_trace(spark: SparkSession, options: Options) -> None:
    """Load raw CSV files into a new warehouse and record the lineage and outcome of every line."""
    lines_df = inputs.read_extract_lines(spark, options.extract)
    warehouse = Warehouse(spark, options.warehouse)
    result = trace.trace(
        lines_df,
        warehouse,
        _get_output_folder(spark, options),
        _get_expectations(options),
    )
    logger.info("lines per outcome: %s", result.lines_per_outcome)


def _cmd_append(spark: SparkSession, options: Options) -> None:
    """Append the feed's batches to an incremental clean table initialized from a raw extract."""
    table = IncrementalCleanTable(spark, options.output)
    if not table.is_started():
        table.start_with(
            inputs.read_extract(
                options.extract, _get_output_folder(spark, options)
            ).rows
        )
    reader = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    batches = table.append(
        inputs.parse_fields(
            reader.parquet(storage.require_path(spark, options.feed, "feed folder"))
        )
    )
    logger.info("batches with new records: %s", batches or "none")


def _cmd_dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the data for all ten dashboard cards."""
    dashboard.refresh(
        _open_existing_warehouse(spark, options).snapshot(),
        _get_output_folder(spark, options),
    )


def _cmd_register(spark: SparkSession, options: Options) -> None:
    """Register the warehouse's tables and views in the catalog. Later loads keep them up to date."""
    _open_existing_warehouse(spark, options).register(options.database)


def _cmd_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement against the warehouse and write the result as CSV."""
    _cmd_register(spark, options)
    spark.catalog.setCurrentDatabase(options.database)
    _get_output_folder(spark, options).csv("result", spark.sql(options.statement)).show(
        truncate=False
    )


def _cmd_mirror(spark: SparkSession, options: Options) -> None:
    """Insert the warehouse's new rows into a relational database."""
    spark.conf.set(URL_CONF_KEY, options.url)
    with open_database(spark) as database:
        mirror(_open_existing_warehouse(spark, options).snapshot(), database).show(
            truncate=False
        )


def _cmd_watch(spark: SparkSession, options: Options) -> None:
    """Stream the feed into a table of deduplicated records, monthly KPIs, daily quality metrics or amendments."""
    job = _FEED_CONSUMERS[options.kind](spark, options.output)
    job.start(read_feed(spark, options.feed), options.interval).awaitTermination()


def _cmd_gate(spark: SparkSession, options: Options) -> None:
    """Validate the feed stream against the dimension tables, quarantining messages with unknown categories."""
    job = intake.DimensionValidator(
        spark, options.output, _open_existing_warehouse(spark, options).snapshot()
    )
    job.start(read_feed(spark, options.feed), options.interval).awaitTermination()


def _cmd_stream(spark: SparkSession, options: Options) -> None:
    """Stream the feed into the warehouse, loading each admission exactly once."""
    job = intake.WarehouseLoader(
        spark, options.output, _open_existing_warehouse(spark, options)
    )
    job.start(read_feed(spark, options.feed), options.interval).awaitTermination()


def _cmd_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a data folder and write the result as Parquet."""
    queries = discover_queries()
    if options.name not in queries:
        raise SystemExit(f"unknown query {options.name!r}; 'query --help' lists them")
    _get_output_folder(spark, options).parquet(
        options.name, queries[options.name](spark, options.data_dir)
    ).show()


_COMMANDS = {
    "ingest": (_cmd_ingest, "extract output"),
    "explore": (_cmd_explore, "extract output"),
    "clean": (_cmd_clean, "extract output --csv --min-admissions"),
    "load": (_cmd_load, "export warehouse output --min-admissions"),
    "run": (_cmd_run, "extract warehouse output --phase --min-admissions"),
    "build": (_cmd_build, "extract warehouse output --min-admissions"),
    "trace": (_cmd_trace, "extract warehouse output --min-admissions"),
    "append": (_cmd_append, "extract feed output"),
    "dashboard": (_cmd_dashboard, "warehouse output"),
    "register": (_cmd_register, "warehouse --database"),
    "sql": (_cmd_sql, "warehouse statement output --database"),
    "mirror": (_cmd_mirror, "warehouse url"),
    "stream": (_cmd_stream, "feed warehouse output --interval"),
    "gate": (_cmd_gate, "feed warehouse output --interval"),
    "watch": (_cmd_watch, "kind feed output --interval"),
    "query": (_cmd_query, "name data_dir output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardhouse", description="Profile, clean, warehouse and analyse admissions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    query_help_lines = [
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    ]
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help_lines])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        with storage.scratch_scope(spark):
            options.action(spark, options)
    except _EXPECTED_ERRORS as exc:
        logger.error("%s", exc)
        return 1
    return 0
