"""Command-line interface with one subcommand per warehouse job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paystar import warehouse
from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.constraints import (
    ConstraintViolation,
    all_checks,
    summarize_checks,
)
from paystar.operators.versions import detect_changed_rows
from paystar.reports import benchmarks, changes, organisation, pay, workforce
from paystar.schema import DIMENSIONS, EMPLOYEE
from paystar.session import get_spark_session
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.csv_files import CsvInputs, read_lines
from paystar.sources.folders import materialize
from paystar.sources.inbox import stream_lines, stream_table
from paystar.sources.inputs import Inputs
from paystar.sources.json_records import export_json, report_address
from paystar.sources.store import Store
from paystar.streaming.files import load_lines
from paystar.streaming.history import follow_employees
from paystar.warehouse.full_run import STAGES, phase_totals
from paystar.warehouse.loading import LINE_OUTCOMES_TABLE
from paystar.warehouse.merging import BATCH_LOG_TABLE

REPORTS = {
    report.__name__: report
    for report in (
        pay.total_compensation_by_region,
        pay.total_compensation_per_employee_latest,
        pay.average_salary_all_years,
        pay.average_salary_per_job_category,
        pay.employees_hired_in_range,
        pay.top_paid_per_department,
        pay.department_rosters,
        pay.year_roster,
        pay.employee_statements,
        pay.employee_info,
        workforce.payroll_trend_by_region,
        workforce.geography_compensation_rollup,
        benchmarks.pay_percentiles_by_job,
        benchmarks.company_pay_rank,
        benchmarks.approx_compensation_quantiles,
        changes.stale_fact_assignments,
        organisation.org_subtree_payroll,
    )
}
_REPORT_INT_ARGS = (
    "year",
    "from_year",
    "to_year",
    "top",
    "department_id",
    "employee_id",
)
_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}
_MAX_DISPLAY_ROWS = 50
_TIMESTAMP_ARG_OPTIONS = {
    "type": datetime.fromisoformat,
    "required": True,
    "help": "UTC, such as 2026-01-01",
}

_CommandHandler = Callable[[Store, Namespace], None]
_AddCommand = Callable[[str, _CommandHandler], ArgumentParser]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(Store(spark or get_spark_session(), args.warehouse), args)
    except ConstraintViolation as violation:
        raise SystemExit(f"not published: {violation}") from None


def _run(store: Store, args: Namespace) -> None:
    """Reset, load, report, merge and audit, or resume an interrupted run."""
    warehouse.run_all(
        store, _build_source_warehouse(store, args), args.until, args.start_over
    )
    if "merge" in store.snapshot().steps:
        _show(phase_totals(store))


def _load(store: Store, args: Namespace) -> None:
    """Reset the warehouse and load the extracts."""
    _show(warehouse.build(store, _build_source_warehouse(store, args)))


def _stage(store: Store, args: Namespace) -> None:
    """Append Parquet rows with a batch_at column to a staging table."""
    warehouse.stage(
        store,
        {_DIMENSIONS_BY_NAME[args.dimension]: store.spark.read.parquet(args.path)},
    )


def _stage_files(store: Store, args: Namespace) -> None:
    """Stage the new and changed employees from a batch of CSV files."""
    settings = warehouse.settings_of(store.snapshot())
    incoming_df = warehouse.load_files(
        store, read_lines(store.spark, args.path), settings
    )
    changed_df = detect_changed_rows(incoming_df, store[EMPLOYEE.table], EMPLOYEE)
    warehouse.stage(
        store,
        {
            EMPLOYEE: changed_df.withColumn(
                "batch_at", timestamp_ntz_literal(args.batch_at)
            )
        },
    )
    _show(store[LINE_OUTCOMES_TABLE])


def _refresh(store: Store, args: Namespace) -> None:
    """Validate, stage and merge a batch of employee CSV files. Idempotent."""
    warehouse.refresh_from_files(
        store, read_lines(store.spark, args.path), args.batch_at
    )
    _show(store[LINE_OUTCOMES_TABLE])


def _merge(store: Store, args: Namespace) -> None:
    """Merge the pending batches as SCD Type 2 history."""
    warehouse.merge(
        store, [_DIMENSIONS_BY_NAME[name] for name in args.only or _DIMENSIONS_BY_NAME]
    )
    snapshot = store.snapshot()
    if BATCH_LOG_TABLE in snapshot:
        _show(
            snapshot[BATCH_LOG_TABLE]
            .filter(f"version = {snapshot.version}")
            .orderBy("dimension", "batch_at")
        )


def _follow(store: Store, args: Namespace) -> None:
    """Apply employee changes continuously as Parquet files land in a folder."""
    writer = follow_employees(
        stream_table(store.spark, args.inbox, EMPLOYEE.staging_table), store
    )
    _run_streaming_query(writer, args.every)


def _follow_files(store: Store, args: Namespace) -> None:
    """Ingest valid employee records continuously as CSV files land in a folder."""
    lines_df = stream_lines(store.spark, args.inbox)
    settings = warehouse.settings_of(store.snapshot())
    _run_streaming_query(
        load_lines(lines_df, f"{store.root}/landed_records", settings), args.every
    )


def _report(store: Store, args: Namespace) -> None:
    """Show the first rows of a report, or export all of them as JSON lines."""
    report = REPORTS[args.name]
    arg_values = {name: getattr(args, name) for name in (*_REPORT_INT_ARGS, "eur")}
    options = {name: value for name, value in arg_values.items() if value is not None}
    star = warehouse.published_star(store.snapshot(args.version))
    try:
        inspect.signature(report).bind(star, **options)
    except TypeError as error:
        raise SystemExit(f"{args.name}: {error}") from None
    report_df = report(star, **options)
    if args.json:
        print(export_json(report_df, report_address(args.json, args.name)))
    else:
        _show(report_df)


def _sql(store: Store, args: Namespace) -> None:
    """Show the first rows of a Spark SQL query over the published tables."""
    store.snapshot(args.version).register_views()
    _show(store.spark.sql(args.query))


def _check(store: Store, args: Namespace) -> None:
    """Check all constraints and fail if any is violated."""
    snapshot = store.snapshot(args.version)
    checks = all_checks(
        warehouse.published_star(snapshot).tables(), warehouse.settings_of(snapshot)
    )
    results_df = materialize(summarize_checks(checks))
    _show(results_df.orderBy("table_name", "rule"))
    if not results_df.filter("violations > 0").isEmpty():
        raise SystemExit("the warehouse breaks its constraints")


def _append_years(store: Store, args: Namespace) -> None:
    """Extend the calendar and append the new years' facts."""
    warehouse.append_years(store, args.through_year, args.effective_at)


def _rebuild_facts(store: Store, args: Namespace) -> None:
    """Rebuild the fact table from the current dimension versions."""
    warehouse.rebuild_facts(store, args.effective_at)


def _roll_back(store: Store, args: Namespace) -> None:
    """Roll back all batches after a timestamp in the dimension and fact tables."""
    warehouse.roll_back(store, args.restore_at)


def _compact(store: Store, _: Namespace) -> None:
    """Compact the patches written by streaming jobs and small merges."""
    warehouse.compact(store)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "paystar", description="An HR pay warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: _CommandHandler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="folder of the warehouse")
        subparser.set_defaults(job=handler)
        return subparser

    for add_commands in (_add_loading, _add_changing, _add_reading, _add_upkeep):
        add_commands(add_command)
    return parser


def _add_loading(command: _AddCommand) -> None:
    run_parser = command("run", _run)
    for subparser in (run_parser, command("load", _load)):
        subparser.add_argument("inputs", help="folder of the input tables")
        subparser.add_argument(
            "--csv", action="store_true", help="the extracts are CSV, not Parquet"
        )
        subparser.add_argument(
            "--multiline", action="store_true", help="CSV text may break lines"
        )
        subparser.add_argument("--loaded-at", **_TIMESTAMP_ARG_OPTIONS)
        subparser.add_argument("--mail-domain", default=DEFAULT_SETTINGS.mail_domain)
        subparser.add_argument("--phone-prefix", default=DEFAULT_SETTINGS.phone_prefix)
        subparser.add_argument(
            "--first-year", type=int, default=DEFAULT_SETTINGS.first_year
        )
        subparser.add_argument(
            "--last-year", type=int, default=DEFAULT_SETTINGS.last_year
        )
    run_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    run_parser.add_argument(
        "--start-over", action="store_true", help="do not continue an earlier run"
    )


def _add_changing(command: _AddCommand) -> None:
    stage_parser = command("stage", _stage)
    stage_parser.add_argument("dimension", choices=_DIMENSIONS_BY_NAME)
    stage_parser.add_argument("path")
    for batch_parser in (
        command("stage-files", _stage_files),
        command("refresh", _refresh),
    ):
        batch_parser.add_argument("path")
        batch_parser.add_argument("--batch-at", **_TIMESTAMP_ARG_OPTIONS)
    command("merge", _merge).add_argument(
        "--only", nargs="+", choices=_DIMENSIONS_BY_NAME
    )
    for stream_parser in (
        command("follow", _follow),
        command("follow-files", _follow_files),
    ):
        stream_parser.add_argument("inbox")
        stream_parser.add_argument(
            "--every", help="such as '1 minute'; without it, catch up and stop"
        )


def _add_reading(command: _AddCommand) -> None:
    report_parser = command("report", _report)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    for name in _REPORT_INT_ARGS:
        report_parser.add_argument(f"--{name.replace('_', '-')}", type=int)
    report_parser.add_argument(
        "--eur", action=BooleanOptionalAction, help="convert amounts to EUR"
    )
    report_parser.add_argument(
        "--json", metavar="FOLDER", help="publish the rows at FOLDER/<name>"
    )
    sql_parser = command("sql", _sql)
    sql_parser.add_argument("query")
    for subparser in (report_parser, sql_parser, command("check", _check)):
        subparser.add_argument(
            "--version", type=int, help="read an earlier published version"
        )


def _add_upkeep(command: _AddCommand) -> None:
    append_years_parser = command("append-years", _append_years)
    append_years_parser.add_argument("through_year", type=int)
    for subparser in (append_years_parser, command("rebuild-facts", _rebuild_facts)):
        subparser.add_argument("--effective-at", **_TIMESTAMP_ARG_OPTIONS)
    command("roll-back", _roll_back).add_argument(
        "--restore-at", **_TIMESTAMP_ARG_OPTIONS
    )
    command("compact", _compact)


def _build_source_warehouse(
    store: Store, args: Namespace
) -> warehouse.DerivedWarehouse:
    if args.csv or args.multiline:
        inputs = CsvInputs(store.spark, args.inputs, args.multiline)
    else:
        inputs = Inputs(store.spark, args.inputs)
    settings = Settings(
        args.loaded_at,
        args.mail_domain,
        args.phone_prefix,
        args.first_year,
        args.last_year,
    )
    return warehouse.DerivedWarehouse(inputs, settings)


def _run_streaming_query(
    writer: DataStreamWriter, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
