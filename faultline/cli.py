"""Command-line interface. Exceptions propagate, so a failed step exits with a non-zero status."""

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from faultline.functions.months import DEFAULT_MONTH, Month
from faultline.jobs import find_jobs
from faultline.operators.profile import dataset_sizes, worst_columns
from faultline.plans.ingest.etl import (
    AS_WRITTEN,
    CORRECTED,
    Delivery,
    restore_delivery,
    run_etl,
)
from faultline.plans.ingest.updates import FleetStore, apply_and_compare
from faultline.plans.reports.adhoc import run_sql
from faultline.sinks.catalog import CatalogDatabase, CatalogStore
from faultline.sinks.jdbc import JdbcSettings, JdbcStore
from faultline.sinks.store import Store
from faultline.sources.dataset import Dataset

# Read credentials from the environment because command-line arguments are visible to other users.
_CREDENTIAL_VARIABLES = {
    "user": "FAULTLINE_DB_USER",
    "password": "FAULTLINE_DB_PASSWORD",
}

# Columns that partition the rankings in reports.
_RANKING_PARTITION_COLUMNS = ("dataset", "year_month", "report")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("faultline").getOrCreate()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.jdbc_url is None:
        database = CatalogDatabase(spark, options.database, options.location)
        return CatalogStore(database, all_text=options.rules is AS_WRITTEN)
    properties = {
        k: os.environ[v] for k, v in _CREDENTIAL_VARIABLES.items() if v in os.environ
    }
    if options.jdbc_driver:
        properties["driver"] = options.jdbc_driver
    return JdbcStore(spark, JdbcSettings(options.jdbc_url, properties))


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """Sort a ranked report by its partition columns and rank; return other results unchanged."""
    if "position" not in df.columns:
        return df
    return df.orderBy(
        *[name for name in _RANKING_PARTITION_COLUMNS if name in df.columns], "position"
    )


def _run_load_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    delivery = Delivery(options.logs, options.sensor_maps, options.equipment_lists)
    store = _create_store(spark, options)
    result = run_etl(
        spark, delivery, store, options.month, options.audit_dir, options.rules
    )
    dataset_sizes(result.profile).show(truncate=False)
    worst_columns(result.profile).show(truncate=False)
    _write_or_show(result.answers.orderBy(desc("report"), "position"), options)


def _run_apply_command(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    store = FleetStore(spark, options.store)
    if options.start_from:
        store.start_from(Dataset(spark, options.start_from).fleet)
    delivery = Delivery(options.logs, options.sensor_maps, options.equipment_lists)
    comparison_df = apply_and_compare(
        store, delivery, datetime.now(), options.audit_dir
    )
    changed_df = comparison_df.filter("outcome != 'unchanged'")
    _write_or_show(
        changed_df.orderBy("year_month", desc("report"), "new_position"), options
    )


def _run_report_command(options: argparse.Namespace) -> None:
    tables = _create_store(_get_spark_session(), options).read(options.month)
    report_df = options.rules.answer(tables, options.month)
    _write_or_show(report_df.orderBy(desc("report"), "position"), options)


def _run(options: argparse.Namespace) -> None:
    job = find_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"There is no job {options.job}; see 'faultline list'")
    if options.month and "month" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} takes no month")
    job_kwargs = {"month": options.month} if options.month else {}
    result_df = job(_get_spark_session(), options.data_dir, **job_kwargs)
    _write_or_show(result_df if options.output else _sort_by_rank(result_df), options)


def _run_sql_command(options: argparse.Namespace) -> None:
    if (options.data_dir is None) == (
        options.database is None and options.jdbc_url is None
    ):
        raise SystemExit(
            "Give a data folder, --database or --jdbc-url, and only one of them"
        )
    spark = _get_spark_session()
    data_dir = options.data_dir
    tables = (
        Dataset(spark, data_dir).fleet
        if data_dir
        else _create_store(spark, options).read()
    )
    _write_or_show(run_sql(tables, options.text, options.month), options)


def _run_restore_command(options: argparse.Namespace) -> None:
    print(
        *restore_delivery(_get_spark_session(), options.data_dir, options.folder),
        sep="\n",
    )


def _run_list_command(options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _build_target_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    target_group = parser.add_mutually_exclusive_group(required=required)
    target_group.add_argument("--database", help="the catalog database of the tables")
    target_group.add_argument(
        "--jdbc-url", help="the relational database of the tables"
    )
    parser.add_argument(
        "--jdbc-driver", help="the class that connects to that database"
    )
    parser.add_argument(
        "--location", help="where to create the catalog database if it is new"
    )
    parser.add_argument(
        "--as-written",
        dest="rules",
        action="store_const",
        const=AS_WRITTEN,
        default=CORRECTED,
        help="use the legacy rules",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print otherwise"
    )

    monthly_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, _build_target_parser(True)]
    )
    monthly_parser.add_argument(
        "--month", required=True, type=Month.parse, help="yyyy-MM to report on"
    )

    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument(
        "--logs", required=True, help="tab-separated failure logs"
    )
    delivery_parser.add_argument(
        "--sensor-maps", required=True, help="semicolon-separated sensor maps"
    )
    delivery_parser.add_argument(
        "--equipment-lists", required=True, help="JSON equipment lists"
    )
    delivery_parser.add_argument(
        "--audit-dir", required=True, help="new folder for what is set aside"
    )

    parser = argparse.ArgumentParser(
        prog="faultline", description="Equipment-failure analytics"
    )
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", parents=[monthly_parser, delivery_parser], help="load a first delivery"
    )
    load_parser.set_defaults(command=_run_load_command)

    apply_parser = subparsers.add_parser(
        "apply", parents=[output_parser, delivery_parser], help="apply a later delivery"
    )
    apply_parser.set_defaults(command=_run_apply_command)
    apply_parser.add_argument(
        "store", help="the folder of the three tables to update together"
    )
    apply_parser.add_argument(
        "--start-from", help="a data folder to copy if the store is new"
    )

    report_parser = subparsers.add_parser(
        "report", parents=[monthly_parser], help="report from loaded tables"
    )
    report_parser.set_defaults(command=_run_report_command)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job on a data folder"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--month", type=Month.parse, help="yyyy-MM, for jobs about one month"
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser, _build_target_parser(False)], help="run SQL"
    )
    sql_parser.set_defaults(command=_run_sql_command)
    sql_parser.add_argument(
        "data_dir", nargs="?", help="a data folder, instead of loaded tables"
    )
    sql_parser.add_argument(
        "text", help="may use the parameters :month_start and :year_month"
    )
    sql_parser.add_argument(
        "--month", type=Month.parse, default=DEFAULT_MONTH, help="yyyy-MM"
    )

    restore_parser = subparsers.add_parser(
        "restore", help="write archived deliveries back to files"
    )
    restore_parser.set_defaults(command=_run_restore_command)
    restore_parser.add_argument("data_dir")
    restore_parser.add_argument("folder")

    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)
