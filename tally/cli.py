"""Command-line entry points, for ``spark-submit`` or ``python -m tally``.

    academic-ranking STUDENTS COURSES GRADES --output DIR [--top N]
        Rank students by credit-weighted average within each program from the registrar's
        headerless CSV exports; write the ranking table to DIR and print it.
    sales-reports SOURCE --output DIR [--log] [--quarantine DIR]
        Build total_productos.csv, total_cajas.csv and metricas.csv in DIR from a folder of
        register JSON files (or, with --log, from a Parquet landing log); print the metrics.
    report NAME --tables FOLDER [--rows N]
        Print any report of ``tally.reports`` over a folder of Parquet tables.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tally import reports
from tally.plans import jobs
from tally.sources import read_register_files, read_register_folder


def available_reports() -> dict:
    """Report functions of ``tally.reports``: public functions of (spark, folder)."""
    found = {}
    for name, fn in vars(reports).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != reports.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and name != "table":
            found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    ranking = commands.add_parser("academic-ranking")
    ranking.add_argument("students")
    ranking.add_argument("courses")
    ranking.add_argument("grades")
    ranking.add_argument("--output", required=True)
    ranking.add_argument("--top", type=int, default=2)
    sales = commands.add_parser("sales-reports")
    sales.add_argument("source")
    sales.add_argument("--output", required=True)
    sales.add_argument("--log", action="store_true", help="SOURCE is a Parquet landing log")
    sales.add_argument("--quarantine")
    report = commands.add_parser("report", epilog="reports: " + ", ".join(sorted(available_reports())))
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--rows", type=int, default=20)
    return parser


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tally {args.command}").getOrCreate()
    if args.command == "academic-ranking":
        result = jobs.academic_ranking_job(spark, args.students, args.courses, args.grades,
                                           args.output, args.top)
        result.orderBy("program", "rank", "student_id").show(1000, truncate=False)
    elif args.command == "sales-reports":
        files = (read_register_files(spark, args.source) if args.log
                 else read_register_folder(spark, args.source))
        jobs.register_sales_job(files, args.output, args.quarantine).show(truncate=False)
    else:
        build = available_reports().get(args.name)
        if build is None:
            print(f"unknown report: {args.name}", file=sys.stderr)
            return 2
        build(spark, args.tables).show(args.rows, truncate=False)
    return 0
