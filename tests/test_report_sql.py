"""Every report with an SQL statement returns exactly what the statement returns, on the sf0.01 and
the deliberately messy (nulls, repeated rows and keys) tables."""

import duckdb
import pytest

from tally import reports
from tally.report_sql import report_statements
from tally.plans import jobs
from tally.sources import read_courses_csv, read_grades_csv, read_students_csv

from tests.helpers import rows, sql_rows

TABLES = ["students", "courses", "grades", "register_files"]
CSV_READERS = {"scan_students_csv": ("students", read_students_csv),
               "scan_courses_csv": ("courses", read_courses_csv),
               "scan_grades_csv": ("grades", read_grades_csv)}
JOBS = {"academic_ranking_job", "transcript_table_job"}
# Merges take their input in batches; tests/test_incremental.py covers them.
MERGES = {"student_totals_merge", "register_files_latest"}
REPORTS = sorted(n for n in report_statements() if n not in set(CSV_READERS) | JOBS | MERGES)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def check(df, con, name):
    relation = con.sql(report_statements()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in relation.columns]
    assert rows(df) == sql_rows(relation)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    check(getattr(reports, name)(spark, sf001), duck(sf001), name)


@pytest.mark.parametrize("name", ["student_totals", "top_students_per_program", "best_student_per_program",
                                  "student_rank_all", "program_average_percentiles", "unmatched_grades",
                                  "cross_program_credits", "line_totals", "sales_metrics",
                                  "register_percentiles", "malformed_register_files", "scan_register_json",
                                  "product_name_variants", "program_name_variants", "export_single_csv",
                                  "product_master_job", "price_history_job", "refund_audit_job",
                                  "ranking_correction_job", "grade_statistics_release_job", "course_recommendation_job"])
def test_report_matches_sql_on_messy_tables(spark, odd, name):
    check(getattr(reports, name)(spark, odd), duck(odd), name)


def stage_csv(spark, folder, name, target):
    (spark.read.parquet(f"{folder}/{name}.parquet")
          .write.options(header=False, escape='"', ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False).csv(target))
    return target


@pytest.mark.parametrize("name", sorted(CSV_READERS))
def test_csv_readers_round_trip(spark, odd, tmp_path, name):
    table, reader = CSV_READERS[name]
    df = reader(spark, stage_csv(spark, odd, table, str(tmp_path / table)))
    check(df, duck(odd), name)


def test_jobs_from_csv_match_sql(spark, odd, tmp_path):
    paths = [stage_csv(spark, odd, t, str(tmp_path / t)) for t in ("students", "courses", "grades")]
    con = duck(odd)
    ranking = jobs.academic_ranking_job(spark, *paths, str(tmp_path / "ranking"))
    check(ranking, con, "academic_ranking_job")
    transcript = jobs.transcript_table_job(spark, *paths, str(tmp_path / "transcript"))
    check(transcript, con, "transcript_table_job")
    again = jobs.academic_ranking_job(spark, *paths, str(tmp_path / "ranking"))
    check(again, con, "academic_ranking_job")


def test_sales_job_outputs_match_sql(spark, odd, tmp_path):
    from tally.plans import sales_sql
    con = duck(odd)
    out, quarantine = str(tmp_path / "reports"), str(tmp_path / "quarantine")
    metrics = jobs.register_sales_job(reports.table(spark, odd, "register_files"), out, quarantine)
    assert rows(metrics) == sql_rows(con.sql(sales_sql.HEADLINE_METRICS))
    assert rows(spark.read.parquet(quarantine)) == sql_rows(con.sql(sales_sql.MALFORMED_FILES))
    registers = reports.read_numbered_report(spark, f"{out}/total_cajas.csv", reports.REGISTER_SALES_SCHEMA)
    assert rows(registers) == sql_rows(con.sql(sales_sql.REGISTER_REPORT_LINES))
    products = reports.read_numbered_report(spark, f"{out}/total_productos.csv", reports.PRODUCT_UNITS_SCHEMA)
    ordered = con.sql(sales_sql.DOCUMENT_STAGES + """
        SELECT (row_number() OVER (ORDER BY units DESC NULLS LAST, product ASC NULLS FIRST))::INT AS pos,
               product, units FROM products""")
    assert rows(products) == sql_rows(ordered)
