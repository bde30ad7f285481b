"""Ready-to-run reports over a folder of Parquet tables.

Each function takes a session and a folder holding ``students``, ``courses``, ``grades`` and
``register_files`` as ``<name>.parquet`` and returns a lazy DataFrame (a few also write a
table or a report, as their docstrings say). The academic reports read the three registrar
tables; the sales reports read the register landing log.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas
from tally.plans import academic, baskets, day_close, jobs, sales
from tally.plans import course_difficulty as difficulty
from tally.plans import demand_forecast, grade_release, price_history, product_master, recommendations
from tally.plans import refund_audit as refunds
from tally.sources import current_files, read_csv_report, write_csv, write_single_csv
from tally.streaming import lines_so_far, run_register_sales_stream, run_top_students_stream, top_students_so_far
from tally.workspace import fresh_folder, output_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _academic(spark, folder):
    return (table(spark, folder, "grades"), table(spark, folder, "courses"),
            table(spark, folder, "students"))


def _averages(spark, folder):
    return academic.weighted_averages(academic.student_totals(*_academic(spark, folder)))


def _docs(spark, folder):
    return sales.documents(table(spark, folder, "register_files"))


def _lines(spark, folder):
    return sales.valued_lines(_docs(spark, folder))


def _totals(spark, folder):
    return sales.lines_to_total(table(spark, folder, "register_files"))


# ---------------------------------------------------------------- academic

def join_grades_courses(spark, folder):
    """Grades with their course's credits and offering program."""
    grades, courses, _ = _academic(spark, folder)
    return academic.grades_with_courses(grades, courses)


def join_transcript(spark, folder):
    """Graded attempts with credits, the student's name and own program."""
    return academic.transcript(*_academic(spark, folder))


def grade_points(spark, folder):
    """Transcript rows with grade x credits."""
    return academic.grade_points(academic.transcript(*_academic(spark, folder)))


def student_totals(spark, folder):
    """Credits and grade points per (student, name, program)."""
    return academic.student_totals(*_academic(spark, folder))


def weighted_average(spark, folder):
    """Credit-weighted average per student-program group."""
    return _averages(spark, folder)


def top_students_per_program(spark, folder, n: int = 2):
    """Top ``n`` students per program by weighted average, ties kept."""
    return academic.top_students(_averages(spark, folder), n)


def best_student_per_program(spark, folder):
    """One best student per program."""
    return academic.best_students(_averages(spark, folder))


def student_leaderboard(spark, folder):
    """Twenty best weighted averages overall, in order."""
    return academic.leaderboard(_averages(spark, folder), 20)


def student_rank_all(spark, folder):
    """Every student-program group ranked within its program."""
    return academic.rank_students(_averages(spark, folder))


def program_average_percentiles(spark, folder):
    """Groups at the 25th, 50th and 75th positional percentiles of average per program."""
    return academic.average_percentiles(_averages(spark, folder))


def average_quantiles_approx(spark, folder):
    """Approximate quartiles of weighted averages per program."""
    return academic.average_quartiles_approx(_averages(spark, folder))


def unmatched_grades(spark, folder):
    """Grade rows the ranking drops, with the reason; written as a quarantine table."""
    dropped = academic.unmatched_grades(*_academic(spark, folder))
    return jobs.write_table(dropped, output_folder(spark, "unmatched-grades", folder))


def duplicate_student_ids(spark, folder):
    """Student ids on more than one student row."""
    return academic.duplicate_student_ids(table(spark, folder, "students"))


def retaken_courses(spark, folder):
    """Courses attempted more than once by the same student."""
    return academic.retaken_courses(table(spark, folder, "grades"))


def course_grade_stats(spark, folder):
    """Attempts, students and mean grade per course."""
    return academic.course_grade_stats(table(spark, folder, "grades"))


def grade_histogram(spark, folder):
    """Transcript attempts per (student program, grade)."""
    return academic.grade_histogram(*_academic(spark, folder))


def program_summary(spark, folder):
    """Ranked groups and spread of averages per program."""
    return academic.program_summary(_averages(spark, folder))


def program_name_variants(spark, folder):
    """Program spellings differing only in case or spacing."""
    return academic.program_name_variants(table(spark, folder, "students"),
                                          table(spark, folder, "courses"))


def cross_program_credits(spark, folder):
    """Credits from own-program versus other-program courses per student program."""
    return academic.cross_program_credits(*_academic(spark, folder))


# ---------------------------------------------------------------- sales

def scan_register_json(spark, folder):
    """Current well-formed register files with register id and sizes; malformed current
    files are written to a quarantine table."""
    docs = _docs(spark, folder)
    jobs.write_table(sales.malformed_files(docs), output_folder(spark, "register-json-quarantine", folder))
    return sales.document_sizes(docs)


def malformed_register_files(spark, folder):
    """Current register files that are not register documents; written as a quarantine."""
    bad = sales.malformed_files(_docs(spark, folder))
    return jobs.write_table(bad, output_folder(spark, "malformed-register-files", folder))


def explode_purchases(spark, folder):
    """One row per purchase."""
    return sales.purchases(_docs(spark, folder))


def flatten_items(spark, folder):
    """One row per item, raw fields as text."""
    return sales.items(_docs(spark, folder))


def line_totals(spark, folder):
    """Item rows valued: quantity x unit price, truncated."""
    return sales.line_totals(_lines(spark, folder))


def invalid_register_items(spark, folder):
    """Item lines that cannot be valued, with the reason; written as a quarantine."""
    bad = sales.invalid_items(_lines(spark, folder))
    return jobs.write_table(bad, output_folder(spark, "invalid-register-items", folder))


def purchase_totals(spark, folder):
    """Items and value per purchase."""
    return sales.purchase_totals(_docs(spark, folder))


def basket_size_histogram(spark, folder):
    """Purchases per basket size."""
    return sales.basket_sizes(sales.purchase_totals(_docs(spark, folder)))


def union_register_batches(spark, folder):
    """Files closed before May (batch a) and from April on (batch b), loaded separately and
    combined with duplicates kept."""
    timed = sales.document_sizes(_docs(spark, folder), keep=["closed_at"])
    utc = dt.timezone.utc
    batch_a = sales.closed_between(timed, None, dt.datetime(2026, 5, 1, tzinfo=utc))
    batch_b = sales.closed_between(timed, dt.datetime(2026, 4, 1, tzinfo=utc), None)
    return sales.union_batches({"a": batch_a, "b": batch_b}).select(
        "batch", "file_id", "register_id", "n_purchases")


def register_count(spark, folder):
    """Number of registers in the sales data."""
    return sales.register_count(sales.register_totals(_totals(spark, folder)))


def product_units(spark, folder):
    """Units sold per product."""
    return sales.product_totals(_totals(spark, folder)).select("product", "units")


def product_revenue(spark, folder):
    """Revenue per product."""
    return sales.product_totals(_totals(spark, folder)).select("product", "revenue")


def register_totals(spark, folder):
    """Sales per register."""
    return sales.register_totals(_totals(spark, folder))


def top_register(spark, folder):
    """Register with the highest sales."""
    return sales.top_register(sales.register_totals(_totals(spark, folder)))


def bottom_register(spark, folder):
    """Register with the lowest sales (NULL lowest)."""
    return sales.bottom_register(sales.register_totals(_totals(spark, folder)))


def top_product_by_units(spark, folder):
    """Product with the most units."""
    return sales.top_product(sales.product_totals(_totals(spark, folder)), "units")


def top_product_by_revenue(spark, folder):
    """Product with the most revenue."""
    return sales.top_product(sales.product_totals(_totals(spark, folder)), "revenue")


def register_percentiles(spark, folder):
    """Registers at the 25th, 50th and 75th positional percentiles of sales."""
    return sales.register_percentiles(sales.register_totals(_totals(spark, folder)))


def sales_metrics(spark, folder):
    """The seven headline metrics."""
    totals, products = sales.sales_summary(_totals(spark, folder))
    return sales.sales_metrics(totals, products)


def product_leaderboard(spark, folder):
    """Ten products with the highest revenue, with units."""
    return sales.product_leaderboard(sales.product_totals(_totals(spark, folder)), 10)


def register_product_totals(spark, folder):
    """Units and revenue per product within each register."""
    return sales.register_product_totals(_totals(spark, folder))


def top_products_per_register(spark, folder):
    """Each register's top three products by revenue, ties kept."""
    return sales.top_products_per_register(sales.register_product_totals(_totals(spark, folder)), 3)


def daily_register_sales(spark, folder):
    """Sales per register per UTC day of closing."""
    return sales.daily_register_sales(_lines(spark, folder))


def late_register_files(spark, folder):
    """Current files that arrived more than a day after closing."""
    return sales.late_files(current_files(table(spark, folder, "register_files")))


def product_name_variants(spark, folder):
    """Product spellings differing only in case, spacing or Unicode form."""
    return sales.product_name_variants(_lines(spark, folder))


def register_sales_quantiles_approx(spark, folder):
    """Approximate quartiles of register sales."""
    return sales.register_sales_quantiles_approx(sales.register_totals(_totals(spark, folder)))


def distinct_products_approx(spark, folder):
    """Approximate distinct products per register and overall."""
    return sales.distinct_products_approx(_lines(spark, folder))


def top_products_approx(spark, folder):
    """Heavy-hitter products by units with bounded counting error."""
    return sales.top_products_approx(_lines(spark, folder))


PRODUCT_UNITS_SCHEMA = T.StructType([T.StructField("product", T.StringType()),
                                     T.StructField("units", T.LongType())])
REGISTER_SALES_SCHEMA = T.StructType([T.StructField("register_id", T.StringType()),
                                      T.StructField("sales", T.LongType())])


def export_csv(spark, folder):
    """Write units per product as a CSV folder with header and read it back."""
    target = output_folder(spark, "product-units-csv", folder)
    write_csv(sales.product_totals(_totals(spark, folder)).select("product", "units"), target)
    return read_csv_report(spark, target, PRODUCT_UNITS_SCHEMA)


def export_single_csv(spark, folder):
    """Deliver sales per register as one ordered total_cajas.csv and read it back with the
    line position of each row."""
    target = f"{output_folder(spark, 'register-report', folder)}/{schemas.REGISTER_REPORT[0]}"
    totals = sales.register_totals(_totals(spark, folder))
    write_single_csv(totals, target, schemas.REGISTER_REPORT[1],
                     [F.desc_nulls_last("sales"), F.asc_nulls_first("register_id")])
    return read_numbered_report(spark, target, REGISTER_SALES_SCHEMA)


def read_numbered_report(spark, path, schema):
    """Read a single-file report with pos = 1-based line number after the header.

    The report is one file read with ``multiLine``, which makes it a single unsplittable
    input split: one task reads it in order, and the monotonically increasing id of that one
    partition is exactly the row's index, so no window or sort is needed.
    """
    rows = read_csv_report(spark, path, schema)
    pos = (F.monotonically_increasing_id() + 1).cast("int")
    return rows.select(pos.alias("pos"), *schema.fieldNames())


def register_sales_job(spark, folder):
    """The whole sales job: three reports written, metrics returned."""
    files = table(spark, folder, "register_files")
    return jobs.register_sales_job(files, output_folder(spark, "sales-reports", folder),
                                   quarantine_path=output_folder(spark, "sales-quarantine", folder))


def register_files_ingest(spark, folder):
    """Flat item table of the current register files, malformed ones quarantined."""
    out = output_folder(spark, "register-items", folder)
    return jobs.register_files_ingest(table(spark, folder, "register_files"),
                                      f"{out}/items", f"{out}/quarantine")


def strict_register_load_job(spark, folder):
    """Register files loaded by hour of arrival, all or nothing: one malformed file refuses its hour."""
    out = output_folder(spark, "strict-register-load", folder)
    return jobs.strict_register_load_job(table(spark, folder, "register_files"), f"{out}/items", f"{out}/refused")


def products_bought_together(spark, folder):
    """Products bought in the same purchase at least once in a thousand purchases, with their lift."""
    return baskets.products_bought_together(_docs(spark, folder))


def course_difficulty(spark, folder):
    """Mean grade per course, and the grade an average student would get there."""
    return difficulty.course_difficulty(table(spark, folder, "grades"))


def sales_day_close_job(spark, folder):
    """Sales per register and day as closed on time, as known now, and the correction between them."""
    out = fresh_folder(spark, "day-close-job")
    return day_close.sales_day_close_job(table(spark, folder, "register_files"), f"{out}/closed", f"{out}/corrections", f"{out}/quarantine")


def product_master_job(spark, folder):
    """Units and revenue per real product, whatever the spelling; the mapping of spellings is written."""
    return product_master.product_master_job(_lines(spark, folder), output_folder(spark, "product-spellings", folder))


def price_history_job(spark, folder):
    """Each product's price over time; the price list is written in place of the earlier one."""
    return price_history.price_history_job(_lines(spark, folder), output_folder(spark, "price-list", folder))


def product_demand_forecast_job(spark, folder):
    """Forecast of each product's units for the latest week from the weeks before it."""
    return demand_forecast.demand_forecast(_lines(spark, folder))


def refund_audit_job(spark, folder):
    """Refunds with the part that no earlier sale at the same price covers."""
    return refunds.refund_audit(_lines(spark, folder))


def grade_statistics_release_job(spark, folder):
    """Grade statistics per program and course, small groups of students withheld."""
    return grade_release.grade_statistics_release(*_academic(spark, folder))


def course_recommendation_job(spark, folder):
    """Five courses for each student, by what students with similar courses took."""
    return recommendations.course_recommendations(table(spark, folder, "grades"), table(spark, folder, "courses"))


def ranking_correction_job(spark, folder):
    """Published places in the academic ranking beside those without double counting."""
    return academic.ranking_correction(*_academic(spark, folder))


# ---------------------------------------------------------------- incremental

def _register_stream(spark, folder):
    work = fresh_folder(spark, "register-stream")
    run_register_sales_stream(spark, f"{folder.rstrip('/')}/register_files.parquet", f"{work}/checkpoint", f"{work}/files")
    return lines_so_far(spark, f"{work}/files")


def register_sales_stream(spark, folder):
    """Sales per register, kept by the register-file stream."""
    return sales.register_totals(_register_stream(spark, folder))


def product_totals_stream(spark, folder):
    """Units and revenue per product, kept by the register-file stream."""
    return sales.product_totals(_register_stream(spark, folder))


def sales_metrics_stream(spark, folder):
    """The seven headline metrics of what the register-file stream keeps."""
    return sales.sales_metrics(*sales.sales_summary(_register_stream(spark, folder)))


def top_students_stream(spark, folder):
    """Top two students per program while grades stream in."""
    work = fresh_folder(spark, "stream-top-students")
    run_top_students_stream(spark, f"{folder.rstrip('/')}/grades.parquet", table(spark, folder, "courses"), table(spark, folder, "students"),
                            f"{work}/checkpoint", f"{work}/totals")
    return top_students_so_far(spark, f"{work}/totals")


def register_basket_stats(spark, folder):
    """Basket counts, sizes and values per register."""
    return sales.register_basket_stats(sales.purchase_totals(_docs(spark, folder)))


def product_price_points(spark, folder):
    """Distinct unit prices and price range per product."""
    return sales.product_price_points(_lines(spark, folder))


def redelivered_files(spark, folder):
    """File names delivered more than once, with the delivery that counts."""
    return sales.redelivered_files(table(spark, folder, "register_files"))


def average_bands(spark, folder):
    """Student-program groups per program and 10-point band of weighted average."""
    return academic.average_bands(_averages(spark, folder), 10)


def cross_listed_courses(spark, folder):
    """Course codes listed more than once in the catalogue."""
    return academic.cross_listed_courses(table(spark, folder, "courses"))


def register_arrival_delays(spark, folder):
    """Files, late files and arrival delays per register."""
    return sales.register_arrival_delays(current_files(table(spark, folder, "register_files")))
