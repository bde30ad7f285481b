"""Batch jobs: read inputs, compute, and write tables or reports that a rerun replaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas
from tally.functions import exact_sum, line_value
from tally.operators.joins import join_checked
from tally.plans import academic, sales
from tally.sources import (
    publish_single_csv, read_courses_csv, read_csv_report, read_grades_csv, read_students_csv,
    stage_single_csv,
)
from tally.workspace import fresh_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing earlier contents, and return
    the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def transcript_table_job(spark: SparkSession, students_path, courses_path, grades_path,
                         output_path: str) -> DataFrame:
    """Read the three registrar CSV exports and write the transcript table."""
    students = read_students_csv(spark, students_path)
    courses = read_courses_csv(spark, courses_path)
    grades = read_grades_csv(spark, grades_path)
    return write_table(academic.transcript(grades, courses, students), output_path)


def academic_ranking_job(spark: SparkSession, students_path, courses_path, grades_path,
                         output_path: str, n: int = 2) -> DataFrame:
    """Read the registrar CSV exports, rank students by credit-weighted average within each
    program and write the top ``n`` (ties kept) as a table."""
    students = read_students_csv(spark, students_path)
    courses = read_courses_csv(spark, courses_path)
    grades = read_grades_csv(spark, grades_path)
    averages = academic.weighted_averages(academic.student_totals(grades, courses, students))
    return write_table(academic.top_students(averages, n), output_path)


METRICS_SCHEMA = T.StructType([T.StructField("metric", T.StringType()),
                               T.StructField("value", T.StringType())])


def register_sales_job(files: DataFrame, output_dir: str, quarantine_path: str | None = None,
                       mode: str = "PERMISSIVE") -> DataFrame:
    """The sales job over a register landing log.

    Selects current data files, quarantines malformed ones (listed in ``quarantine_path``,
    by default ``_malformed_files`` beside the reports; in mode FAILFAST one stops the job), values every item line and writes three single-file CSV reports into
    ``output_dir``: total_productos.csv (units per product), total_cajas.csv (sales per
    register) and metricas.csv (the seven headline metrics). All three are staged first and
    replace earlier reports only once every one is complete. Returns the metrics as read
    back from metricas.csv.

    Register totals, product totals and the quarantine list come from one checkpointed pass
    over the documents (``sales.job_summary``); the three reports and five winners read that
    small result.
    """
    spark = files.sparkSession
    base = output_dir.rstrip("/")
    totals, products, malformed = sales.job_summary(sales.documents(files, mode))
    write_table(malformed, quarantine_path or f"{base}/_malformed_files")
    product_file, product_header = schemas.PRODUCT_REPORT
    register_file, register_header = schemas.REGISTER_REPORT
    metrics_file, metrics_header = schemas.METRICS_REPORT
    staged = [
        (stage_single_csv(products.select("product", "units"), f"{base}/{product_file}",
                          product_header, [F.desc_nulls_last("units"), F.asc_nulls_first("product")]),
         f"{base}/{product_file}"),
        (stage_single_csv(totals, f"{base}/{register_file}", register_header,
                          [F.desc_nulls_last("sales"), F.asc_nulls_first("register_id")]),
         f"{base}/{register_file}"),
    ]
    labels = F.array(*[F.lit(m) for m in schemas.METRIC_LABELS])
    metrics = sales.sales_metrics(totals, products).withColumn(
        "_ord", F.array_position(labels, F.col("metric")))
    staged.append((stage_single_csv(metrics, f"{base}/{metrics_file}", metrics_header, ["_ord"]),
                   f"{base}/{metrics_file}"))
    for staging, target in staged:
        publish_single_csv(spark, staging, target)
    return read_csv_report(spark, f"{base}/{metrics_file}", METRICS_SCHEMA)


def _parsed_files(files: DataFrame) -> DataFrame:
    """Current files, parsed once and read back from an intermediate table.

    Jobs with several outputs read only the columns that each of them needs.
    """
    folder = fresh_folder(files.sparkSession, "parsed-files")
    sales.documents(files).write.parquet(folder)
    return files.sparkSession.read.parquet(folder)


def register_files_ingest(files: DataFrame, items_path: str, quarantine_path: str) -> DataFrame:
    """Load the current register files into a flat item table and quarantine malformed ones.

    Both outputs are replaced as a whole, so a rerun, or a rerun after a stop midway, ends
    with the same tables and no duplicated rows. Returns the item table read back.
    """
    docs = _parsed_files(files)
    write_table(sales.malformed_files(docs).select("file_id", "file_name"), quarantine_path)
    return write_table(sales.items(docs), items_path)


def strict_register_load_job(files: DataFrame, items_path: str, refused_path: str) -> DataFrame:
    """Load current register files by the UTC hour of their arrival, each hour all or nothing.

    One malformed file refuses its whole hour, so no report rests on part of a delivery. Items of the
    loaded hours replace the table at ``items_path``, the malformed files that refused the others the
    one at ``refused_path``. Returns one row per hour: batch_start, files, malformed, first_malformed
    (smallest file id), status (``loaded`` or ``refused``) and sales (NULL when refused or without a
    valued line).
    """
    hour = F.timestamp_micros(F.unix_micros("arrived_at") - F.pmod(F.unix_micros("arrived_at"), F.lit(3_600_000_000)))
    docs = _parsed_files(files).withColumn("batch_start", hour)
    seen = docs.select("file_id", "file_name", "arrived_at", "batch_start", "malformed")
    batches = seen.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("malformed").alias("malformed"),
        F.min(F.when(F.col("malformed"), F.col("file_id"))).alias("first_malformed")).checkpoint()
    write_table(seen.where("malformed").select("file_id", "file_name", "arrived_at", "batch_start"), refused_path)
    loaded = join_checked(docs, batches.where("malformed = 0").select("batch_start"), "batch_start", "left_semi", materialize=False)
    items = write_table(sales.items(loaded), items_path)
    per_file = (items.withColumn("line_total", line_value("quantity", "unit_price"))
                     .groupBy("file_id").agg(exact_sum("line_total").alias("sales")))
    totals = seen.join(per_file, "file_id").groupBy("batch_start").agg(exact_sum("sales").alias("sales"))
    return batches.join(totals, "batch_start", "left").select(
        "batch_start", "files", "malformed", "first_malformed",
        F.when(F.col("malformed") == 0, "loaded").otherwise("refused").alias("status"), "sales")
