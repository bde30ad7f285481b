"""Closing each business day's register sales, and correcting them afterwards.

A day is the UTC date on which registers closed their files. Its books close ``DAYS_OPEN`` days after
it began, at midnight UTC, with the files that have arrived by then, each in its latest delivery by
then. Files that come later, or again, never change closed sales: they show as corrections.

Only narrow rows are shuffled. Each delivery is reduced to one sum where its body is read, and which
deliveries count is found on key columns.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import exact_sum, utc_day
from tally.operators import join_null_safe
from tally.plans import sales
from tally.sources.registers import is_data_file, parse_documents
from tally.workspace import checkpoint_dir, fresh_folder

DAYS_OPEN = 2


def _closing(day) -> F.col:
    """Microseconds since 1970 at which the books of a day close."""
    return (F.unix_date(day).cast("long") + DAYS_OPEN) * F.lit(86_400_000_000)


def counting_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries that count at their day's close or now: file_id, at_close, now.

    A delivery counts until the next one of its file name arrives, whatever day that one is for.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    keys = files.where(is_data_file()).select(
        "file_id", "file_name", "arrived_at", _closing(utc_day("closed_at")).alias("_close"))
    following = F.lead(F.unix_micros("arrived_at")).over(order)
    return keys.select(
        "file_id", ((F.unix_micros("arrived_at") < F.col("_close")) & F.coalesce(following >= F.col("_close"), F.lit(True))).alias("at_close"),
        following.isNull().alias("now")).where("at_close OR now")


def _sum_of(days: DataFrame, flag: str, name: str) -> DataFrame:
    return days.where(F.col(flag)).groupBy("register_id", "day").agg(exact_sum("sales").alias(name))


def sales_day_close_job(files: DataFrame, closed_path: str, corrections_path: str, quarantine_path: str) -> DataFrame:
    """Close the days whose time has come, write corrections, and return both as one table.

    ``closed_path`` gains the days that close for the first time, one Parquet folder a day; days that
    it holds are read from it and never computed or written again. A day whose time has come is one
    that ended its ``DAYS_OPEN`` before the latest arrival. ``corrections_path`` is replaced by the
    registers and days whose sales differ now, ``quarantine_path`` by the current malformed files.

    Returns register_id, day, closed_sales, final_sales and correction = final_sales - closed_sales. A
    side without files or valued lines is 0. Days still open show what they would close with.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    lines = sales.document_lines(parse_documents(files.where(is_data_file())))
    sums = (lines.groupBy("file_id", "file_name", "arrived_at", "closed_at", "malformed", "register_id")
                 .agg(exact_sum("line_total").alias("sales"), F.count_if("is_item").alias("lines")))
    folder = fresh_folder(spark, "day-close")
    (sums.join(counting_deliveries(files), "file_id").withColumn("day", utc_day("closed_at")).write.parquet(f"{folder}/files"))
    counted = spark.read.parquet(f"{folder}/files")
    (counted.where("malformed AND now").select("file_id", "file_name", "arrived_at").write.mode("overwrite").parquet(quarantine_path))
    days = counted.where("lines > 0")

    latest = files.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    held = _stored_days(spark, closed_path)
    due = (_closing(F.col("day")) <= latest) & ~F.col("day").isin(held)
    # A day without sales by its close gets its folder too, or a later run would close it again.
    opened = days.where(due).select("register_id", "day").distinct()
    closing = join_null_safe(opened, _sum_of(days.where(due), "at_close", "closed_sales"), ["register_id", "day"], "left")
    (closing.select("register_id", F.coalesce("closed_sales", F.lit(0)).alias("closed_sales"), "day")
            .repartition("day").write.mode("append").partitionBy("day").parquet(closed_path))
    shut = _stored_days(spark, closed_path)
    still_open = _sum_of(days.where(~F.col("day").isin(shut)), "at_close", "closed_sales")
    closed = still_open if not shut else still_open.unionByName(
        spark.read.schema("register_id string, closed_sales bigint, day date").parquet(closed_path).select("register_id", "day", "closed_sales"))
    both = join_null_safe(closed, _sum_of(days, "now", "final_sales"), ["register_id", "day"], "full")
    amounts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("closed_sales", "final_sales")]
    result = both.select("register_id", "day", *amounts).withColumn("correction", F.col("final_sales") - F.col("closed_sales"))
    result.where("correction != 0").write.mode("overwrite").parquet(corrections_path)
    return result


def _stored_days(spark, path: str) -> list[dt.date]:
    """Days that have a folder in the closed table: one for each business day."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return [dt.date.fromisoformat(name.removeprefix("day=")) for name in names if name.startswith("day=")]
