"""Totals and files that come in batches, each batch counting once however often it is merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import weighted_mean
from tally.operators.joins import join_checked
from tally.plans import academic
from tally.streaming.batches import read_batches, write_batch

TOTALS_KEY = ["student_id", "name", "program"]
_TOTALS = "student_id bigint, name string, program string, total_credits bigint, total_points bigint"
_DELIVERIES = "file_id bigint, file_name string, closed_at timestamp, arrived_at timestamp, body string"


def merge_grade_batch(path: str, batch_id: str, grades: DataFrame, courses: DataFrame, students: DataFrame) -> None:
    """Store the credits and grade points that one batch of grades adds to each student."""
    write_batch(academic.student_totals(grades, courses, students).select(*TOTALS_KEY, "total_credits", "total_points"), path, batch_id)


def stored_student_totals(spark: SparkSession, path: str) -> DataFrame:
    """Credits, grade points and weighted average per student-program group over all stored batches."""
    totals = read_batches(spark, path, _TOTALS).groupBy(*TOTALS_KEY).agg(
        F.sum("total_credits").alias("total_credits"), F.sum("total_points").alias("total_points"))
    return totals.withColumn("average", weighted_mean("total_points", "total_credits"))


def merge_deliveries(path: str, batch_id: str, deliveries: DataFrame) -> None:
    """Store one batch of landing-log rows. File ids are unique within a batch."""
    write_batch(deliveries.select("file_id", "file_name", "closed_at", "arrived_at", "body"), path, batch_id)


def latest_in_batches(rows: DataFrame) -> DataFrame:
    """Rows of each file name's latest delivery, with the number of its ``deliveries``.

    The latest has the greatest arrived_at, then file_id; of one that came in two batches, one copy
    counts. Only names that came more than once are joined, so bodies stay where they are read.
    """
    delivery = F.struct("arrived_at", "file_id", "batch")
    repeated = (rows.groupBy("file_name", "file_id").agg(F.max(delivery).alias("last"), F.min(delivery).alias("first"))
                    .groupBy("file_name").agg(F.max("last").alias("_last"), F.min("first").alias("_first"), F.count(F.lit(1)).alias("_deliveries"))
                    .where("_last != _first").drop("_first"))
    joined = join_checked(rows, repeated, "file_name", "left")
    return (joined.where(F.col("_last").isNull() | (delivery == F.col("_last")))
                  .withColumn("deliveries", F.coalesce("_deliveries", F.lit(1).cast("long"))).drop("_last", "_deliveries"))


def stored_latest_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The latest delivery of every file name over all stored batches."""
    return latest_in_batches(read_batches(spark, path, _DELIVERIES)).select(
        "file_name", "file_id", "closed_at", "arrived_at", "body", "deliveries")
