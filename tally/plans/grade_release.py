"""Grade statistics that can be published without giving away the grades of a few students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators import join_null_safe
from tally.workspace import checkpoint_dir

FIGURES = ["students", "grades", "mean_grade"]


def grade_statistics_release(grades: DataFrame, courses: DataFrame, students: DataFrame, least: int = 5) -> DataFrame:
    """Students, grades and mean grade per program and course, and per program with a NULL course_id.

    The rows are the transcript's graded attempts, repeated ones included. No figure rests on fewer than
    ``least`` students, not even one found by subtracting a program's courses from its total. So a program with
    fewer has all figures withheld (NULL). In any other with too small a course, the smallest courses are
    withheld (by students, then course_id) until all small ones are, and they hold ``least`` students together.

    A course that isn't small has enough students by itself. So at most one is withheld besides the
    small ones, and only the few students of small courses have to be counted together.
    """
    checkpoint_dir(grades.sparkSession)
    listed = courses.where("course_id IS NOT NULL").groupBy("course_id").agg(F.count(F.lit(1)).alias("_listings"))
    taken = (grades.where("student_id IS NOT NULL AND grade IS NOT NULL").join(listed, "course_id").groupBy("student_id", "course_id")
                   .agg(F.sum("_listings").alias("n"), F.sum(F.col("grade").cast("long") * F.col("_listings")).alias("points")))
    enrolled = students.where("student_id IS NOT NULL").groupBy("student_id", "program").agg(F.count(F.lit(1)).alias("_copies"))
    attempts = (taken.join(enrolled, "student_id")
                     .select("program", "course_id", "student_id", (F.col("n") * F.col("_copies")).alias("n"),
                             (F.col("points") * F.col("_copies")).alias("points"))).checkpoint()
    figures = [F.count(F.lit(1)).alias("students"), F.sum("n").alias("grades"), (F.sum("points") / F.sum("n")).alias("mean_grade")]
    cells = attempts.groupBy("program", "course_id").agg(*figures).checkpoint()
    totals = (attempts.groupBy("program", "student_id").agg(F.sum("n").alias("n"), F.sum("points").alias("points"))
                      .groupBy("program").agg(*figures)).checkpoint()

    small = cells.where(F.col("students") < least).select("program", "course_id")
    together = (join_null_safe(attempts.select("program", "course_id", "student_id"), small, ["program", "course_id"], "left_semi")
                .groupBy("program").agg(F.countDistinct("course_id").alias("_small"), F.countDistinct("student_id").alias("_together")))
    enough = totals.select("program", (F.col("students") >= least).alias("_enough"))
    limits = join_null_safe(enough, together, ["program"], "left").select(
        "program", "_enough", F.when(F.col("_together") < least, F.col("_small") + 1).otherwise(F.coalesce("_small", F.lit(0))).alias("_withheld"))
    place = F.row_number().over(Window.partitionBy("program").orderBy("students", "course_id"))
    judged = join_null_safe(cells.withColumn("_place", place), limits, ["program"])
    shown = F.col("_enough") & (F.col("_place") > F.col("_withheld"))
    per_course = judged.select("program", "course_id", *[F.when(shown, F.col(c)).alias(c) for c in FIGURES])
    per_program = totals.select("program", F.lit(None).cast("long").alias("course_id"),
                                *[F.when(F.col("students") >= least, F.col(c)).alias(c) for c in FIGURES])
    return per_course.unionByName(per_program)
