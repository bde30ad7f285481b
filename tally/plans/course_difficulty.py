"""How hard courses are graded, allowing for how strong their students are."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import checkpoint_dir

TOLERANCE = 1e-5
MAX_ROUNDS = 500
BROADCAST_COURSES = 5_000_000


def course_difficulty(grades: DataFrame) -> DataFrame:
    """Per course: attempts, mean_grade and adjusted_grade, the grade expected there of an average student.

    With m the mean of all grades, every student gets a number a and every course a number d such
    that the squares of grade - m - a - d over all rows, of all a and of all d have the smallest sum;
    adjusted_grade is m + d. A low one means a hard course. Rows without student, course or grade
    don't count; repeated rows and retakes each do.

    The students' numbers follow from the courses', which leaves one linear equation per course.
    They are solved by conjugate gradients: each round multiplies by the equations' matrix in one
    pass over the (student, course) counts. These are dealt by student once and stay where they are;
    a round sends them the courses' numbers and shuffles only sums per course. It ends when the
    remaining error is far below a thousandth of a grade.
    """
    spark = grades.sparkSession
    checkpoint_dir(spark)
    rows = grades.where("student_id IS NOT NULL AND course_id IS NOT NULL AND grade IS NOT NULL")
    student = Window.partitionBy("student_id")
    taken = (rows.select("student_id", "course_id", "grade").repartition("student_id").groupBy("student_id", "course_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("grade").cast("long")).alias("points"))
                 .withColumn("of_student", F.sum("n").over(student)).persist())

    def per_course(value, rows: DataFrame, *more) -> DataFrame:
        """Sum over each course's attempts of its students' totals of ``value``, spread over their attempts."""
        share = F.col("n") / (F.col("of_student") + 1)
        return rows.withColumn("_sum", F.sum(value).over(student)).groupBy("course_id").agg(F.sum(share * F.col("_sum")).alias("spread"), *more)

    try:
        totals = taken.agg(F.sum("n").alias("n"), F.sum("points").alias("points")).first()
        mean = totals["points"] / totals["n"] if totals["n"] else 0.0
        courses = (per_course(F.col("points") - mean * F.col("n"), taken, F.sum("n").alias("attempts"), F.sum("points").alias("points"))
                   .withColumn("left", F.col("points") - mean * F.col("attempts") - F.col("spread")))
        scale = F.col("attempts") + 1
        state = courses.select("course_id", "attempts", "points", F.lit(0.0).alias("d"), "left", (F.col("left") / scale).alias("step")).checkpoint()
        size, found = state.agg(F.sum(F.col("left") ** 2 / scale), F.count(F.lit(1))).first()
        size = size or 0.0
        # Left to its own estimate of their size, Spark would shuffle all counts in every round.
        sent = F.broadcast if found <= BROADCAST_COURSES else lambda step: step
        for _ in range(MAX_ROUNDS):
            if math.sqrt(size) <= TOLERANCE:
                break
            moved = taken.join(sent(state.select("course_id", "step")), "course_id")
            turned = (state.join(per_course(F.col("n") * F.col("step"), moved), "course_id")
                           .withColumn("turn", scale * F.col("step") - F.col("spread")).drop("spread").checkpoint())
            sums = turned.agg(F.sum(F.col("step") * F.col("turn")), F.sum(F.col("left") * F.col("turn") / scale),
                              F.sum(F.col("turn") ** 2 / scale)).first()
            along = size / sums[0]
            new_size = max(size - 2 * along * sums[1] + along**2 * sums[2], 0.0)
            left = F.col("left") - along * F.col("turn")
            state = turned.select("course_id", "attempts", "points", (F.col("d") + along * F.col("step")).alias("d"), left.alias("left"),
                                  (left / scale + new_size / size * F.col("step")).alias("step"))
            size = new_size
        else:
            raise RuntimeError(f"no solution after {MAX_ROUNDS} rounds")
        return state.select("course_id", "attempts", (F.col("points") / F.col("attempts")).alias("mean_grade"),
                            (F.col("d") + mean).alias("adjusted_grade")).checkpoint()
    finally:
        taken.unpersist()
