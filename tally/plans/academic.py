"""Academic reports: transcripts, credit-weighted averages and rankings per degree program.

Inputs are three DataFrames with the registrar schemas (``tally.schemas``):
students (student_id, name, program), courses (course_id, credits, program) and
grades (student_id, course_id, grade). Keys are not unique: a student id may sit on several
student rows (double majors, repeated lines), a course code on several course rows
(cross-listing), and a student may take a course more than once. Joins therefore multiply
rows, exactly as a relational inner join does, and every repeated row counts.

Scale notes. Grades are by far the largest input. Every transcript aggregate is computed by
first aggregating grades (joined to the catalogue on the map side when the catalogue is
small) per student id, which collapses about twenty rows per student before any shuffle,
and only then joining the student rows. Because a transcript row is a graded attempt paired
with a student row of the same id, a sum over the transcript equals the per-student sum
times the number of identical student rows, so results are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally import schemas
from tally.functions import collapse_spaces, weighted_mean
from tally.operators import (
    approx_quantiles, first_in_order, join_checked, join_null_safe, leading_rows, positional_percentiles,
    rank_all, top_n_with_ties,
)

TRANSCRIPT_COLUMNS = ["student_id", "name", "course_id", "credits", "grade", "program"]
AVERAGE_COLUMNS = ["student_id", "name", "program", "total_credits", "total_points", "average"]


def grades_with_courses(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Each grade with its course's credits and offering program (inner join on course_id).

    A cross-listed course yields one row per listing; unknown or NULL course ids drop out.
    The catalogue does not grow with the data: Spark broadcasts it when its size estimate is
    under ``spark.sql.autoBroadcastJoinThreshold``, so the join runs inside the grade scan and
    a course taken by a large share of all students causes no skew. A catalogue above the
    threshold is joined with a sort-merge join, whose hot-course partitions adaptive
    execution splits.
    """
    return (grades.select("student_id", "course_id", "grade")
                  .join(courses.select("course_id", "credits", "program"), "course_id", "inner")
                  .select("student_id", "course_id", "credits", "grade", "program"))


def transcript(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Graded attempts with credits and the student's name and own program.

    The course's program is dropped: a course from another program counts under the
    student's program. Unknown and NULL student ids drop out; repeated student rows multiply.
    """
    graded = grades_with_courses(grades, courses).drop("program")
    return (graded.join(students.select("student_id", "name", "program"), "student_id", "inner")
                  .select(*TRANSCRIPT_COLUMNS))


def grade_points(transcript_rows: DataFrame) -> DataFrame:
    """Transcript rows plus points = grade x credits as a 64-bit integer (NULL if either is)."""
    return transcript_rows.withColumn(
        "points", F.col("grade").cast("long") * F.col("credits").cast("long"))


def _student_rows(students: DataFrame, cols) -> DataFrame:
    """Distinct student rows over ``cols`` with their multiplicity ``_copies``."""
    return (students.where(F.col("student_id").isNotNull())
                    .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))


def student_totals(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Credits and grade points summed per (student_id, name, program) of the transcript.

    NULL credits are ignored; a NULL grade adds credits but no points; a sum nobody
    contributes to is NULL. Retakes and repeated rows count every time.
    """
    graded = grades_with_courses(grades, courses)
    per_student = (graded.where(F.col("student_id").isNotNull())
                         .groupBy("student_id")
                         .agg(F.sum(F.col("credits").cast("long")).alias("_credits"),
                              F.sum(F.col("grade").cast("long") * F.col("credits")).alias("_points")))
    rows = _student_rows(students, ["student_id", "name", "program"])
    return (per_student.join(rows, "student_id", "inner")
                       .select("student_id", "name", "program",
                               (F.col("_credits") * F.col("_copies")).alias("total_credits"),
                               (F.col("_points") * F.col("_copies")).alias("total_points")))


def weighted_averages(totals: DataFrame) -> DataFrame:
    """Totals plus average = total_points / total_credits (double; NULL on zero credits)."""
    return totals.withColumn("average", weighted_mean("total_points", "total_credits"))


def top_students(averages: DataFrame, n: int = 2) -> DataFrame:
    """Students ranked at most ``n`` in their program by average, ties kept."""
    ranked = top_n_with_ties(averages, ["program"], "average", n)
    return ranked.select("program", "student_id", "name", "average", "rank")


def rank_students(averages: DataFrame) -> DataFrame:
    """Every student-program group with its rank in the program, no cut-off."""
    return rank_all(averages, ["program"], "average").select(
        "program", "student_id", "name", "average", "rank")


def ranking_correction(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Each ranked group's published average and place beside those without double counting.

    For the corrected ones, student lines and grade lines that are equal in every field count once, and a
    course has one row with the greatest of its credits, so that a cross-listed course counts an attempt
    once. Retakes with another grade all count. Both rankings hold the same groups.
    """
    group = ["student_id", "name", "program"]
    single = courses.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.max("credits").alias("credits"), F.max("program").alias("program"))
    once = student_totals(grades.select("student_id", "course_id", "grade").distinct(), single, students.select(*group).distinct())
    averages = lambda totals, name: weighted_averages(totals).select(*group, F.col("average").alias(name))
    both = join_null_safe(averages(student_totals(grades, courses, students), "published_average"),
                          averages(once, "corrected_average"), group)
    ranked = rank_all(both, ["program"], "published_average", "published_rank")
    return rank_all(ranked, ["program"], "corrected_average", "corrected_rank").select(
        *group, "published_average", "corrected_average", "published_rank", "corrected_rank")


def best_students(averages: DataFrame) -> DataFrame:
    """One row per program: the group with the highest average (NULL lowest); ties go to the
    smaller student_id, then the smaller name, NULL first in both."""
    order = [("average", True, False), ("student_id", False, True), ("name", False, True)]
    best = first_in_order(averages, ["program"], order, ["average", "student_id", "name"])
    return best.select("program", "average", "student_id", "name")


def leaderboard(averages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best averages overall with their 1-based position."""
    order = [F.desc_nulls_last("average"), F.asc_nulls_first("student_id"),
             F.asc_nulls_first("name"), F.asc_nulls_first("program")]
    return leading_rows(averages, order, n).select("pos", *AVERAGE_COLUMNS)


def average_percentiles(averages: DataFrame, pcts=schemas.QUARTILE_PCTS) -> DataFrame:
    """Per program, the groups at positional percentiles of average (ascending, NULL first,
    then student_id and name)."""
    order = [F.asc_nulls_first("average"), F.asc_nulls_first("student_id"),
             F.asc_nulls_first("name")]
    hits = positional_percentiles(averages, ["program"], order, pcts)
    return hits.select("program", "pct", "student_id", "name", "average")


def average_quartiles_approx(averages: DataFrame, pcts=schemas.QUARTILE_PCTS) -> DataFrame:
    """Approximate quartiles of average per program (bounded-memory sketches)."""
    return approx_quantiles(averages, ["program"], "average", pcts).select("program", "pct", "value")


def program_summary(averages: DataFrame) -> DataFrame:
    """Per program: groups, ranked groups and mean / max / min of the averages."""
    return averages.groupBy("program").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count("average").alias("ranked"),
        F.avg("average").alias("mean_average"),
        F.max("average").alias("max_average"),
        F.min("average").alias("min_average"))


def unmatched_grades(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Grade rows that produce no transcript row, with the first reason that applies:
    null_course, unknown_course, null_student, unknown_student.

    Grade rows are never shuffled to find them: the distinct student ids of the grades are
    combined on the map side and compared with the student table, and only the (normally
    few) unknown ids travel back, broadcast when their count allows.
    """
    known_courses = (courses.where(F.col("course_id").isNotNull())
                            .select("course_id").distinct()
                            .withColumn("_known_course", F.lit(True)))
    student_ids = students.where(F.col("student_id").isNotNull()).select("student_id")
    unknown_students = (grades.where(F.col("student_id").isNotNull()).select("student_id").distinct()
                              .join(student_ids, "student_id", "left_anti")
                              .withColumn("_unknown_student", F.lit(True)))
    flagged = join_checked(grades.select("student_id", "course_id", "grade")
                                 .join(known_courses, "course_id", "left"),
                           unknown_students, "student_id", "left")
    reason = (F.when(F.col("course_id").isNull(), "null_course")
               .when(F.col("_known_course").isNull(), "unknown_course")
               .when(F.col("student_id").isNull(), "null_student")
               .when(F.col("_unknown_student"), "unknown_student"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
                   .select("student_id", "course_id", "grade", "reason"))


def duplicate_student_ids(students: DataFrame) -> DataFrame:
    """Student ids on two or more rows, with distinct programs and names among them.

    Row counts per id come from a partial aggregate; the distinct counts are then taken over
    the rows of repeated ids only.
    """
    ids = students.where(F.col("student_id").isNotNull())
    repeated = (ids.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_rows"))
                   .where(F.col("n_rows") >= 2))
    return (join_checked(ids, repeated, "student_id", "inner")
              .groupBy("student_id")
              .agg(F.first("n_rows").alias("n_rows"),
                   F.countDistinct("program").alias("n_programs"),
                   F.countDistinct("name").alias("n_names")))


def retaken_courses(grades: DataFrame) -> DataFrame:
    """(student_id, course_id) pairs attempted more than once, with their grade range."""
    return (grades.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
                  .groupBy("student_id", "course_id")
                  .agg(F.count(F.lit(1)).alias("attempts"),
                       F.max("grade").alias("max_grade"),
                       F.min("grade").alias("min_grade"))
                  .where(F.col("attempts") >= 2))


def course_grade_stats(grades: DataFrame) -> DataFrame:
    """Per course id in the grades: attempts, distinct students, graded rows, mean grade."""
    return (grades.where(F.col("course_id").isNotNull())
                  .groupBy("course_id")
                  .agg(F.count(F.lit(1)).alias("attempts"),
                       F.countDistinct("student_id").alias("students"),
                       F.count("grade").alias("graded"),
                       F.avg("grade").alias("mean_grade")))


def grade_histogram(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Transcript attempts per (student program, grade), NULLs as values of their own."""
    graded = grades_with_courses(grades, courses)
    per_student = (graded.where(F.col("student_id").isNotNull())
                         .groupBy("student_id", "grade").agg(F.count(F.lit(1)).alias("_n")))
    rows = _student_rows(students, ["student_id", "program"])
    return (per_student.join(rows, "student_id", "inner")
                       .groupBy("program", "grade")
                       .agg(F.sum(F.col("_n") * F.col("_copies")).alias("attempts")))


def cross_program_credits(grades: DataFrame, courses: DataFrame, students: DataFrame) -> DataFrame:
    """Per student program: credits from courses of that same program versus other ones.

    A course counts as own only when its program equals the student's exactly; NULL on
    either side counts as other. Empty sums are 0.
    """
    graded = grades_with_courses(grades, courses).withColumnRenamed("program", "_course_program")
    per_student = (graded.where(F.col("student_id").isNotNull())
                         .groupBy("student_id", "_course_program")
                         .agg(F.sum(F.col("credits").cast("long")).alias("_credits")))
    rows = _student_rows(students, ["student_id", "program"])
    own = F.coalesce(F.col("_course_program") == F.col("program"), F.lit(False))
    credits = F.col("_credits") * F.col("_copies")
    return (per_student.join(rows, "student_id", "inner")
                       .groupBy("program")
                       .agg(F.coalesce(F.sum(F.when(own, credits)), F.lit(0).cast("long")).alias("own_credits"),
                            F.coalesce(F.sum(F.when(~own, credits)), F.lit(0).cast("long")).alias("other_credits")))


def program_name_variants(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Program spellings whose case- and space-folded form is shared with another spelling."""
    spellings = (students.where(F.col("program").isNotNull())
                         .select("program", F.lit(1).alias("_s"), F.lit(0).alias("_c"))
                         .unionByName(courses.where(F.col("program").isNotNull())
                                             .select("program", F.lit(0).alias("_s"), F.lit(1).alias("_c"))))
    counts = (spellings.groupBy("program")
                       .agg(F.sum("_s").cast("long").alias("student_rows"),
                            F.sum("_c").cast("long").alias("course_rows"))
                       .withColumn("norm", F.lower(collapse_spaces("program"))))
    shared = counts.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return (shared.where(F.col("_spellings") >= 2)
                  .select("norm", "program", "student_rows", "course_rows"))


def average_bands(averages: DataFrame, width: int = 10) -> DataFrame:
    """Student-program groups per program and band of weighted average: band = lower bound
    of a ``width``-point interval (90 holds [90, 100)); NULL averages form a NULL band."""
    band = (F.floor(F.col("average") / F.lit(width)) * F.lit(width)).cast("int")
    return averages.groupBy("program", band.alias("band")).agg(F.count(F.lit(1)).alias("groups"))


def cross_listed_courses(courses: DataFrame) -> DataFrame:
    """Course codes listed on more than one catalogue row: rows, distinct programs and
    distinct credit values among them. Each extra listing multiplies the transcript rows of
    every grade for that course."""
    listed = courses.where(F.col("course_id").isNotNull())
    repeated = (listed.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_rows"))
                      .where(F.col("n_rows") >= 2))
    return (join_checked(listed, repeated, "course_id", "inner")
              .groupBy("course_id")
              .agg(F.first("n_rows").alias("n_rows"),
                   F.countDistinct("program").alias("n_programs"),
                   F.countDistinct("credits").alias("n_credit_values")))
