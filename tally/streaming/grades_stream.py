"""Top students per program while grades keep arriving.

Every micro-batch of grades is merged like any other batch: joined to the students and the catalogue,
reduced to what it adds to each student, and stored under its number. Reading adds the batches up.
"""

from pyspark.sql import DataFrame, SparkSession

from tally import schemas
from tally.plans import academic
from tally.streaming.merges import merge_grade_batch, stored_student_totals
from tally.streaming.register_stream import run_batches


def run_top_students_stream(spark: SparkSession, grades_source: str, courses: DataFrame, students: DataFrame, checkpoint: str,
                            output: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store what arriving grades add to each student under ``output``, which belongs to this ``checkpoint``.

    ``top_students_so_far`` ranks them. With ``available_now`` the job takes what has arrived and
    stops; otherwise it keeps running and the caller owns the returned query.
    """
    merge_grade_batch(output, "none", spark.createDataFrame([], schemas.GRADES), courses, students)
    return run_batches(spark, grades_source, schemas.GRADES, checkpoint, available_now, max_files_per_trigger,
                       lambda batch, number: merge_grade_batch(output, number, batch, courses, students))


def top_students_so_far(spark: SparkSession, output: str, n: int = 2) -> DataFrame:
    """The top ``n`` students per program, ties kept, of all grades stored so far."""
    return academic.top_students(stored_student_totals(spark, output), n)
