"""Courses to recommend to students, judged by what students with similar courses took."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators import join_checked
from tally.workspace import checkpoint_dir, ship_package

BLOCK_BYTES = 64 * 2**20
GROUP_STUDENTS = 200_000


def course_recommendations(grades: DataFrame, courses: DataFrame, n: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each student's ``n`` best courses not taken yet: student_id, pos, course_id, score.

    Two courses are as close as the students who took both / sqrt(students of the one x students of the other).
    A course scores the sum of its closeness to every course that the student took, to six decimals; equal
    scores go by course_id, and a score of 0 recommends nothing. What counts is whether a student took a
    course of the catalogue, not how often or with what grade.

    Students are many, courses few: the catalogue doesn't grow with the grades. So closeness is a table of
    courses by courses, cut into blocks of columns of ``block_bytes`` at most. A task gets one block, as counts of
    the students who took both courses, and a group of students by a shuffle and scores these students against it;
    only each student's best of a block are shuffled again. A larger catalogue means more blocks, more students mean
    more groups, not larger ones.
    """
    spark = grades.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    taken = grades.where("student_id IS NOT NULL").select("student_id", "course_id")
    numbered = (taken.select("course_id").distinct().join(courses.select("course_id").distinct(), "course_id")
                     .withColumn("number", F.row_number().over(Window.orderBy("course_id")) - 1)).checkpoint()
    students = (join_checked(taken, numbered, "course_id", materialize=False).groupBy("student_id")
                .agg(F.sort_array(F.collect_set("number")).alias("numbers"))).checkpoint()

    size = numbered.count()
    width = max(block_bytes // (8 * max(size, 1)), 1)
    blocks = max(math.ceil(size / width), 1)
    groups = max(math.ceil(students.count() / GROUP_STUDENTS), math.ceil(2 * spark.sparkContext.defaultParallelism / blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block_of = lambda number: F.floor(F.col(number) / width).cast("int")
    scored = students.select("student_id", "numbers", F.pmod(F.xxhash64("student_id"), F.lit(groups)).cast("int").alias("part"),
                             every(blocks).alias("block"))
    # Students who took both courses, once for each two courses; a list of them goes to the blocks of either course.
    pairs = (students.select("numbers", F.posexplode("numbers").alias("at", "a"))
                     .select("a", F.explode(F.slice("numbers", F.col("at") + 2, F.size("numbers"))).alias("b"))
                     .groupBy("a", "b").agg(F.count(F.lit(1)).cast("int").alias("both")))
    lists = (pairs.groupBy("a", block_of("b").alias("block_b")).agg(F.collect_list(F.struct("b", "both")).alias("cells"))
                  .select("a", F.col("cells.b").alias("b"), F.col("cells.both").alias("both"),
                          F.explode(F.array_distinct(F.array(block_of("a"), "block_b"))).alias("block")))
    # Every block also needs how many took each course, as the pair of the course with itself.
    alone = (students.select(F.explode("numbers").alias("a")).groupBy("a").agg(F.count(F.lit(1)).cast("int").alias("students"))
                     .select("a", F.array("a").alias("b"), F.array("students").alias("both"), every(blocks).alias("block")))
    cells = lists.unionByName(alone).withColumn("part", every(groups))
    best = (scored.groupBy("block", "part").cogroup(cells.groupBy("block", "part"))
                  .applyInArrow(_best_of_block(size, width, n), "student_id long, number int, score double"))
    order = Window.partitionBy("student_id").orderBy(F.desc("score"), "number")
    return (best.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)
                .join(numbered, "number").select("student_id", "pos", "course_id", "score"))


def _best_of_block(size: int, width: int, n: int):
    """A function that finds each student's ``n`` best courses among the ``width`` ones of a block."""
    def score(key, students: pa.Table, cells: pa.Table) -> pa.Table:
        start = key[0].as_py() * width
        end = min(start + width, size)
        block, took = np.zeros((size, end - start)), np.ones(size)
        for batch in cells.select(["a", "b", "both"]).to_batches():
            a = np.repeat(batch["a"].to_numpy(), np.diff(batch["b"].offsets.to_numpy()))
            b, both = batch["b"].flatten().to_numpy(), batch["both"].flatten().to_numpy()
            took[a[a == b]] = both[a == b]
            for row, column in ((a, b), (b, a)):
                own = (column >= start) & (column < end)
                block[row[own], column[own] - start] = both[own]
        for row, students_a in zip(block, took):
            row /= np.sqrt(students_a * took[start:end])
        ids, numbers, scores = [], [], []
        for student, taken in zip(students["student_id"].to_pylist(), students["numbers"]):
            taken = taken.values.to_numpy()
            # Halves are rounded up.
            total = np.floor(block[taken].sum(axis=0) * 1e6 + 0.5) / 1e6
            total[taken[(taken >= start) & (taken < start + width)] - start] = 0
            least = np.partition(total, -n)[-n] if len(total) > n else 0
            first = np.flatnonzero((total >= least) & (total > 0))
            first = first[np.argsort(-total[first], kind="stable")[:n]]
            ids += [student] * len(first)
            numbers += (first + start).tolist()
            scores += total[first].tolist()
        return pa.table({"student_id": pa.array(ids, pa.int64()), "number": pa.array(numbers, pa.int32()), "score": pa.array(scores, pa.float64())})
    return score
