"""CSV sources and sinks.

The registrar exports are headerless comma-separated files read by position with a fixed,
fully nullable schema; in the default PERMISSIVE mode a field that does not parse (a grade
written ``85.5``) becomes NULL and the rest of the line is kept. Quotes follow RFC 4180
(a quote inside a quoted field is doubled).

Reports are written with a header. Text is written exactly as held: no trimming, NULL as an
empty field, the empty string as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schemas

# The NUL character stands in as the NULL marker, so that a quoted empty text stays one.
_CSV_READ = {"header": False, "escape": '"', "nullValue": "\u0000"}
_CSV_WRITE = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_positional(spark: SparkSession, path, schema, mode: str, multi_line: bool) -> DataFrame:
    """``multi_line`` lets quoted text hold line ends, but then a file can't be split among tasks."""
    return spark.read.schema(schema).options(mode=mode, multiLine=multi_line, **_CSV_READ).csv(path)


def read_students_csv(spark: SparkSession, path, mode: str = "PERMISSIVE") -> DataFrame:
    """Students export: student_id, name, program."""
    return _read_positional(spark, path, schemas.STUDENTS, mode, multi_line=True)


def read_courses_csv(spark: SparkSession, path, mode: str = "PERMISSIVE") -> DataFrame:
    """Course catalogue: course_id, credits, program."""
    return _read_positional(spark, path, schemas.COURSES, mode, multi_line=True)


def read_grades_csv(spark: SparkSession, path, mode: str = "PERMISSIVE") -> DataFrame:
    """Grades export: student_id, course_id, grade."""
    return _read_positional(spark, path, schemas.GRADES, mode, multi_line=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_csv`` or ``write_single_csv`` back with ``schema``.

    ``multiLine`` lets quoted fields hold line breaks. An unquoted empty field is NULL and a
    quoted one (``""``) the empty string: the NUL character stands in as the NULL marker so
    that the reader does not also turn ``""`` into NULL.
    """
    return (spark.read.schema(schema)
                 .options(header=True, escape='"', multiLine=True, mode="FAILFAST",
                          nullValue="\u0000")
                 .csv(path))


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def stage_single_csv(df: DataFrame, target_file: str, header, order) -> str:
    """Write ``df`` as one CSV part file in a staging folder beside ``target_file``.

    The first ``len(header)`` columns of ``df`` are written under the names in ``header``;
    further columns may serve ``order`` only. One task sorts (spilling to disk)
    and writes, which alone guarantees the order of a single file; reports of this kind are small. The staging folder's name starts with ``_`` so readers of the target
    folder skip it. Returns the staging folder.
    """
    spark = df.sparkSession
    jvm, _ = _hadoop(spark)
    target = jvm.org.apache.hadoop.fs.Path(target_file)
    staging = jvm.org.apache.hadoop.fs.Path(
        target.getParent(), f"_staging-{target.getName()}-{uuid.uuid4().hex}").toString()
    written = [F.col(c).alias(h) for c, h in zip(df.columns, header)]
    (df.repartition(1).sortWithinPartitions(*order).select(*written)
       .write.mode("errorifexists").options(**_CSV_WRITE).csv(staging))
    return staging


def publish_single_csv(spark: SparkSession, staging: str, target_file: str) -> None:
    """Move the one part file of ``staging`` over ``target_file`` and remove ``staging``.

    The rename replaces an earlier file in one step, so readers see either the old report
    or the complete new one.
    """
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    target = Path(target_file)
    staged = Path(staging)
    fs = staged.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    # Local file systems keep a checksum file beside the part; it isn't part of the report.
    checksum = Path(staged, f".{parts[0].getName()}.crc")
    if fs.exists(checksum):
        fs.delete(checksum, False)
    fc.rename(parts[0], target, overwrite)
    fs.delete(staged, True)


def write_single_csv(df: DataFrame, target_file: str, header, order) -> None:
    """Deliver ``df`` as the single CSV file ``target_file`` with ``header``, rows in ``order``,
    replacing an earlier file only once the new one is complete."""
    staging = stage_single_csv(df, target_file, header, order)
    publish_single_csv(df.sparkSession, staging, target_file)
