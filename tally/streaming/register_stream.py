"""Sales totals while register files keep arriving.

Every micro-batch is parsed where it is read and reduced to one row per file, register and product,
stored under the batch's number. A file name may come again, and only its latest delivery counts: that
is settled when the totals are read, on these small rows. Nothing has to be taken back, no state is
kept beside the stream's own offsets, and a batch that runs again replaces what it wrote before.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schemas
from tally.plans import sales
from tally.sources.registers import is_data_file, parse_documents
from tally.streaming.batches import read_batches, write_batch
from tally.streaming.merges import latest_in_batches

_FILE_TOTALS = ("file_id bigint, file_name string, arrived_at timestamp, malformed boolean, register_id string, product string, "
                "sold decimal(28,4), line_total decimal(28,0), lines bigint")


def stream_source(path: str) -> str:
    """A path the file stream source accepts for a folder or for one Parquet file.

    The stream source needs a folder or a glob; a single file is turned into a glob that
    matches exactly that file.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_batches(spark: SparkSession, source: str, schema, checkpoint: str, available_now: bool,
                max_files_per_trigger: int | None, store: Callable[[DataFrame, int], None]):
    """Run ``store`` on every micro-batch of a Parquet source; a restart goes on where ``checkpoint`` ends."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(stream_source(source)).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def file_totals(deliveries: DataFrame) -> DataFrame:
    """Sums per delivery, register and product; a delivery without items has one row with no lines."""
    lines = sales.document_lines(parse_documents(deliveries.where(is_data_file())))
    return (lines.groupBy("file_id", "file_name", "arrived_at", "malformed", "register_id", "product")
                 .agg(F.sum("sold").cast("decimal(28,4)").alias("sold"),
                      F.sum(F.col("line_total").cast("decimal(19,0)")).cast("decimal(28,0)").alias("line_total"),
                      F.count_if("is_item").alias("lines")))


def run_register_sales_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Store the totals of arriving register files under ``output``.

    ``source`` is a folder (or single Parquet file) of landing-log rows. Read the totals with
    ``lines_so_far`` and ``malformed_so_far``. With ``available_now`` the job takes what has arrived and
    stops; otherwise it keeps running and the caller owns the returned query.
    """
    write_batch(file_totals(spark.createDataFrame([], schemas.REGISTER_FILES)), output, "none")
    return run_batches(spark, source, schemas.REGISTER_FILES, checkpoint, available_now, max_files_per_trigger,
                       lambda batch, number: write_batch(file_totals(batch), output, number))


def lines_so_far(spark: SparkSession, output: str) -> DataFrame:
    """Rows of the current files that ``register_totals``, ``product_totals`` and ``sales_summary`` add up."""
    return latest_in_batches(read_batches(spark, output, _FILE_TOTALS)).where("lines > 0")


def malformed_so_far(spark: SparkSession, output: str) -> DataFrame:
    """Current files that aren't register documents: file_id, file_name, arrived_at."""
    return latest_in_batches(read_batches(spark, output, _FILE_TOTALS)).where("malformed").select("file_id", "file_name", "arrived_at")
