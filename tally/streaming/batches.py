"""Tables that grow by batches: one Parquet partition for each batch, named by its id.

Writing a batch again replaces its partition and no other, so a batch that is retried or replayed counts
once. Readers combine the partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, path: str, batch_id: str) -> None:
    """Write the rows of one batch, replacing what an earlier try wrote for it."""
    (batch.withColumn("batch", F.lit(str(batch_id)))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches' rows with the id of their ``batch``."""
    return spark.read.schema(f"{schema}, batch string").parquet(path)
