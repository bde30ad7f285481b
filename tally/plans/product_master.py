"""The product master: every spelling of a product's name under one name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import normalized_name, truncate_to_long
from tally.workspace import checkpoint_dir


def product_master_job(lines: DataFrame, mapping_path: str) -> DataFrame:
    """One row per real product: norm, product, spellings, lines, units, revenue.

    Names that differ only in case, white space or Unicode form are one product, called by the
    spelling with the most lines, the smallest in byte order of equally frequent ones. Units are
    truncated after summing over all spellings. Lines without a name form one row with 0 spellings.

    ``mapping_path`` is replaced by one row per spelling with the product it belongs to, for joins
    with other tables. Names are normalised once per spelling, after their lines have been added up.
    """
    checkpoint_dir(lines.sparkSession)
    spellings = (lines.groupBy("product")
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("sold").alias("sold"), F.sum(F.col("line_total").cast("decimal(28,0)")).alias("revenue"))
                      .withColumn("norm", normalized_name("product")).checkpoint())
    main = F.min(F.struct(-F.col("lines"), F.col("product").alias("product")))["product"]
    master = spellings.groupBy("norm").agg(
        main.alias("product"), F.count("product").alias("spellings"), F.sum("lines").alias("lines"),
        truncate_to_long(F.sum("sold")).alias("units"), truncate_to_long(F.sum("revenue")).alias("revenue"))
    (spellings.select("norm", F.col("product").alias("spelling")).join(master.select("norm", "product"), "norm")
              .select("spelling", "product").write.mode("overwrite").parquet(mapping_path))
    return master
