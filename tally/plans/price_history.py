"""The price list that the registers never send: what each product cost, and from when to when."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import amount, utc_day


def price_history(lines: DataFrame) -> DataFrame:
    """One row per product and period of one price: valid_from, valid_to, price, lines, other_price_lines.

    A product's price of a day (UTC, by the closing of the file) is the one on most of its lines, the
    highest of equally frequent ones. A period lasts until the day before another price; days without lines
    don't end it, and the latest has no end. ``lines`` counts the product's lines in the period and
    ``other_price_lines`` those at another price. Lines without a numeric price don't count. Products are
    compared as written, NULL being one product.

    Lines are counted per product, day and price before anything is sorted, so what a window holds
    of a product is at most one row per day.
    """
    priced = lines.select("product", utc_day("closed_at").alias("day"), amount("unit_price").alias("price")).where("price IS NOT NULL")
    daily = (priced.groupBy("product", "day", "price").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("product", "day").agg(F.max(F.struct("n", "price")).alias("main"), F.sum("n").alias("n"))
                   .select("product", "day", "main.price", "n", (F.col("n") - F.col("main.n")).alias("others")))
    days = Window.partitionBy("product").orderBy("day")
    changed = F.coalesce(F.lag("price").over(days) != F.col("price"), F.lit(True))
    periods = (daily.withColumn("_changed", changed.cast("int")).withColumn("_period", F.sum("_changed").over(days))
                    .groupBy("product", "_period")
                    .agg(F.min("day").alias("valid_from"), F.max("price").alias("price"), F.sum("n").alias("lines"),
                         F.sum("others").alias("other_price_lines")))
    following = F.lead("valid_from").over(Window.partitionBy("product").orderBy("valid_from"))
    return periods.select("product", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "lines", "other_price_lines")


def price_history_job(lines: DataFrame, path: str) -> DataFrame:
    """Write the price list to ``path`` in place of the earlier one, and return it as written."""
    price_history(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)
