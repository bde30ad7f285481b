"""Products that are bought together more often than chance would have it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.plans.sales import well_formed
from tally.workspace import fresh_folder


def products_bought_together(docs: DataFrame, per_mille: int = 1) -> DataFrame:
    """Pairs of products found together in at least ``per_mille`` thousandths of all purchases.

    One row per pair, product_a before product_b in byte order: purchases with both, purchases_a and
    purchases_b with each, and lift = purchases x all / (purchases_a x purchases_b). A purchase is a
    non-empty list of items; a product named several times in it counts once, and items without a
    name count for none. Names are compared as written.

    A pair can't be more frequent than its products, so rare products are dropped before pairs are
    formed. At most 1000 / per_mille times the mean number of products in a purchase are left, however many
    purchases there are. They get numbers, and only those travel. Each purchase's pairs come out one
    product at a time and are counted where they are made.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "baskets")
    purchases = well_formed(docs).select("file_id", F.posexplode("purchases").alias("purchase_pos", "_purchase"))
    names = F.array_distinct(F.filter(F.transform("_purchase", lambda item: item["nombre"]), lambda name: name.isNotNull()))
    (purchases.where(F.col("_purchase").isNotNull() & (F.size("_purchase") > 0))
              .select("file_id", "purchase_pos", names.alias("products")).write.parquet(f"{folder}/purchases"))
    baskets = spark.read.parquet(f"{folder}/purchases")
    total = baskets.count()
    enough = lambda count: F.col(count) * 1000 >= F.lit(per_mille * total)
    sold = baskets.select("file_id", "purchase_pos", F.explode("products").alias("product"))
    (sold.groupBy("product").agg(F.count(F.lit(1)).alias("bought")).where(enough("bought"))
         .withColumn("number", F.row_number().over(Window.orderBy("product"))).write.parquet(f"{folder}/frequent"))
    frequent = spark.read.parquet(f"{folder}/frequent")
    numbered = (sold.join(frequent.select("product", "number"), "product")
                    .groupBy("file_id", "purchase_pos").agg(F.sort_array(F.collect_list("number")).alias("numbers")))
    pairs = (numbered.select("numbers", F.posexplode("numbers").alias("at", "a"))
                     .select("a", F.explode(F.slice("numbers", F.col("at") + 2, F.size("numbers"))).alias("b"))
                     .groupBy("a", "b").agg(F.count(F.lit(1)).alias("purchases")).where(enough("purchases")))
    side = lambda name: frequent.select(F.col("number").alias(name), F.col("product").alias(f"product_{name}"),
                                        F.col("bought").alias(f"purchases_{name}"))
    lift = F.col("purchases") * F.lit(float(total)) / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
                 .select("product_a", "product_b", "purchases", "purchases_a", "purchases_b", lift.alias("lift")))
