"""Refunds of goods that were never sold before at that price, a common sign of theft at the register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import amount
from tally.operators import join_null_safe, range_slices

GOODS = ["product", "price"]
ORDER = ["closed_at", "file_id", "purchase_pos", "item_pos"]


def refund_audit(lines: DataFrame) -> DataFrame:
    """Every refund with the part of it that earlier sales don't cover.

    Lines with the same product (as written, NULL being one product) and the same price as a number
    share one balance across all registers, in the order in which their files were closed. A sale adds
    its quantity; a refund takes its own, but never more than is there. What it can't take is
    ``uncovered`` and has no claim on later sales. Lines without a numeric quantity or price, or with a
    quantity of zero, don't count.

    With s the running sum of signed quantities and low the least of 0 and every s so far, the balance
    is s - low, and a refund's uncovered part is what it lowers low by. Both are running aggregates,
    so a product with a third of all lines is cut into slices of the order: each is summed up by
    its total and its lowest s, and takes over from the slices before it.
    """
    # Only refunds are reported with their register.
    register = F.when(F.col("sold") < 0, F.col("register_id")).alias("register_id")
    moves = (lines.select(*ORDER, register, "product", amount("unit_price").alias("price"), "sold")
                  .where("price IS NOT NULL AND sold <> 0"))
    slice_keys = ["_slice", *GOODS]
    order = Window.partitionBy(*slice_keys).orderBy(*ORDER)
    summed = (range_slices(moves, GOODS, [F.col(c) for c in ORDER])
              .withColumn("_sum", F.sum("sold").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumns({"_low": F.min("_sum").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                            "_last": F.lead("sold").over(order).isNull()}))
    # Refunds, and the last line of each slice for its total and lowest sum: all that is needed from here on.
    summed = summed.where("sold < 0 OR _last").checkpoint()

    before, nothing = F.col("_before"), F.lit(0).cast("decimal(38,4)")
    carried = join_null_safe(summed.where("sold < 0"), _carried_over(summed, slice_keys), slice_keys, "left").withColumns(
        {"_before": F.coalesce("_before", nothing), "_lowest_before": F.coalesce("_lowest_before", nothing)})
    low = F.least(nothing, "_lowest_before", before + F.col("_low"))
    uncovered = F.greatest(nothing, low - (before + F.col("_sum")))
    return carried.select("file_id", "purchase_pos", "item_pos", "register_id", "product", "price",
                          (-F.col("sold")).cast("decimal(18,4)").alias("refunded"), uncovered.cast("decimal(18,4)").alias("uncovered"))


def _carried_over(summed: DataFrame, slice_keys) -> DataFrame:
    """Per later slice of a group: the sum at its start and the lowest sum before it.

    Only groups that span slices have any, so there are fewer rows than slices.
    """
    group = Window.partitionBy(*GOODS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = summed.where("_last").select(*slice_keys, F.col("_sum").alias("_total"), F.least("_low", "_sum").alias("_lowest"))
    started = slices.withColumn("_before", F.sum("_total").over(group).cast("decimal(38,4)"))
    lowest = F.coalesce("_before", F.lit(0)) + F.col("_lowest")
    return (started.withColumn("_lowest_before", F.min(lowest).over(group).cast("decimal(38,4)"))
                   .where("_before IS NOT NULL").select(*slice_keys, "_before", "_lowest_before"))
