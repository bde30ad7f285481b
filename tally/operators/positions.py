"""Exact positions in a sorted order, computed without sending a group to one task.

The rows are range-partitioned on (group, order), so every partition holds a contiguous
slice of the order whatever the group sizes. The per-slice counts (a table of at most
partitions x groups rows) are prefix-summed into slice offsets; a row's position is its
slice's offset plus its position inside the slice. The range assignment is checkpointed to
the shared checkpoint folder, so local numbering and offsets always see the same slices,
even when tasks are retried. There are enough slices for none to hold much more than `SLICE_ROWS` rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.joins import join_null_safe
from tally.workspace import checkpoint_dir

SLICE_ROWS = 1_000_000


def range_slices(df: DataFrame, group_cols, order) -> DataFrame:
    """The rows range-partitioned on (group, order) and checkpointed, with ``_slice`` numbering the
    slices in that order. A group may span several neighbouring slices."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    configured = str(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(int(configured) if configured.isdigit() else spark.sparkContext.defaultParallelism,
                 -(-df.count() // SLICE_ROWS))
    key = [F.asc_nulls_first(c) for c in group_cols] + list(order)
    return (df.repartitionByRange(slices, *key)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))


def _slices(df: DataFrame, group_cols, order, weight: str | None):
    """Sliced rows with their weight ``_w``, and the slice table with ``_cnt``, ``_offset`` (weight
    of earlier slices of the group) and ``_group_total``."""
    w = (F.col(weight) if weight else F.lit(1)).cast("long")
    ranged = range_slices(df.withColumn("_w", w), group_cols, order)
    slice_keys = ["_slice", *group_cols]
    counts = ranged.groupBy(*slice_keys).agg(F.sum("_w").alias("_cnt"))
    group_w = Window.partitionBy(*group_cols)
    table = counts.select(
        *slice_keys, "_cnt",
        F.coalesce(F.sum("_cnt").over(group_w.orderBy("_slice")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("long")).alias("_offset"),
        F.sum("_cnt").over(group_w).alias("_group_total"))
    return ranged, table, slice_keys


def _numbered_within_slices(rows: DataFrame, slice_keys, order) -> DataFrame:
    """Rows plus ``_local``: weight of the rows before each one inside its slice."""
    within = Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0).cast("long")))


def ordered_positions(df: DataFrame, group_cols, order, weight: str | None = None) -> DataFrame:
    """Add ``_before`` (weight of the group's rows strictly before each row) and
    ``_group_total`` (the group's total weight).

    ``order`` is a list of sort expressions; rows equal under it are numbered in an
    arbitrary order. ``weight`` names an integer column (default: every row weighs 1).
    """
    ranged, table, slice_keys = _slices(df, group_cols, order, weight)
    local = _numbered_within_slices(ranged, slice_keys, order)
    out = join_null_safe(local, table.drop("_cnt"), slice_keys)
    return (out.withColumn("_before", F.col("_offset") + F.col("_local"))
               .drop("_w", "_slice", "_local", "_offset"))


def positional_percentiles(df: DataFrame, group_cols, order, pcts, pct_col: str = "pct") -> DataFrame:
    """Rows at zero-based position floor(pct * n / 100) of each group under ``order``.

    No interpolation: on 10, 20, 30, 40 the quartiles are 20, 30 and 40. A row sitting at
    several requested positions (a group of one) is returned once per percentile.

    Only the slices that hold a requested position are numbered, so at most one slice per
    percentile and group is shuffled into the numbering window.
    """
    ranged, table, slice_keys = _slices(df, group_cols, order, None)
    wanted = F.array(*[
        F.struct(F.lit(int(p)).alias("pct"), F.expr(f"({int(p)} * _group_total) div 100").alias("at"))
        for p in pcts])
    targets = (table.select(*slice_keys, "_offset", "_cnt", F.explode(wanted).alias("_t"))
                    .where((F.col("_t.at") >= F.col("_offset"))
                           & (F.col("_t.at") < F.col("_offset") + F.col("_cnt")))
                    .select(*slice_keys, F.col("_t.pct").cast("int").alias(pct_col),
                            (F.col("_t.at") - F.col("_offset")).alias("_local")))
    holding = join_null_safe(ranged, targets.select(*slice_keys).distinct(), slice_keys, "left_semi")
    numbered = _numbered_within_slices(holding, slice_keys, order)
    hits = join_null_safe(numbered, targets, [*slice_keys, "_local"])
    return hits.drop("_w", "_slice", "_local")
