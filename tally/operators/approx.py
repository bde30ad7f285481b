"""Approximate summaries with bounded error, for inputs too large to summarise exactly."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.workspace import ship_package

WEIGHT_SCALE = 10_000


def approx_quantiles(df: DataFrame, group_cols, value: str, pcts, accuracy: int = 10000,
                     pct_col: str = "pct", value_col: str = "value") -> DataFrame:
    """Per group, one row per percentile with a value drawn from the group's non-NULL values.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges sketches across
    tasks; its rank error is at most n / accuracy. Groups without a non-NULL value are absent.
    """
    fractions = [p / 100.0 for p in pcts]
    sketches = (df.where(F.col(value).isNotNull())
                  .groupBy(*group_cols)
                  .agg(F.percentile_approx(value, fractions, accuracy).alias("_q")))
    pairs = F.arrays_zip(F.array(*[F.lit(int(p)) for p in pcts]).alias("p"), F.col("_q").alias("q"))
    return (sketches.where(F.col("_q").isNotNull())
                    .select(*group_cols, F.explode(pairs).alias("_pq"))
                    .select(*group_cols, F.col("_pq.p").alias(pct_col), F.col("_pq.q").alias(value_col)))


def approx_distinct_with_total(df: DataFrame, key: str, value: str, lg_config_k: int = 14,
                               count_col: str = "count") -> DataFrame:
    """Approximate distinct ``value`` count per ``key`` plus an overall row.

    One HyperLogLog sketch is built per key (partial aggregation keeps hot keys cheap); the
    overall count is the union of those sketches, so the data is read once. lg_config_k = 14
    gives a relative standard error near 0.8%. Rows: scope ``"group"`` per key and scope
    ``"all"`` with a NULL key; the overall row exists (with 0) even without input.
    """
    per_key = (df.where(F.col(value).isNotNull())
                 .groupBy(key).agg(F.hll_sketch_agg(value, lg_config_k).alias("_s")))
    groups = per_key.select(F.lit("group").alias("scope"), F.col(key),
                            F.hll_sketch_estimate("_s").alias(count_col))
    overall = (per_key.agg(F.hll_union_agg("_s").alias("_s"))
                      .select(F.lit("all").alias("scope"), F.lit(None).cast(df.schema[key].dataType).alias(key),
                              F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0).cast("long")).alias(count_col)))
    return groups.unionByName(overall)


def _reduce(sums: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: keep the ``counters`` largest weights minus the next one."""
    if len(sums) <= counters:
        return sums
    ordered = sums.sort_values(ascending=False)
    cut = ordered.iloc[counters]
    return ordered[ordered > cut] - cut


def _summarise(counters: int):
    """Summarise one task's weighted keys into at most ``counters`` keys.

    Arrow batches are folded in one at a time, so memory stays bounded by the counters
    plus one batch whatever the partition size. Besides the surviving keys, each task emits
    one ``total`` row with its whole weight.
    """
    def reduce_partition(batches):
        kept = pd.Series(dtype="int64")
        whole = 0
        seen = False
        for batch in batches:
            if not len(batch):
                continue
            seen = True
            whole += int(batch["w"].sum())
            merged = pd.concat([kept, batch.groupby("key", dropna=False, sort=False)["w"].sum()])
            kept = _reduce(merged.groupby(level=0, dropna=False, sort=False).sum(), counters)
        if not seen:
            return
        yield pd.DataFrame({"kind": "key", "key": kept.index.astype(object),
                            "w": kept.values.astype("int64")})
        yield pd.DataFrame({"kind": ["total"], "key": [None], "w": [whole]})
    return reduce_partition


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 1000,
                  min_share: float = 0.01) -> DataFrame:
    """Keys that may carry ``min_share`` of the total positive weight, with error bounds.

    Every key that does is reported; one whose upper bound alone reaches the share may be too.

    Each task reduces its rows to a Misra-Gries summary of at most ``counters`` keys
    (vectorised pandas inside ``mapInPandas``), so only counters x tasks rows are shuffled.
    The summaries are summed per key, and the final reduction keeps the ``counters`` heaviest
    keys through a distributed top-k, so no step gathers more than counters + 2 rows in one
    task. For every reported key the true weight lies in ``[estimate, estimate + max_error]``
    with max_error = total / counters. Rows with NULL or non-positive weight are ignored.
    Weights are summed as whole ten-thousandths, so that estimates never exceed the true weight.
    Output: key, estimate, max_error, share (estimate / total).
    """
    ship_package(df.sparkSession)
    positive = (df.select(F.col(key).alias("key"), F.round(F.col(weight) * WEIGHT_SCALE).cast("long").alias("w"))
                  .where(F.col("w") > 0))
    schema = T.StructType([T.StructField("kind", T.StringType()),
                           T.StructField("key", df.schema[key].dataType),
                           T.StructField("w", T.LongType())])
    merged = (positive.mapInPandas(_summarise(counters), schema)
                      .groupBy("kind", "key").agg(F.sum("w").alias("w")))
    heaviest = merged.where(F.col("kind") == "key").orderBy(F.desc("w")).limit(counters + 1)
    total = merged.where(F.col("kind") == "total").groupBy("kind").agg(F.sum("w").alias("w"))
    bounded = heaviest.unionByName(total.select("kind", F.lit(None).cast(schema["key"].dataType).alias("key"), "w"))
    everything = Window.partitionBy()
    ranked = (bounded.withColumn("_r", F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("w"))))
                     .withColumn("_total", F.max(F.when(F.col("kind") == "total", F.col("w"))).over(everything))
                     .withColumn("_cut", F.max(F.when((F.col("kind") == "key") & (F.col("_r") == counters + 1),
                                                      F.col("w"))).over(everything)))
    units = F.col("w") - F.coalesce(F.col("_cut"), F.lit(0))
    estimate, total = units / F.lit(WEIGHT_SCALE), F.col("_total") / F.lit(WEIGHT_SCALE)
    out = (ranked.where((F.col("kind") == "key") & (F.col("_r") <= counters))
                 .select(F.col("key").alias(key),
                         estimate.alias("estimate"),
                         (total / F.lit(counters)).alias("max_error"),
                         (units / F.col("_total")).alias("share"), total.alias("_total")))
    return out.where(F.col("estimate") + F.col("max_error") >= F.lit(min_share) * F.col("_total")).drop("_total")
