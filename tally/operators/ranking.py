"""Ranking operators: top N with ties, rank without cut-off, first row per group, leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.joins import join_null_safe
from tally.operators.positions import ordered_positions
from tally.workspace import checkpoint_dir


def top_n_with_ties(df: DataFrame, group_cols, measure: str, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``n``, ranking ``measure`` descending.

    rank = 1 + number of rows of the group with a strictly greater measure; NULL measures
    come last and tie with each other. Ties are kept, so a group may return more than ``n``
    rows. ``n`` must be a literal: Spark then limits every group on the map side before the
    shuffle (WindowGroupLimit), so a hot group never ships more than its top rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(measure))
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= F.lit(n))


def rank_all(df: DataFrame, group_cols, measure: str, rank_col: str = "rank") -> DataFrame:
    """Every row with its rank in its group, ``measure`` descending, NULLs last and tied.

    A single window per group would send a whole group to one task. Instead the distinct
    (group, measure) values are counted (collapsing heavy ties), positioned by a range
    partitioned prefix sum (``ordered_positions``) and joined back.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    values = df.groupBy(*group_cols, measure).agg(F.count(F.lit(1)).alias("_ties"))
    positioned = ordered_positions(values, group_cols, [F.desc_nulls_last(measure)], weight="_ties")
    ranks = positioned.select(*group_cols, measure,
                              (F.col("_before") + 1).cast("int").alias(rank_col))
    return join_null_safe(df, ranks, [*group_cols, measure])


def first_in_order(df: DataFrame, group_cols, order, payload) -> DataFrame:
    """One row per group: the payload of the first row under ``order``.

    ``order`` is a list of ``(column, descending, nulls_first)``; descending columns must be
    numeric. The choice is one partial aggregate (min over an ordering struct), so hot groups
    are combined on the map side.
    """
    key = []
    for i, (c, descending, nulls_first) in enumerate(order):
        col = F.col(c)
        key.append((col.isNotNull() if nulls_first else col.isNull()).alias(f"n{i}"))
        key.append((-col if descending else col).alias(f"v{i}"))
    packed = F.struct(*key, *[F.col(p).alias(f"p_{p}") for p in payload])
    best = df.groupBy(*group_cols).agg(F.min(packed).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best.p_{p}").alias(p) for p in payload])


def leading_rows(df: DataFrame, order, n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject): each task
    keeps its own top ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))
