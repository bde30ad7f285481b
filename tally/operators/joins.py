"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.workspace import checkpoint_dir


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column.

    For right and full joins the key columns come from whichever side holds the row. Spark
    plans ``<=>`` keys as ordinary equi-join keys, so this stays a hash or sort-merge join
    chosen by size, never a nested loop.
    """
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        out = left.join(r, cond, how)
        return out.drop(*renamed.values()) if how not in ("left_semi", "left_anti", "semi", "anti") else out
    marked = left.withColumn("__left_row", F.lit(True))
    joined = marked.join(r, cond, how)
    present = F.col("__left_row").isNotNull()
    fixed = [F.when(present, left[k]).otherwise(F.col(renamed[k])).alias(k) for k in keys]
    others = [c for c in joined.columns if c not in keys and c not in renamed.values() and c != "__left_row"]
    return joined.select(*fixed, *others)


BROADCAST_ROW_LIMIT = 2_000_000


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = True) -> DataFrame:
    """Join, broadcasting ``right`` only after counting it: at most ``max_rows`` rows are
    broadcast, a larger side is joined with a shuffle (where adaptive execution still splits
    skewed partitions).

    Meant for small derived sets such as exception lists. With ``materialize`` the set is
    first checkpointed to the shared checkpoint folder, so counting it and joining it
    compute it once; pass False when ``right`` is already materialised.
    """
    if materialize:
        checkpoint_dir(right.sparkSession)
        right = right.checkpoint(eager=True)
    if right.count() <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)
