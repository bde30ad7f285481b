"""Reproducible shuffle of a corpus into shards by a Feistel permutation of global row numbers.

Rows are numbered 0 to n - 1 in an order that depends on their ids alone: hash buckets one after
the other, ids in order inside each. A keyed Feistel network permutes the numbers of the next
power of four, and numbers that leave 0 to n - 1 walk on along their cycle until they come back.
Place p then lies in shard p % shards at slot p // shards, so anyone who knows n and the key can
compute a row's place, and shard sizes differ by at most one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.shingles import mix
from tally.workspace import ship_package

ROUNDS = 6


def _encrypt(values: np.ndarray, half_bits: int, key: int) -> np.ndarray:
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = values >> bits, values & mask
    for turn in range(ROUNDS):
        scrambled = mix(right + mix(np.array([key * ROUNDS + turn + 1], dtype=np.uint64)))
        left, right = right, left ^ (scrambled & mask)
    return (left << bits) | right


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The places of row `numbers` under the permutation of 0 to `total` - 1 that `key` selects."""
    half_bits = max(1, ((total - 1).bit_length() + 1) // 2)
    out = _encrypt(numbers.astype(np.uint64), half_bits, key)
    while (outside := out >= np.uint64(total)).any():
        out[outside] = _encrypt(out[outside], half_bits, key)
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", key: int = 17,
                    buckets: int = 4096) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... without gaps in each shard) to every row.

    The same ids and key give the same places on any cluster and file layout. Null ids count as
    equal ids; of rows with equal ids, which one gets which of their places is open. All columns
    are kept; existing `shard` and `slot` columns are replaced. `buckets` bounds the rows sorted
    together: raise it with the corpus.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), key)) if len(number) else number

    bucket = F.pmod(F.xxhash64(id_col), F.lit(buckets)).alias("__bucket")
    counts = docs.select(bucket).groupBy("__bucket").agg(F.count("*").alias("__rows"))
    running = Window.partitionBy(F.lit(0))
    before = counts.select(
        "__bucket", F.sum("__rows").over(running).alias("__total"),
        (F.sum("__rows").over(running.orderBy("__bucket")) - F.col("__rows")).alias("__before"))
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy(id_col)) - 1
    return (docs.select("*", bucket).withColumn("__rank", rank).join(before, "__bucket")
            .withColumn("__place", place(F.col("__before") + F.col("__rank"), "__total"))
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
            .drop("__bucket", "__rank", "__before", "__total", "__place"))
