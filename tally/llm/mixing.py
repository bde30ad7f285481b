"""Mix sources to target weights by a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents by a hash. Whole blocks are drawn in a permuted
order until the source's target is met, over again where the target exceeds the source. The
counts of drawn blocks then go down a binary tree over the output shards: at each node the left
half's blocks are a draw without replacement from all sources at once, so shards are equally
large in blocks, exact in total, and as varied as a full shuffle would make them. Blocks take
their shards in permuted order, and documents are shuffled inside their shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.words import count_words
from tally.workspace import checkpoint_dir

BLOCKS = 1024
PIECES = 64
COPIES = 2.0


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, copies: float = COPIES) -> list[float]:
    """Targets in proportion to `weights` that add up to `total`, none above `copies` times its size.

    What a source can't take goes to the others by weight. If all are full, less than `total` is given.
    """
    targets, full = [0.0] * len(sizes), set()
    while True:
        rest = total - sum(targets[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        for i, w in enumerate(weights):
            if i not in full:
                targets[i] = rest * w / weight
        over = {i for i in range(len(sizes)) if i not in full and targets[i] > copies * sizes[i]}
        if not over:
            return targets
        for i in over:
            targets[i] = copies * sizes[i]
        full |= over
        if len(full) == len(sizes):
            return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Deal out counts of blocks by source among `shards`, one array for each shard in order."""
    if shards == 1:
        yield quotas
        return
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    yield from split_quotas(drawn, half, rng)
    yield from split_quotas(quotas - drawn, shards - half, rng)


def _drawn_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Draws of one source's blocks: all of them as often as the target holds the source, then some."""
    words, target = blocks["words"].to_numpy(), float(blocks["target"].iloc[0])
    whole = int(target // words.sum()) if words.sum() else int(target >= 0)
    copies, rest = np.full(len(blocks), whole), target - whole * words.sum()
    if words.sum():
        for row in np.argsort(blocks["turn"].to_numpy(), kind="stable"):
            if words[row] <= rest:
                copies[row] += 1
                rest -= words[row]
    out = blocks.loc[np.repeat(blocks.index, copies), ["source_no", "block", "turn"]]
    out["draw"] = np.argsort(np.argsort(out["turn"].to_numpy() ^ (out.groupby(level=0).cumcount().to_numpy() << 40)))
    return out[["source_no", "block", "draw"]]


def plan_mixture(docs: DataFrame, weight_of: Callable[[int], float], share: float, shards: int = 64,
                 id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Decide how often and into which shards the mix takes each document.

    `weight_of` gives the weight of the source at a position, sources sorted by code point with the
    null source last. The mix aims at `share` times the words of all sources; no source gives more
    than twice its words. Adds to the input's columns (replacing those of the same name): `size` (words), `source_size`, `target` (both
    of the source), `places` (the shard of every copy taken, none for a document left out) and
    `taken` (words taken, copies counted). A null text has no words. Results depend on ids, sizes
    and seed alone; rows with equal ids are taken alike. One row for each source, not for each host
    or document, is held on the driver.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    block = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BLOCKS)).cast("int")
    blocks = (docs.select(F.col(source_col).cast("string").alias("source"), block.alias("block"),
                          count_words(F.col(text_col)).alias("size"))
              .groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint())
    sources = sorted(blocks.groupBy("source").agg(F.sum("words").alias("words")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in sources]
    targets = share_out(sizes, [weight_of(i) for i in range(len(sizes))], share * sum(sizes)) if sizes else []
    named = spark.createDataFrame([(r["source"], i, r["words"], float(t)) for i, (r, t) in enumerate(zip(sources, targets, strict=True))],
                                  "source string, source_no int, source_size long, target double")
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "source_no", "block"), 24)
    draws = (blocks.join(named, blocks["source"].eqNullSafe(named["source"]))
             .select("source_no", "block", "words", "target", turn.alias("turn"))
             .groupBy("source_no").applyInPandas(_drawn_blocks, "source_no int, block int, draw long").checkpoint())
    counts = dict(draws.groupBy("source_no").count().collect())
    quotas = np.array([counts.get(i, 0) for i in range(len(sizes))], dtype=np.int64)
    ranges, used = [], np.zeros(len(sizes), dtype=np.int64)
    if quotas.sum():
        for shard, leaf in enumerate(split_quotas(quotas, shards, np.random.default_rng(seed))):
            ranges += [(i, shard, int(used[i]), int(used[i] + leaf[i] - 1)) for i in np.flatnonzero(leaf).tolist()]
            used += leaf
    dealt = (spark.createDataFrame(ranges, "source_no int, shard int, first long, last long")
             .select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("draw")))
    places = (draws.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block")
              .agg(F.sort_array(F.collect_list("shard")).alias("places")))
    added = ["size", "source_size", "target", "places", "taken"]
    named = named.select(F.col("source").alias("__source"), F.col("source_no").alias("__no"), "source_size", "target")
    places = places.select(F.col("source_no").alias("__no"), F.col("block").alias("__block"), "places")
    rows = docs.drop(*added).withColumns({"size": count_words(F.col(text_col)), "__block": block})
    return (rows.join(F.broadcast(named), F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
            .join(places, ["__no", "__block"], "left")
            .withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
            .withColumn("taken", F.col("size") * F.size("places")).drop("__source", "__no", "__block"))


def draw_mixture(docs: DataFrame, weight_of: Callable[[int], float], share: float, shards: int = 64, seed: int = 7,
                 **columns: str) -> DataFrame:
    """The mixed corpus: the input's columns, a row for each copy taken, each shard shuffled.

    A shard's rows are dealt over up to `PIECES` partitions, so that no task has to hold a whole shard.
    """
    names = {"id_col": "doc_id", "source_col": "source", "text_col": "text"} | columns
    plan = plan_mixture(docs.select(*names.values(), F.struct("*").alias("__row")), weight_of, share, shards, seed=seed, **names)
    return (plan.select("__row", names["id_col"], F.posexplode("places").alias("__copy", "__shard"))
            .withColumn("__order", F.xxhash64(F.lit(seed + 2), names["id_col"], "__copy"))
            .withColumn("__piece", F.pmod("__order", F.lit(PIECES)))
            .repartition("__shard", "__piece").sortWithinPartitions("__shard", "__piece", "__order").select("__row.*"))
