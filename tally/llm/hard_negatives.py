"""Mine hard negatives by angular triangle filtering.

For an anchor, the rows of its label that score highest are its positives; rows of other labels that
score nearly as high as a positive are hard negatives. Scores are whole inner products.

Every row stores its norm and its angles to a few reference directions. By the triangle inequality
for angles, two vectors whose angles to one direction are x and y are themselves between |x - y| and
x + y apart; times both norms, the cosines bound their score. Rows are put into regions by their
nearest direction and the angle to it, and each region knows the range of its angles and norms. An
anchor is sent only to the regions whose bounds overlap the scores it looks for, and only there its
scores are computed. Bounds are widened by more than rounding can take from them, so no row is lost.

A region of many rows is cut into pieces, and anchors stream past the piece that a task holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.arrow_groups import sorted_groups
from tally.llm.shingles import mix
from tally.workspace import fresh_folder, ship_package

DIRECTIONS = 16
SAMPLE = 1024
RINGS = 16
PIECE_ROWS = 1 << 16
ANCHORS = 1 << 10
# Rows handled at once: anchors compared with all regions or scored with a piece, and rows sent out.
STEP = 64
SENT = 1 << 13
SLACK = 1e-6
EXACT = 2.0**53

_ROW = "id long, label long, vector binary, norm double, angles array<float>, region int, anchor boolean"
_QUERY = "cell long, part int, id long, label long, vector binary, low array<long>, high array<long>"
_FOUND = "anchor long, target int, id long, score long"


def _whole(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose components are all finite numbers, and their vectors times `scale`, rounded down."""
    rows = [np.array(v, dtype=float) if v is not None else np.array([np.nan]) for v in vectors.to_pylist()]
    good = np.array([bool(np.isfinite(v).all()) for v in rows], dtype=bool)
    width = max((len(v) for v in rows), default=0)
    return np.flatnonzero(good), np.array([np.pad(np.floor(v * scale), (0, width - len(v))) for v, ok in zip(rows, good, strict=True) if ok])


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    width = max(vectors.shape[1], directions.shape[1])
    wide = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, directions)]
    return np.arccos(np.clip(wide[0] @ wide[1].T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _measure(directions: np.ndarray, scale: float):
    """Whole vectors with their norms, angles and regions."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _whole(batch["vector"], scale)
            if not len(rows):
                continue
            norms = np.linalg.norm(vectors, axis=1)
            angles = _angles(vectors, norms, directions)
            near = angles.argmin(axis=1)
            ring = (angles.min(axis=1) / np.pi * RINGS).astype(int).clip(0, RINGS - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["label"].take(rows), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(norms),
                 pa.array(list(angles.astype(np.float32)), pa.list_(pa.float32())), pa.array(near * RINGS + ring, pa.int32()), batch["anchor"].take(rows)],
                names=["id", "label", "vector", "norm", "angles", "region", "anchor"])
    return run


def score_bounds(angles: np.ndarray, norms: np.ndarray, regions: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each vector with any row of each region, never too narrow.

    `regions` holds arrays `least` and `most` of angles by region and direction, and `small` and
    `large` norms by region.
    """
    apart = np.maximum(angles[:, None, :] - regions["most"], regions["least"] - angles[:, None, :]).max(axis=2)
    joint = angles[:, None, :]
    widest = np.minimum(joint + regions["most"], 2 * np.pi - joint - regions["least"]).min(axis=2)
    high = np.cos(np.clip(apart - SLACK, 0, np.pi)) + SLACK
    low = np.cos(np.clip(widest + SLACK, 0, np.pi)) - SLACK
    sizes = norms[:, None] * regions["small"], norms[:, None] * regions["large"]
    return np.minimum(low * sizes[0], low * sizes[1]) - 1, np.maximum(high * sizes[0], high * sizes[1]) + 1


def _route(regions: dict[str, np.ndarray], parts: int):
    """Send each anchor to all pieces of the regions whose bounds overlap one of its score windows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, STEP) for whole in batches for at in range(0, whole.num_rows, STEP)):
            low, high = score_bounds(np.array(batch["angles"].to_pylist(), dtype=float), batch["norm"].to_numpy(), regions)
            row, cells = [], []
            for at, (least, most) in enumerate(zip(batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True)):
                wanted = ((high[at] >= np.array(least)[:, None]) & (low[at] <= np.array(most)[:, None])).any(axis=0)
                for first, pieces in zip(regions["first"][wanted].tolist(), regions["pieces"][wanted].tolist(), strict=True):
                    cells += range(first, first + pieces)
                row += [at] * (len(cells) - len(row))
            for at in range(0, len(row), SENT):
                sent = batch.take(pa.array(row[at : at + SENT], pa.int64()))
                part = 1 + (mix(sent["id"].to_numpy().view(np.uint64)) % np.uint64(parts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(cells[at : at + SENT], pa.int64()), pa.array(part),
                                                  *(sent[name] for name in ("id", "label", "vector", "low", "high"))],
                                                 names=["cell", "part", "id", "label", "vector", "low", "high"])
    return run


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(v) for v in vectors.to_pylist()]
    width = max(map(len, rows))
    return np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in rows])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole vectors; beyond what doubles hold exactly they are computed as Python integers."""
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < EXACT:
        return left @ right.T
    whole = np.frompyfunc(int, 1, 1)
    return (whole(left) @ whole(right).T).astype(np.int64)


def _search(same: bool, count: int):
    """The `count` best rows of each piece in each of the anchors' windows, with the anchor's label or another."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for group in sorted_groups(batches, ["cell", "part"]):
            ids, labels, cell = group["id"].to_numpy(), group["label"].to_numpy(), group["cell"][0].as_py()
            if group["part"][0].as_py() == 0:
                held = cell, ids, labels, _matrix(group["vector"])
                continue
            vectors, found = _matrix(group["vector"]), []
            for start in range(0, len(ids), STEP):
                scores = _products(vectors[start : start + STEP], held[3])
                for at, row in enumerate(scores, start):
                    others = np.flatnonzero((held[2] == labels[at]) & (held[1] != ids[at]) if same else held[2] != labels[at])
                    own = row[others]
                    for target, (low, high) in enumerate(zip(group["low"][at].as_py(), group["high"][at].as_py(), strict=True)):
                        inside = np.flatnonzero((own >= low) & (own <= high))
                        if len(inside) > count:
                            inside = inside[own[inside] >= np.partition(own[inside], -count)[-count]]
                        best = inside[np.lexsort((held[1][others[inside]], -own[inside]))[:count]]
                        found += [(ids[at], target, held[1][others[i]], int(own[i])) for i in best.tolist()]
            if found:
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                                 names=["anchor", "target", "id", "score"])
    return run


def _directions(vectors: DataFrame, scale: float) -> np.ndarray:
    """Directions far from each other, chosen among those of `SAMPLE` rows with the smallest id hashes."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    rows, whole = _whole(sample, scale)
    norms = np.linalg.norm(whole, axis=1) if len(rows) else np.empty(0)
    units = whole[norms > 0] / norms[norms > 0][:, None] if (norms > 0).any() else np.ones((1, 1))
    chosen = [0]
    while len(chosen) < min(DIRECTIONS, len(units)):
        chosen.append(int((units @ units[chosen].T).max(axis=1).argmin()))
    return units[chosen]


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """Hard negatives of the rows that `anchors` selects: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are multiplied by `scale` and rounded down; scores are their inner products. An anchor's
    `positives` highest-scoring other rows of its label are its positives. For each of them, the
    `negatives` highest-scoring rows of other labels come back that score at most as much as the
    positive and at least `least_percent` of it. Equal scores are ranked by id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Shorter vectors are filled up with zeros. Labels are integers, ids are unique. A score beyond 64
    bits raises an error. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "hard-negatives")
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")
                        ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    known.mapInArrow(_measure(_directions(known, scale), scale), _ROW).write.parquet(f"{folder}/rows")
    measured = spark.read.parquet(f"{folder}/rows")
    ends = lambda pick: F.array(*(pick(F.get("angles", F.lit(i))) for i in range(DIRECTIONS)))
    table = measured.groupBy("region").agg(F.count("*").alias("rows"), F.min("norm").alias("small"), F.max("norm").alias("large"),
                                           ends(F.min).alias("least"), ends(F.max).alias("most"), F.count_if("anchor").alias("anchors")).collect()
    if not table:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    regions = {name: np.array([[x for x in r[name] if x is not None] if name in ("least", "most") else r[name] for r in table], dtype=float)
               for name in ("small", "large", "least", "most")}
    regions["pieces"] = np.array([-(-r["rows"] // PIECE_ROWS) for r in table])
    regions["first"] = np.cumsum(regions["pieces"]) - regions["pieces"]
    parts = -(-sum(r["anchors"] for r in table) // ANCHORS)
    places = F.create_map(*(F.lit(int(x)) for r, first in zip(table, regions["first"], strict=True) for x in (r["region"], first)))
    pieces = F.create_map(*(F.lit(int(x)) for r, count in zip(table, regions["pieces"], strict=True) for x in (r["region"], count)))
    cell = (places[F.col("region")] + F.pmod(F.xxhash64("id"), pieces[F.col("region")])).cast("long")
    none = F.lit(None).cast("array<long>")
    placed = measured.select(cell.alias("cell"), F.lit(0).alias("part"), "id", "label", "vector", none.alias("low"), none.alias("high"))

    def search(queries: DataFrame, same: bool, count: int) -> DataFrame:
        return (placed.union(queries).repartition("cell").sortWithinPartitions("cell", "part")
                .mapInArrow(_search(same, count), _FOUND))

    every = F.array(F.lit(-(2**63))), F.array(F.lit(2**63 - 1))
    asking = measured.where("anchor").drop("anchor")
    # The piece an anchor lies in gives it a score that its positives must reach.
    home = asking.select(cell.alias("cell"), F.lit(1).alias("part"), "id", "label", "vector", every[0].alias("low"), every[1].alias("high"))
    floor = search(home, True, positives).groupBy("anchor").agg(F.when(F.count("*") == positives, F.min("score")).alias("floor"))
    queries = (asking.join(floor, F.col("id") == F.col("anchor"), "left").drop("anchor")
               .withColumns({"low": F.array(F.coalesce("floor", F.lit(-(2**63)))), "high": every[1]}))
    best = _best(search(queries.mapInArrow(_route(regions, parts), _QUERY), True, positives), positives)
    best.select("anchor", F.col("id").alias("positive"), "score", (F.col("place") - 1).alias("target")).write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")
    # The lowest whole score that is at least `least_percent` of the positive's.
    windows = (chosen.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("target", "score"))).alias("found"))
               .select(F.col("anchor").alias("id"), F.transform("found", lambda p: F.ceil(p["score"].cast("decimal(20,0)") * least_percent / 100).cast("long")).alias("low"),
                       F.col("found.score").alias("high")))
    hard = _best(search(asking.join(windows, "id").mapInArrow(_route(regions, parts), _QUERY), False, negatives), negatives)
    return hard.join(chosen.withColumnRenamed("score", "positive_score"), ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
