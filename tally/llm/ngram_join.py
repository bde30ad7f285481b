"""Exact Jaccard self-join of documents on word shingles, by signature trees.

How a join runs:

1. Each text is read once into its shingle set's size, fingerprint, smallest hashes and
   signature bitmap. Documents with equal sets form one class and go on as one set.
2. Classes meet in blocks by their smallest hashes. Of `STORED` smallest hashes, linked sets share
   at least `spare_hashes`, but for a chance of `MISS`; for sets no larger than that it is certain.
   So each set can leave out almost that many, and leaves out the most frequent ones: two linked
   sets still meet. Only sets that consist largely of frequent text keep hashes found in more than
   `BLOCK` classes, and all sets with such a hash go on together.
3. In a block, the dual traversal of a signature tree drops all pairs whose bitmaps and sizes
   rule out the threshold. What stays connects sets into families.
4. Families are compared on their whole sets. A family too large for one task is cut in chunks;
   each task returns a spanning set of true links, never all pairs. Only sets that aren't connected to
   the family's hub are compared across chunks, so a large group of copies of one text takes work in
   proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.arrow_groups import sorted_groups
from tally.llm.components import connected_components
from tally.llm.shingles import shingle_sets
from tally.llm.signature_tree import bitmap, fold, possible_pairs
from tally.workspace import checkpoint_dir, fresh_folder, ship_package

STORED = 48
MISS = 1e-9
BLOCK = 1024
CHUNK_SETS = 2048
CHUNK_SHINGLES = 1 << 22

_SKETCH = "id long, n_shingles long, mark1 long, mark2 long, tokens array<long>, bitmap binary"


def _sketches(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, bounds = shingle_sets(batch["text"], width)
            rows = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            square = [int((r * (r | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) for r in rows]
            plain = [int((r * (r >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(bounds)), pa.array(square, pa.int64()), pa.array(plain, pa.int64()),
                 pa.array([r[:STORED].view(np.int64) for r in rows], pa.list_(pa.int64())),
                 pa.array([bitmap(r) if len(r) else b"" for r in rows], pa.binary())],
                names=["id", "n_shingles", "mark1", "mark2", "tokens", "bitmap"])
    return run


def _possible_links(percent: int):
    """Spanning links between the possibly similar sets of each block (rows sorted by token)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["token"]):
            if group.num_rows < 2:
                continue
            ids, sizes = group["id"].to_numpy(), group["n_shingles"].to_numpy()
            maps = [np.frombuffer(m, dtype=np.uint64) for m in group["bitmap"].to_pylist()]
            words = np.array([len(m) for m in maps])
            found = []
            for width in np.unique(words).tolist():
                near = np.flatnonzero((words == width) | (words == 2 * width))
                rows = np.stack([fold(maps[i][None, :], width)[0] for i in near.tolist()])
                left, right = possible_pairs(rows, sizes[near], percent)
                found.append(np.stack([ids[near[left]], ids[near[right]]]))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            a, b = _spanning(a, b)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links with the same connected components: each node with its smallest one."""
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    apart = label != np.arange(len(nodes))
    return nodes[apart], nodes[label[apart]]


def _true_links(percent: int):
    """Spanning links of the sets in each cell whose Jaccard similarity reaches `percent`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "first", "second"]):
            if group.num_rows < 2:
                continue
            ids = group["id"].to_numpy()
            rows = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(r) for r in rows])
            _, flat = np.unique(np.concatenate(rows), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(int(flat.max()) + 1, dtype=bool)
            left, links = np.arange(len(rows)), []
            tokens, begins = flat, starts[:-1]
            while len(left):
                reached, left = [int(left[0])], left[1:]
                tokens, begins = tokens[sizes[reached[0]] :], begins[1:] - sizes[reached[0]]
                for node in reached:
                    if not len(left):
                        break
                    own = flat[starts[node] : starts[node + 1]]
                    marked[own] = True
                    shared = np.add.reduceat(marked[tokens], begins, dtype=np.int64)
                    marked[own] = False
                    linked = 100 * shared >= percent * (sizes[node] + sizes[left] - shared)
                    if linked.any():
                        reached += left[linked].tolist()
                        links += [(ids[node], ids[other]) for other in left[linked].tolist()]
                        tokens = tokens[np.repeat(~linked, sizes[left])]
                        left = left[~linked]
                        begins = np.concatenate([[0], np.cumsum(sizes[left])])[:-1].astype(np.int64)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _whole_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, bounds = shingle_sets(batch["text"], width)
            rows = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("family", "cells", "id")), pa.array(rows, pa.binary())], names=["family", "cells", "id", "shingles"])
    return run


def spare_hashes(percent: int) -> int:
    """How many of `STORED` smallest hashes two linked sets surely share, up to a chance of `MISS`."""
    share, chance = percent / 100, 0.0
    for shared in range(STORED):
        chance += math.comb(STORED, shared) * share**shared * (1 - share) ** (STORED - shared)
        if chance > MISS:
            return shared
    return STORED


def _block_tokens(classes: DataFrame, percent: int) -> DataFrame:
    """The hashes by which each class meets others, as (token, common) with the class's id, size and bitmap."""
    tokens = classes.select("id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").count().where("count > 1")
    shared = tokens.join(counts, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
    # A whole set may meet one of which only the smallest hashes are stored, up to 100 / percent times its size.
    n, other = F.col("n_shingles"), F.ceil(F.col("n_shingles") * (100 - percent) / percent)
    prefix = F.when(n > STORED, STORED - spare_hashes(percent) + 1).otherwise(
        F.greatest(n - F.ceil(n * percent / 100), n - STORED + other) + 1)
    # Hashes that no other class has come first, and meet nobody.
    left = F.greatest(prefix - (F.size("tokens") - F.size("shared")), F.lit(0)).cast("int")
    return (classes.join(shared, "id").select("id", "n_shingles", "bitmap", F.explode(F.slice("shared", F.lit(1), left)).alias("chosen"))
            .select("id", "n_shingles", "bitmap", "chosen.token", (F.col("chosen.count") > BLOCK).alias("common")))


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """Groups of classes that may hold links, as (node, component)."""
    rows = _block_tokens(classes, percent)
    blocks = (rows.where(~F.col("common")).select("token", "id", "n_shingles", "bitmap")
              .repartition("token").sortWithinPartitions("token")
              .mapInArrow(_possible_links(percent), "a long, b long"))
    common = rows.where("common").select("token", "id")
    stars = common.join(common.groupBy("token").agg(F.min("id").alias("b")), "token").select(F.col("id").alias("a"), "b")
    return connected_components(blocks.union(stars), "a", "b")


def _compare(texts: DataFrame, placed: DataFrame, percent: int, width: int) -> DataFrame:
    """Spanning links (a, b) between the sets that share a cell; `placed` has family, id and cells (first, second)."""
    return (texts.join(placed, "id").select("family", "cells", "id", "text")
            .mapInArrow(_whole_sets(width), "family long, cells array<struct<first:int,second:int>>, id long, shingles binary")
            .select("family", F.explode("cells").alias("cell"), "id", "shingles")
            .select("family", "cell.first", "cell.second", "id", "shingles")
            .repartition("family", "first", "second").sortWithinPartitions("family", "first", "second")
            .mapInArrow(_true_links(percent), "a long, b long"))


def _chunks(members: DataFrame, name: str) -> DataFrame:
    """Into how many chunks the members of each family go."""
    return members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_SETS), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias(name))


def _links(texts: DataFrame, classes: DataFrame, percent: int, width: int, folder: str) -> DataFrame:
    """Spanning links between classes whose sets reach the threshold, as (a, b).

    Members of a chunk are compared with each other and with their family's hub, its smallest id. All
    that this connects to the hub need no more comparisons among themselves: only what is left over
    is compared across chunks, with everything.
    """
    found = _families(classes, percent)
    members = (found.union(found.select("component", "component").distinct())
               .join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
               .select(F.col("component").alias("family"), F.col("node").alias("id"), "n_shingles"))
    chunk = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
    cell = lambda first, second: F.struct(first.alias("first"), second.alias("second"))
    members.join(_chunks(members, "chunks"), "family").withColumn("chunk", chunk("chunks")).write.parquet(f"{folder}/members")
    members = texts.sparkSession.read.parquet(f"{folder}/members")
    own = F.when(F.col("id") == F.col("family"), F.transform(every("chunks"), lambda c: cell(c, c))).otherwise(F.array(cell(F.col("chunk"), F.col("chunk"))))
    _compare(texts, members.select("family", "id", own.alias("cells")), percent, width).write.parquet(f"{folder}/links")
    links, large = texts.sparkSession.read.parquet(f"{folder}/links"), members.where("chunks > 1")
    if large.isEmpty():
        return links
    inside = connected_components(links.join(large.select(F.col("id").alias("a")), "a", "left_semi"), "a", "b")
    placed = (large.join(inside.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("apart", F.coalesce("component", "id") != F.col("family")).drop("component"))
    rest = placed.where("apart")
    placed = placed.join(_chunks(rest, "rests"), "family").withColumn("rest", chunk("rests"))
    # Cells are pairs of chunks of what is left over, or one of those with a chunk of the hub's component.
    among = F.transform(every("rests"), lambda c: cell(F.least(c, "rest"), F.greatest(c, "rest")))
    across = F.transform(every("chunks"), lambda c: cell(F.col("rest"), F.col("rests") + c))
    settled = F.transform(every("rests"), lambda c: cell(c, F.col("rests") + F.col("chunk")))
    cells = F.when(F.col("apart"), F.concat(among, across)).otherwise(settled)
    return links.union(_compare(texts, placed.select("family", "id", cells.alias("cells")), percent, width))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents whose sets of `width`-word shingles are linked: (id, n_shingles, component_id).

    Two documents link when 100 * intersection >= percent * union (at least 50). Words are runs of
    characters other than blanks, A-Z lower-cased; a text of fewer than `width` words has its whole
    word sequence as one shingle. `component_id` is the smallest id reachable by links, the
    document's own included.

    One row comes back for every input row. A null or empty text has no shingles and no links. A
    row with a null id gets its class's component and is never one itself. Ids should be unique:
    rows that repeat an id count as one document with all their links. Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    folder = fresh_folder(spark, "ngram-join")
    texts.mapInArrow(_sketches(width), _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    key = ["n_shingles", "mark1", "mark2"]
    (sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*key)
     .agg(F.min("id").alias("id"), F.first("tokens").alias("tokens"), F.first("bitmap").alias("bitmap"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    linked = connected_components(_links(texts, classes, percent, width, folder), "a", "b")
    named = (classes.select(*key, "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
             .select(*key, F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", *key).join(named, key, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 75, width: int = 5) -> DataFrame:
    """Keep the document with the smallest id of each group of linked documents, all columns as they are.

    Documents without words are all kept, and so are rows with a null id. Of rows that repeat a
    kept id one stays.
    """
    groups = similar_documents(docs, id_col, text_col, percent, width)
    first = (groups.where(F.col(id_col) == F.col("component_id"))
             .select(F.col(id_col).alias("__kept")).distinct())
    once = Window.partitionBy(id_col).orderBy(F.xxhash64(text_col))
    kept = (docs.join(first, docs[id_col] == first["__kept"], "left_semi")
            .withColumn("__copy", F.row_number().over(once)).where("__copy = 1").drop("__copy"))
    return kept.union(docs.where(F.col(id_col).isNull()))
