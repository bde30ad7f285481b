"""Drop the lines that many documents share, by a sharded minimal perfect hash of their hashes.

A line's key is the line without blanks at both ends, A-Z lower-cased. Tasks count the documents of
each key in their own rows first, then the counts are added up by key hash. The keys found in
enough documents are sharded by hash, and each shard becomes one table of fingerprints and counts.
Documents stay where they are: each task probes the tables for the lines it reads. No line is ever
joined, and texts aren't shuffled.

Key hashes have 64 bits, so a line is mistaken for a common one about once in 2**64 / (number of
common lines) lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow_groups import sorted_groups
from tally.llm.perfect_hash import CountTable
from tally.llm.shingles import BLANK_BYTES, line_pieces, span_hashes
from tally.workspace import fresh_folder, ship_package

SHARD_KEYS = 1 << 20
PASS_KEYS = 1 << 24

_RESULT = "text string, n_lines long, n_dropped long"


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every line's key, 0 for blank lines, and the offsets of each text's lines."""
    found = []
    for raw in line_pieces(texts):
        breaks, solid = np.flatnonzero(raw == 10), np.flatnonzero(~BLANK_BYTES[raw])
        first = np.searchsorted(solid, np.concatenate([[0], breaks]))
        last = np.searchsorted(solid, np.concatenate([breaks, [len(raw)]])) - 1
        keys, full = np.zeros(len(first), dtype=np.uint64), last >= first
        if full.any():
            keys[full] = np.maximum(span_hashes(raw, solid[first[full]], solid[last[full]]), np.uint64(1))
        found.append(keys)
    sizes = [text.count("\n") + 1 for text in texts.fill_null("").to_pylist()]
    return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch hold each line key."""
    for batch in batches:
        if batch.num_rows:
            keys, offsets = line_keys(batch["text"])
            lines = pd.DataFrame({"text": np.repeat(np.arange(batch.num_rows), np.diff(offsets)), "key": keys.view(np.int64)})
            counts = lines[lines["key"] != 0].drop_duplicates()["key"].value_counts(sort=False)
            yield pa.RecordBatch.from_arrays([pa.array(counts.index, pa.int64()), pa.array(counts.to_numpy(), pa.int64())], names=["key", "docs"])


def _build_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["shard"]):
        levels, marks, counts = CountTable.build(group["key"].to_numpy().view(np.uint64), group["docs"].to_numpy()).parts()
        yield pa.RecordBatch.from_arrays(
            [pa.array([group["shard"][0].as_py()], pa.int32()), pa.array([levels], pa.list_(pa.binary())), pa.array([marks], pa.binary()),
             pa.array([counts], pa.binary())], names=["shard", "levels", "marks", "counts"])


def _dropper(tables, shards: int, chosen: range):
    """A function that drops the lines whose keys are in one of the `chosen` shards' tables."""
    opened: dict[int, CountTable] = {}

    def drop(texts: pa.Array) -> pa.Array:
        if not opened:
            opened.update((shard, CountTable(*parts)) for shard, *parts in tables.value)
        keys, offsets = line_keys(texts) if len(texts) else (np.empty(0, dtype=np.uint64), np.zeros(1, dtype=np.int64))
        common, shard = np.zeros(len(keys), dtype=bool), keys.view(np.int64) % shards
        for number in chosen:
            own = np.flatnonzero((shard == number) & (keys != 0))
            common[own] = opened[number].lookup(keys[own]) > 0 if number in opened else False
        dropped = np.add.reduceat(common, offsets[:-1], dtype=np.int64) if len(texts) else np.empty(0, dtype=np.int64)
        kept = texts.to_pylist()
        for row in np.flatnonzero(dropped).tolist():
            lines = zip(kept[row].split("\n"), common[offsets[row] : offsets[row + 1]].tolist(), strict=True)
            kept[row] = "\n".join(line for line, gone in lines if not gone)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(np.diff(offsets)), pa.array(dropped)], names=["text", "n_lines", "n_dropped"])
    return drop


def drop_common_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, pass_keys: int = PASS_KEYS) -> DataFrame:
    """Take lines found in at least `min_docs` documents out of every text; add `n_lines` and `n_dropped`.

    Texts are split at line feeds, and the lines that stay are joined by them; `n_lines` counts the
    lines there were before. Blank lines always stay. A null text counts as one empty line and stays
    null. Every row is a document, repeated ones too. Other columns are kept, and existing columns
    `n_lines` and `n_dropped` are replaced.

    The tables that tasks probe are broadcast, at most `pass_keys` keys at once (13 bytes each). With
    more common lines than that, the documents are written and read again for each further part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "common-lines")
    (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count_lines, "key long, docs long")
     .groupBy("key").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).write.parquet(f"{folder}/keys"))
    keys = spark.read.parquet(f"{folder}/keys")
    shards = max(1, -(-keys.count() // min(SHARD_KEYS, pass_keys)))
    (keys.select(F.pmod("key", F.lit(shards)).cast("int").alias("shard"), "key", "docs").repartition("shard").sortWithinPartitions("shard")
     .mapInArrow(_build_tables, "shard int, levels array<binary>, marks binary, counts binary").write.parquet(f"{folder}/tables"))
    tables, step = spark.read.parquet(f"{folder}/tables"), max(1, pass_keys // SHARD_KEYS)
    rows = docs.drop("n_lines", "n_dropped")
    for first in range(0, shards, step):
        chosen = range(first, min(first + step, shards))
        held = spark.sparkContext.broadcast([tuple(row) for row in tables.where(F.col("shard").between(chosen[0], chosen[-1])).collect()])
        probe = F.arrow_udf(_dropper(held, shards, chosen), _RESULT)
        found = rows.withColumn("__lines", probe(F.col(text_col).cast("string")))
        if first:
            before = found["n_lines"], found["n_dropped"] + found["__lines.n_dropped"]
        else:
            before = found["__lines.n_lines"], found["__lines.n_dropped"]
        rows = found.withColumns({text_col: F.col("__lines.text"), "n_lines": before[0], "n_dropped": before[1]}).drop("__lines")
        if chosen[-1] + 1 < shards:
            rows.write.parquet(f"{folder}/pass{first}")
            rows = spark.read.parquet(f"{folder}/pass{first}")
    return rows
