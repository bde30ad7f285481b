"""Phrases whose words occur together more often than they would by chance, for each language.

1. The words of every language are counted. No phrase can be more frequent than its words, so those
   of rare words aren't looked at: a filter of fixed size lets all frequent words pass and few others.
2. Each task builds a weighted acyclic automaton from every half a million words it reads. The
   automata are cut by ranges of their two-word prefixes, and the parts of a range are united in one
   task, which adds up their counts. There are as many ranges as the number of words calls for.
3. The phrases found often enough are composed with the counts of their parts, which are phrases or
   words of the same tables, and scored in whole numbers.

Words travel as 64-bit hashes that depend on the language; their text comes back at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.arrow_groups import sorted_groups
from tally.llm.count_automaton import TYPES, CountAutomaton, by_prefix, from_words, union
from tally.llm.shingles import line_pieces, mix, span_hashes
from tally.workspace import fresh_folder, ship_package

SHARD_WORDS = 1 << 19
RANGE_WORDS = 1 << 19
# Bits of the filter of words that are frequent enough; 16 MB whatever the corpus.
FILTER_BITS = 1 << 27
# Characters that end a phrase, and those between words.
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAPS = _ENDS | np.isin(np.arange(256), list(b" \t"))
_PARTS = "range int, " + ", ".join(f"{name} binary" for name in CountAutomaton._fields)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Words of the texts in lists of (language, bytes, starts, ends, hashes, phrase numbers)."""
    held, size, phrase = [], 0, 0
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
            for raw in line_pieces(batch["text"].filter(pc.equal(batch["lang"], lang))):
                edges = np.diff(np.concatenate([[True], _GAPS[raw], [True]]).astype(np.int8))
                starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1) - 1
                if not len(starts):
                    continue
                numbers = phrase + np.cumsum(_ENDS[raw])[starts]
                phrase = int(numbers[-1]) + 1
                held.append((lang, raw, starts.astype(np.int32), ends.astype(np.int32), mix(span_hashes(raw, starts, ends) ^ salt), numbers))
                size += len(starts)
                if size >= SHARD_WORDS:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        found, at, counts = np.unique(np.concatenate([part[4] for part in shard]), return_index=True, return_counts=True)
        begins = np.cumsum([0, *(len(part[2]) for part in shard)])
        part = np.searchsorted(begins, at, "right") - 1
        langs, words = [], []
        for which, place in zip(part.tolist(), (at - begins[part]).tolist(), strict=True):
            lang, raw, starts, ends, *_ = shard[which]
            langs.append(lang)
            words.append(raw[starts[place] : ends[place] + 1].tobytes().lower().decode())
        yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(found.view(np.int64)), pa.array(counts)],
                                         names=["lang", "word", "id", "count"])


def _frequent_bits(words: DataFrame) -> np.ndarray:
    """A bit for each word id modulo `FILTER_BITS`, 64 to an element."""
    bit = F.pmod("id", F.lit(FILTER_BITS))
    found = (words.select((bit / 64).cast("int").alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _frequent_words(shard: list[tuple], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and phrase numbers of the words that pass the filter; a phrase ends at each of the others."""
    words, phrases = [], []
    for *_, hashes, numbers in shard:
        at = hashes % np.uint64(FILTER_BITS)
        passed = (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        words.append(hashes[passed])
        phrases.append((numbers + np.cumsum(~passed))[passed])
    starts = np.cumsum([0, *(int(p[-1]) + 1 if len(p) else 0 for p in phrases)])
    return np.concatenate(words), np.concatenate([p + start for p, start in zip(phrases, starts, strict=False)])


def _build_automata(ranges: int, bits):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            whole = from_words(*_frequent_words(shard, bits.value))
            for number, part in by_prefix(whole, ranges):
                fields = [pa.array([field.astype(kind).tobytes()], pa.binary()) for field, kind in zip(part, TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *fields], names=["range", *CountAutomaton._fields])
    return run


def _unite(min_count: int):
    """Phrases counted at least `min_count` times in the united automaton of each range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["range"]):
            whole = union([CountAutomaton(*(np.frombuffer(value.as_buffer(), dtype=kind) for value, kind in zip(row, TYPES, strict=True)))
                           for row in zip(*(group[name] for name in CountAutomaton._fields), strict=True)])
            pairs, triples = np.flatnonzero(whole.count >= min_count), np.flatnonzero(whole.arc_count >= min_count)
            state = np.repeat(np.arange(len(whole.first)), whole.arcs)[triples]
            both = np.concatenate([pairs, state])
            third = pa.array(np.concatenate([np.zeros(len(pairs), dtype=np.int64), whole.word[triples].view(np.int64)]),
                             mask=np.arange(len(both)) < len(pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.first[both].view(np.int64)), pa.array(whole.second[both].view(np.int64)), third,
                 pa.array(np.concatenate([whole.count[pairs], whole.arc_count[triples]]))], names=["w1", "w2", "w3", "a"])
    return run


def _score(a: Column, left: Column, right: Column) -> Column:
    whole = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", whole(a) * whole(a) * F.lit(1_000_000).cast("decimal(7,0)"), whole(left) * whole(right))


def _scored(kept: DataFrame, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The `kept` phrases as (lang, phrase, a, l, r, score), l and r being the parts of the lowest-scoring cut."""
    pairs = phrases.where("w3 IS NULL")
    pair = lambda n: pairs.select(F.col("w1").alias(f"w{n}"), F.col("w2").alias(f"w{n + 1}"), F.col("a").alias(f"f{n}{n + 1}"))
    word = lambda n: words.select(F.col("id").alias(f"w{n}"), F.col("word").alias(f"t{n}"), F.col("count").alias(f"f{n}"), *["lang"] * (n == 1))
    cut = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                                          F.col(left).alias("l"), F.col(right).alias("r"))
    two = kept.where("w3 IS NULL").join(word(1), "w1").join(word(2), "w2")
    three = (kept.where("w3 IS NOT NULL").join(pair(1), ["w1", "w2"]).join(pair(2), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3"))
    both = (two.select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut"))
            .union(three.select("lang", F.concat_ws(" ", "t1", "t2", "t3"), "a", F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")))))
    return both.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10,
                      cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two or three words of each language: (lang, rank, phrase, a, l, r, n, score).

    A-Z are lower-cased, texts end their phrases at ``.,;:!?`` and line ends, and words are what
    blanks and tabs leave. `a` counts the phrase, `n` all words of the language. Cut after its first
    words, a phrase has parts counted `l` and `r` times and the score 1,000,000 * a * a / (l * r),
    rounded down; its lowest-scoring cut counts, the first of equal ones. Phrases counted fewer than
    `min_count` times don't take part, nor do those inside a longer one that has at least
    `cover_percent` of their count. Equal scores are ranked by count, then by the phrase's bytes.

    A null language counts as ``und``, a null text as empty; repeated rows count each, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    (texts.mapInArrow(_count_words, "lang string, word string, id long, count long").groupBy("lang", "word", "id")
     .agg(F.sum("count").alias("count")).write.parquet(f"{folder}/words"))
    every = spark.read.parquet(f"{folder}/words")
    totals, words = every.groupBy("lang").agg(F.sum("count").alias("n")), every.where(F.col("count") >= min_count)
    ranges = 1 + (every.agg(F.sum("count")).first()[0] or 0) // RANGE_WORDS
    bits = spark.sparkContext.broadcast(_frequent_bits(words))
    (texts.mapInArrow(_build_automata(ranges, bits), _PARTS).repartition("range").sortWithinPartitions("range")
     .mapInArrow(_unite(min_count), "w1 long, w2 long, w3 long, a long").write.parquet(f"{folder}/phrases"))
    phrases = spark.read.parquet(f"{folder}/phrases")
    inner = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    covers = (phrases.where("w3 IS NOT NULL").select(inner.alias("pair"), "a").groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longer")))
    kept = (phrases.join(covers, ["w1", "w2"], "left")
            .where(F.col("w3").isNotNull() | F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))).drop("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(kept, phrases, words).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
