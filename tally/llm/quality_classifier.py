"""Quality classifier: the evidence of each text, combined with the record of its site and section.

A logistic model reads each text: how it is written (symbols, capitals, digits, word lengths, words
said twice in a row) and how many words it has that labelled bad documents hold far more often than
good ones. The expected share of bad documents is then summed by site and by section of a site.
Sections are shrunk toward their site, and sites toward the whole corpus, the more the fewer
documents they have (empirical Bayes). Each document's odds are those of its text, times those of
its section.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.shingles import word_hashes
from tally.workspace import checkpoint_dir, ship_package

FEATURES = ("length", "symbols", "capitals", "digits", "marks", "word_length", "repeats", "suspects")
# Parts of the labelled documents; each part's suspect words come from the other parts.
FOLDS = 5
MIN_COUNT = 4
_CLASSES = np.zeros((5, 256), dtype=np.int64)
for _row, _characters in enumerate((b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!?~^=_{}[]@", b" \t\n\x0b\x0c\r")):
    _CLASSES[_row, list(_characters)] = 1


def text_features(texts: pa.Array, suspects: np.ndarray) -> np.ndarray:
    """A row of `FEATURES` for each text. `suspects` are hashes of words."""
    words, offsets = word_hashes(texts)
    count = np.maximum(1, np.diff(offsets))
    rows = []
    for text in texts.fill_null("").cast(pa.binary()):
        histogram = np.bincount(np.frombuffer(text.as_buffer(), dtype=np.uint8), minlength=256)
        rows.append(np.append(_CLASSES @ histogram, histogram.sum()))
    symbols, capitals, digits, marks, blanks, size = np.array(rows, dtype=float).reshape(-1, 6).T
    solid = np.maximum(1, size - blanks)
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[offsets[:-1][np.diff(offsets) > 0]] = False
    hits = per_text(np.isin(words, suspects))
    return np.stack([np.log(count), np.sqrt(symbols / solid), np.sqrt(capitals / solid), np.sqrt(digits / solid),
                     np.sqrt(marks / solid), np.log1p(solid / count), np.sqrt(per_text(again) / count), np.log1p(hits)], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept last."""
    spread = x.std(axis=0) + 1e-9
    design = np.column_stack([(x - x.mean(axis=0)) / spread, np.ones(len(x))])
    ridge = np.diag([penalty] * x.shape[1] + [1e-6])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (chance - y) + ridge @ weights
        weights -= np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]) + ridge, slope)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ x.mean(axis=0))


def _labelled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = word_hashes(batch["text"])
        own = [np.unique(words[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["fold"], batch["bad"], pa.array(own, pa.list_(pa.int64()))], names=["fold", "bad", "words"])


def _features_of(suspects: list[np.ndarray]):
    """Features of labelled texts, each with the suspect words of its fold."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, words in enumerate(suspects):
                part = batch.filter(pc.equal(batch["fold"], fold))
                if part.num_rows:
                    x = text_features(part["text"], words)
                    yield pa.RecordBatch.from_arrays([part["bad"], pa.array(list(x), pa.list_(pa.float64()))], names=["bad", "x"])
    return run


class TextModel:
    """Suspect words and logistic weights, fitted on at most `sample` labelled documents.

    A word is suspect if most documents that hold it are bad, and so many that chance would not bring
    it about for any of as many words; equal texts count once. A document's own words pass this test
    more easily, so the weights are fitted with suspects that were found without the document's fold.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, bad: str, id_col: str, text_col: str, sample: int) -> None:
        chosen = (labels.select(F.col(id_col).alias("__id"), F.expr(bad).alias("bad")).where("__id IS NOT NULL AND bad IS NOT NULL")
                  .withColumn("__turn", F.xxhash64("__id")).orderBy("__turn", "__id").limit(sample))
        texts = (docs.select(F.col(id_col).alias("__doc"), F.col(text_col).cast("string").alias("text"))
                 .join(F.broadcast(chosen), F.col("__doc") == F.col("__id")).select("bad", "text")
                 .withColumn("print", F.xxhash64("text")).withColumn("fold", F.pmod("print", F.lit(FOLDS)).cast("int")).checkpoint())
        self.suspects, by_fold = self._suspect_words(texts.dropDuplicates(["print", "bad"]))
        rows = texts.select("fold", "bad", "text").mapInArrow(_features_of(by_fold), "bad boolean, x array<double>").collect()
        y = np.array([r["bad"] for r in rows], dtype=float)
        both = bool(0 < y.sum() < len(y))
        self.weights = fit_logistic(np.array([r["x"] for r in rows]), y) if both else np.array([0.0] * len(FEATURES) + [-30.0])
        self.prior = float(y.mean()) if both else 0.0

    @staticmethod
    def _suspect_words(texts: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """The suspect words of all texts, and those found without each fold."""
        without = [F.lit(True), *(F.col("fold") != fold for fold in range(FOLDS))]
        counts = [F.array(*(F.count_if(part & kind) for part in without)) for kind in (F.col("bad"), ~F.col("bad"))]
        all_bad, all_good = texts.agg(*counts).first()
        words = (texts.select("fold", "bad", "text").mapInArrow(_labelled_words, "fold int, bad boolean, words array<long>")
                 .select("fold", "bad", F.explode("words").alias("word"))
                 .groupBy("word").agg(counts[0].alias("ill"), counts[1].alias("good"))
                 .where(F.col("ill")[0] + F.col("good")[0] >= MIN_COUNT).checkpoint())
        least = math.log(max(2, words.count()))

        def suspect(part: int) -> Column:
            # Chernoff's bound: exp(-evidence) is the most that chance gives such a share or a higher one.
            usual = min(max(all_bad[part] / max(1, all_bad[part] + all_good[part]), 1e-9), 1 - 1e-9)
            ill, good = F.col("ill")[part], F.col("good")[part]
            surprise = lambda n, expected: F.when(n > 0, n * F.log(n / ((ill + good) * expected))).otherwise(0.0)
            evidence = surprise(ill, usual) + surprise(good, 1 - usual)
            return (ill > good) & (ill > (ill + good) * usual) & (evidence > least)

        found = words.select("word", F.array(*map(suspect, range(FOLDS + 1))).alias("parts")).where(F.exists("parts", lambda p: p)).collect()
        hashes = np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64)
        parts = np.array([r["parts"] for r in found], dtype=bool).reshape(-1, FOLDS + 1)
        return hashes[parts[:, 0]], [hashes[parts[:, 1 + fold]] for fold in range(FOLDS)]

    def bad_chance(self, texts: pa.Array) -> np.ndarray:
        x = text_features(texts, self.suspects)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _shrunk(groups: DataFrame, toward: str) -> Column:
    """Expected bad share of groups (n, bad) shrunk to column `toward`, by the spread of their rates."""
    rate = F.col("bad") / F.col("n")
    noise = F.col(toward) * (1 - F.col(toward)) / F.col("n")
    fit = groups.agg(F.avg((rate - F.col(toward)) ** 2 - noise).alias("between"), F.avg(F.col(toward) * (1 - F.col(toward))).alias("within")).first()
    strength = fit["within"] / max(fit["between"], fit["within"] / 1000) if fit["within"] else 1.0
    return (F.col("bad") + strength * F.col(toward)) / (F.col("n") + strength)


def classify_documents(docs: DataFrame, labels: DataFrame, bad: str = "quality = 0 OR toxic = 1", id_col: str = "doc_id",
                       text_col: str = "text", site_col: str = "source", section_col: str = "lang", sample: int = 20_000) -> DataFrame:
    """Judge every document: its id, site and section, `text_bad`, `site_rate`, `section_rate`, `bad_chance`, `kept`.

    `labels` has ids and the columns of the SQL condition `bad`; at most `sample` of them, chosen by a
    hash of the id, train the text model. A document is
    kept if its chance to be bad is at most a half. Unless labels name both good and bad documents,
    nothing speaks against any text. A text without words is never kept. Null sites and
    sections are groups of their own. Repeated rows are judged alike, one row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    model = TextModel(docs, labels, bad, id_col, text_col, sample)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "site", "section", "empty")), pa.array(model.bad_chance(batch["text"]))],
                                             names=["id", "site", "section", "empty", "text_bad"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.col(section_col).cast("string").alias("section"),
                       F.coalesce(~F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(True)).alias("empty"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, site string, section string, empty boolean, text_bad double").checkpoint()
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_bad").alias("bad")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = sites.agg(F.sum("bad") / F.sum("n")).first()[0]
    if overall is None:
        overall = model.prior
    sites = sites.withColumn("overall", F.lit(overall))
    sites = sites.select(F.col("site").alias("__site"), _shrunk(sites, "overall").alias("site_rate"))
    nested = sections.join(sites, F.col("site").eqNullSafe(F.col("__site"))).drop("__site")
    nested = nested.select(F.col("site").alias("__site"), F.col("section").alias("__section"), "site_rate", _shrunk(nested, "site_rate").alias("section_rate"))
    logit = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    odds = logit(F.col("text_bad")) - logit(F.lit(model.prior)) + logit(F.col("section_rate"))
    return (scored.join(nested, F.col("site").eqNullSafe(F.col("__site")) & F.col("section").eqNullSafe(F.col("__section")))
            .withColumn("bad_chance", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_col), F.col("site").alias(site_col), F.col("section").alias(section_col), "text_bad", "site_rate",
                    "section_rate", "bad_chance", ((F.col("bad_chance") <= 0.5) & ~F.col("empty")).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents that the classifier keeps, all columns as they are.

    Rows with a null id can't be told apart; they aren't judged, and all stay.
    """
    good = classify_documents(docs, labels, id_col=id_col, **options).where("kept").select(F.col(id_col).alias("__kept")).distinct()
    return docs.join(good, docs[id_col] == good["__kept"], "left_semi").union(docs.where(F.col(id_col).isNull()))
