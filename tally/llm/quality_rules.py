"""Text quality rules, and host verdicts from the failure rates of a host's documents.

Runs on built-in functions alone. Counting repeated windows needs no shuffle: the hashes of a
text's windows are sorted inside the row, next to their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.words import BLANKS, words
from tally.workspace import checkpoint_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Documents that the prior counts for at least, so that no host is dropped for one or two of its own.
MIN_STRENGTH = 10.0


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeat_words(hashes: Column) -> Column:
    """Words inside a window of five that occurs at least twice, from the word hashes of a text."""
    window = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.struct(
        F.xxhash64(*(F.get(hashes, i + step) for step in range(WINDOW))).alias("h"), i.alias("at")))
    return F.when(F.size(hashes) < WINDOW, F.array().cast("array<struct<h:bigint,at:int>>")).otherwise(window)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the figures the rules use, all long, a null text counting as empty:

    `n_words`; `word_chars` (code points in words); `n_symbols`; `n_dup_lines` (lines with a word
    equal to an earlier line); `n_repeat_words` (words inside five-word windows that occur at least
    twice, each word once). Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, BLANKS) != "")
    counted = docs.withColumns({
        "word_chars": F.length(_without(text, BLANKS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "__lines": lines, "__hashes": F.transform(words(text), lambda w: F.xxhash64(w))})
    windows = counted.withColumns({
        "n_words": F.size("__hashes").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": _repeat_words(F.col("__hashes"))}).drop("__lines", "__hashes")
    repeats = F.size(F.array_distinct("__windows.h")) < F.size("__windows")
    ordered = windows.withColumn("__windows", F.when(repeats, F.sort_array("__windows")))
    same = lambda w, i, step: F.coalesce(F.get("__windows", i + step)["h"] == w["h"], F.lit(False))
    found = F.filter("__windows", lambda w, i: same(w, i, -1) | same(w, i, 1))
    starts = ordered.withColumn("__starts", F.sort_array(F.transform(found, lambda w: w["at"]))).drop("__windows")
    covered = F.aggregate(F.transform("__starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("__starts", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__starts")


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                  max_rate: float = 0.5) -> DataFrame:
    """Every document's id and host with its rule figures, `base_failed`, the host's `host_rate` and `kept`.

    A document fails by itself with under 10 words, or over a fifth of them in repeated windows. It
    also counts against its host when over a tenth of its characters are symbols or over 30% of its
    lines repeat. A host's failure rate is shrunk toward the mean of all hosts by a beta prior whose
    strength comes from how much the hosts' rates differ (method of moments), so a host with few
    documents isn't judged on them. `kept` is false for failed documents and for all documents of
    hosts whose shrunk rate exceeds `max_rate`. The null host is a host of its own.
    """
    checkpoint_dir(docs.sparkSession)
    n_lines = F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    suspect = failed | (10 * F.col("n_symbols") > F.col("word_chars")) | (10 * F.col("n_dup_lines") > 3 * n_lines)
    judged = (text_statistics(docs.select(id_col, host_col, text_col), text_col)
              .withColumns({"base_failed": failed, "__suspect": suspect}).drop(text_col).checkpoint())
    hosts = judged.groupBy(F.col(host_col).alias("__host")).agg(
        F.count("*").alias("__n"), F.count_if("__suspect").alias("__bad"))
    rate = F.col("__bad") / F.col("__n")
    prior = hosts.agg((F.sum("__bad") / F.sum("__n")).alias("__mean"), F.var_pop(rate).alias("__spread"),
                      F.avg(1 / F.col("__n")).alias("__noise"))
    chance = F.col("__mean") * (1 - F.col("__mean"))
    between = F.greatest(F.col("__spread") - chance * F.col("__noise"), chance / 1000)
    strength = F.when(chance > 0, F.greatest(chance / between - 1, F.lit(MIN_STRENGTH))).otherwise(F.lit(MIN_STRENGTH))
    rates = hosts.join(F.broadcast(prior), F.lit(True)).select(
        "__host", ((F.col("__bad") + strength * F.col("__mean")) / (F.col("__n") + strength)).alias("host_rate"))
    return (judged.join(rates, F.col(host_col).eqNullSafe(F.col("__host")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_rate)).drop("__host", "__suspect"))
