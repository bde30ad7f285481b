"""Find personal data: fixed patterns first, then identifiers that stand in the same contexts.

The contextual part is a bootstrap. The identifiers that the fixed patterns recognise are the
seeds, along with long tokens that look like keys, and the one to three words before each, such as ``phone:`` or ``call me at``, are lexical
patterns. Whatever else follows these words is an instance of them too: a number or token that may
be an identifier, or a plain word, which counts against the pattern. Patterns are scored by the
share of their instances that are known identifiers, other instances by the best pattern they occur
in, and the scores go back and forth along this graph for a few rounds. Instances of patterns of
high confidence are reported as kind `context`. Everything runs on built-in functions; instances
are counted, never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.joins import join_checked
from tally.workspace import checkpoint_dir

# Possessive quantifiers and the checks before a match only spare the engine retries that can't
# succeed; what they find is what the plain patterns find.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# Tokens that may be identifiers: digit groups with single blanks between them, or else a token with a digit or @.
GROUP = r"[+(]*+[0-9][0-9().-]*+(?![^\s,;!?\"'\]}])"
# The characters of \s and 0-9 are listed where every letter is tested: such a class is looked up in a table.
SPACES = " \t\n\v\f\r"
CANDIDATE = rf"(?<![^{SPACES}:=#])(?:{GROUP}(?:\x20{GROUP})*+|[^{SPACES}:=#0123456789@]*+[0-9@]\S*+)"
# Keys and tokens: long runs of letters and digits that have both. They are known identifiers too.
KEY = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_-]{20,}$"
QUOTES = "\"'([{"
RUN = 256
# Words of a pattern, and how many characters before a match are searched for them.
MAX_WORDS = 3
REACH = 200
_SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
ROUNDS = 3
MIN_SEEDS = 5
CONFIDENCE = 0.8


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = F.split(F.reverse(_digits(match)), "")
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))),
        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


_VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
    "card": lambda m: F.length(_digits(m)).between(16, 19) & _passes_luhn(m),
    "phone": lambda m: F.length(_digits(m)).between(8, 15),
}
_PATTERN = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# What a text must hold to be searched for a kind at all.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){15}[0-9]", "phone": r"\+[0-9]"}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _sums_before(lengths: Column) -> Column:
    """For each number the sum of those before it. Sums grow in runs of `RUN`, so that long arrays take linear time."""
    def grown(numbers: Column, first: Column) -> Column:
        return F.aggregate(numbers, F.struct(first.cast("int").alias("at"), F.array().cast("array<int>").alias("sums")),
                           lambda state, n: F.struct((state["at"] + n).alias("at"), F.concat(state["sums"], F.array(state["at"])).alias("sums")),
                           lambda state: state["sums"])
    runs = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")), lambda run: F.slice(all_, run * RUN + 1, F.lit(RUN)))
    total = lambda run: F.aggregate(run, F.lit(0), lambda a, b: a + b)
    return _once(lengths, lambda all_: _once(runs(all_), lambda parts: F.flatten(
        F.zip_with(parts, grown(F.transform(parts, total), F.lit(0)), grown))))


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, match, before), in code points, end exclusive."""
    between = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).alias("n"), F.substring(gap, -REACH, REACH).alias("tail")))
    pieces = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    long = lambda piece: piece["gap"]["n"] + F.coalesce(F.length(piece["match"]), F.lit(0))

    def spans(pieces: Column, sums: Column) -> Column:
        found = F.transform(pieces, lambda piece, i: F.struct(
            (F.get(sums, i) + piece["gap"]["n"]).alias("start"), (F.get(sums, i) + long(piece)).alias("end"), piece["match"].alias("match"),
            F.concat(F.coalesce(F.get(pieces, i - 1)["match"], F.lit("")), piece["gap"]["tail"]).alias("before")))
        return F.filter(found, lambda span: span["match"].isNotNull())
    return _once(pieces, lambda own: _once(_sums_before(F.transform(own, long)), lambda sums: spans(own, sums)))


def _words(text: Column) -> Column:
    """Lower-cased words; a label sign belongs to the word before it, with or without blanks around it."""
    lower = F.lower(text)
    labelled = F.regexp_replace(F.regexp_replace(lower, r"\s++(?=[:=#])", ""), "([:=#]++)", "$1 ")
    has_label = F.contains(lower, F.lit(":")) | F.contains(lower, F.lit("=")) | F.contains(lower, F.lit("#"))
    return F.split(F.trim(F.when(has_label, labelled).otherwise(lower), F.lit(SPACES)), r"\s++")


def _written(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _valid(kind: str) -> Column:
    return F.filter(kind, lambda span: _VALID[kind](span["match"]))


def fixed_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add an array (start, end, match, before) for each of `KINDS`, and `others` for tokens that may be identifiers.

    Matches are leftmost and don't overlap within a kind; ones that break the kind's rule (address
    parts, check digit, number of digits) are dropped. Positions count code points.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(_SPANS)
    found = docs.withColumns({kind: F.when(text.rlike(_HINT[kind]), _located(text, _PATTERN[kind])).otherwise(none)
                              for kind in KINDS})
    found = found.withColumn("others", F.when(text.rlike("[0-9@]"), _located(text, CANDIDATE)).otherwise(none))
    return found.withColumns({kind: _valid(kind) for kind in KINDS})


def _instances(spans: DataFrame) -> DataFrame:
    """Rows (id, span) by each pattern before the span: id, start, end, token and pattern."""
    words = spans.select("id", "span.start", "span.end", F.col("span.match").alias("token"), _words(F.col("span.before")).alias("words"))
    patterns = F.array_distinct(F.array(*(F.array_join(F.slice("words", -k, k), " ") for k in range(1, MAX_WORDS + 1))))
    return words.select("id", "start", "end", "token", F.explode(patterns).alias("pattern")).where("pattern != ''")


def _plain_words(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """About how many different words without digit or @ follow each pattern, as (pattern, words)."""
    last = patterns.select(F.substring_index("pattern", " ", -1).alias("w1")).distinct()
    # Each word from the second on next to the ones before it, so that no row carries its whole text.
    following = (texts.select(_words(F.coalesce("text", F.lit(""))).alias("all"))
                 .select("all", F.posexplode(F.slice("all", 2, F.size("all"))).alias("at", "word"))
                 .select("word", *(F.get("all", F.col("at") + 1 - k).alias(f"w{k}") for k in range(1, MAX_WORDS + 1))))
    before = F.array(*(F.when(F.col(f"w{k}") != "", F.concat_ws(" ", *(f"w{i}" for i in range(k, 0, -1)))) for k in range(1, MAX_WORDS + 1)))
    # Words are tested where they are counted, which is after the joins have left few of them.
    plain = F.when(~F.col("word").rlike("[0-9@]"), F.col("word"))
    return (join_checked(join_checked(following, last, "w1").select("word", F.explode(before).alias("pattern")), patterns, "pattern", materialize=False)
            .groupBy("pattern").agg(F.approx_count_distinct(plain).alias("words")))


def _confident_patterns(instances: DataFrame, words: DataFrame) -> DataFrame:
    """Patterns whose instances are nearly all identifiers, from rows (pattern, token, seed) and (pattern, words)."""
    edges = (instances.groupBy("pattern", "token").agg(F.max(F.col("seed").cast("double")).alias("seed"))).checkpoint()
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = (scored.groupBy("pattern").agg(F.sum("score").alias("score"), F.count("*").alias("n"), F.sum("seed").alias("seeds"))
                    .join(words, "pattern", "left")
                    .select("pattern", "seeds", (F.col("score") / (F.col("n") + F.coalesce("words", F.lit(0)) + 1)).alias("confidence")))
        best = (edges.join(patterns, "pattern").groupBy("token")
                .agg(F.max(F.when(F.col("seeds") >= MIN_SEEDS, F.col("confidence")).otherwise(0.0)).alias("best")))
        scored = (edges.join(best, "token")
                  .select("pattern", "token", "seed", F.greatest("seed", "best").alias("score")).checkpoint())
    return patterns.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= CONFIDENCE)).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every document: its id, `n_email`, `n_ip`, `n_card`, `n_phone`, `base` and `spans`.

    The counts and `base` hold the fixed patterns' matches; `spans` also has those found by context
    that don't overlap them. Both list ``kind:start:end`` by kind, then start, joined by commas, with
    positions in code points and the end exclusive. A null or empty text has no spans. Rows that
    repeat an id share the contextual spans found for it; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = fixed_spans(texts).drop("text").checkpoint()
    fixed = F.concat(*(F.col(kind) for kind in KINDS))
    # A run of digit groups may go on into a fixed match; it ends before it, and is none if it starts in one.
    cut = F.array_min(F.transform(F.filter("fixed", lambda s: s["end"] > F.col("span.start")), lambda s: s["start"]))
    quotes = F.length("span.match") - F.length(F.ltrim("span.match", F.lit(QUOTES)))
    token = F.rtrim(F.substring(F.col("span.match"), F.col("quotes") + 1, F.coalesce(cut, F.col("span.end")) - F.col("span.start") - F.col("quotes")),
                    F.lit(" .,;:!?\"')]}"))
    start = F.col("span.start") + F.col("quotes")
    others = (found.select("id", fixed.alias("fixed"), F.explode("others").alias("span")).withColumn("quotes", quotes).withColumn("token", token)
              .where("token != ''").select("id", F.struct(start.alias("start"), (start + F.length("token")).alias("end"),
                                                          F.col("token").alias("match"), "span.before").alias("span")))
    known = _instances(found.select("id", F.explode(fixed).alias("span"))).withColumns({"seed": F.lit(True), "marked": F.lit(True)})
    every = known.union(_instances(others).withColumns({"seed": F.col("token").rlike(KEY), "marked": F.lit(False)})).checkpoint()
    patterns = (every.where("seed").groupBy("pattern", "token").count().groupBy("pattern").agg(F.count("*").alias("seeds"))
                .where(F.col("seeds") >= MIN_SEEDS).select("pattern").checkpoint())
    instances = join_checked(every, patterns, "pattern", materialize=False).checkpoint()
    added = (instances.where(~F.col("marked")).join(_confident_patterns(instances, _plain_words(texts, patterns).checkpoint()), "pattern")
             .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("context")))
    base = F.array_join(F.concat(*(_written(kind, F.col(kind)) for kind in KINDS)), ",")
    context = F.array_join(_written("context", F.col("context")), ",")
    return (found.join(added, "id", "left").select(
        F.col("id").alias(id_col), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        base.alias("base"), F.concat_ws(",", F.when(base != "", base), context).alias("spans")))
