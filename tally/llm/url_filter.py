"""Judge URLs by explicit rules, and by the labelled purity of path templates for the rest.

Each host gets a tree of path templates: going down segment by segment, values that make up a
fair part of the branch stay, all others become the wildcard ``*``. Sibling templates whose
labelled URLs are blocked at rates that don't differ by more than chance are merged, and a
template is rejected when the blocked share of its labels, smoothed by the shares of its branch,
its host and all labels, is high; without labels of its own it has the value of its branch. URLs
that a rule judges are the labels.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import checkpoint_dir

MIN_COUNT = 5
MIN_SHARE = 0.01
SMOOTHING = 10.0
SAME_Z = 1.64


class Rule(NamedTuple):
    """A host with all its subdomains, the start of the path, and `allow` or `block`."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule, written host then path, and its verdict; null where none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    pick = lambda values: F.coalesce(*(F.when(f, F.lit(v)) for f, v in zip(fits, values, strict=True)), F.lit(None).cast("string"))
    return pick([r.host + r.path for r in ordered]), pick([r.verdict for r in ordered])


def _templates(paths: DataFrame) -> DataFrame:
    """Add `template` to rows (host, segments, n), generalising rare segment values.

    Levels go on until no path has another segment. Below a branch of fewer than `MIN_COUNT` URLs no
    value can stay, so their paths are finished at once. Each level is checkpointed, as it is read
    several times by the next one.
    """
    rows, depth = paths.withColumn("template", F.lit("")).checkpoint(), 0
    while not rows.where(F.size("segments") > depth).isEmpty():
        rows = rows.withColumn("segment", F.get("segments", F.lit(depth)))
        values = rows.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.sum("n").alias("count"))
        totals = values.groupBy("host", "template").agg(F.sum("count").alias("total"))
        judged = (values.join(totals, ["host", "template"])
                  .select("host", "template", "segment", (F.col("total") < MIN_COUNT).alias("small"),
                          ((F.col("count") >= MIN_COUNT) & (F.col("count") >= MIN_SHARE * F.col("total"))).alias("kept")))
        deeper = (F.when(F.col("segment").isNull(), F.lit(""))
                  .when(F.col("small"), F.repeat(F.lit("/*"), F.size("segments") - depth))
                  .otherwise(F.concat(F.lit("/"), F.when(F.col("kept"), F.col("segment")).otherwise(F.lit("*")))))
        rows = (rows.join(judged, ["host", "template", "segment"], "left")
                .withColumns({"template": F.concat("template", deeper),
                              "segments": F.when(F.col("small"), F.array().cast("array<string>")).otherwise(F.col("segments"))})
                .drop("kept", "small").checkpoint())
        depth += 1
    return rows.drop("segment")


def _purities(templated: DataFrame) -> DataFrame:
    """Smoothed blocked share of every template of the hosts that have labels.

    A template's nodes are its host, each branch down to it, and the URLs that end there (written
    with a last ``/``). Going down, the share of the labels outside the next node smooths the next
    one's, so every label counts once and a node without labels has the value of its branch.
    """
    leaves = templated.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    parts = F.split("template", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    nodes = leaves.select("*", F.posexplode(F.concat(branches, F.array(F.concat("template", F.lit("/"))))).alias("depth", "node"))
    stats = (nodes.groupBy("host", "depth", "node").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
             .where("labelled > 0").withColumn("parent", F.regexp_replace("node", "/[^/]*$", "")))
    siblings = Window.partitionBy("host", "depth", "parent").orderBy(F.col("blocked") / F.col("labelled"), "node")
    before = lambda name: F.lag(name).over(siblings)
    pooled = (F.col("blocked") + before("blocked")) / (F.col("labelled") + before("labelled"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / before("labelled")))
    gap = F.col("blocked") / F.col("labelled") - before("blocked") / before("labelled")
    merged = (stats.withColumn("apart", F.coalesce(gap > SAME_Z * error, F.lit(False)).cast("int"))
              .withColumn("branch", F.sum("apart").over(siblings)))
    branch = Window.partitionBy("host", "depth", "parent", "branch")
    merged = merged.select("host", "depth", "node", F.sum("blocked").over(branch).alias("blocked"),
                           F.sum("labelled").over(branch).alias("labelled"))
    path = (nodes.select("host", "template", "depth", "node").join(merged, ["host", "depth", "node"]).groupBy("host", "template")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "blocked", "labelled"))).alias("path"),
                 F.max(F.col("node") == F.concat("template", F.lit("/"))).alias("own")))
    outside = lambda node, i, name: node[name] - F.coalesce(F.get("path", i + 1)[name], F.lit(0))
    rings = F.transform("path", lambda node, i: F.struct(
        outside(node, i, "blocked").alias("blocked"), outside(node, i, "labelled").alias("labelled")))
    impurity = F.aggregate(rings, F.col("overall"), lambda value, ring: (ring["blocked"] + SMOOTHING * value) / (ring["labelled"] + SMOOTHING))
    overall = leaves.agg((F.sum("blocked") / F.sum("labelled")).alias("overall"))
    return (path.join(F.broadcast(overall), F.lit(True))
            .select("host", "template", F.when(F.col("own") | (F.col("overall") < 1), impurity).alias("impurity")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", max_impurity: float = 0.8) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `impurity` and `verdict` to every row.

    The longest rule that fits decides. Without one, a URL is blocked if its template's `impurity`
    exceeds `max_impurity`, else allowed. A host without labels has none and is allowed, and so is a
    template without labels where all labels there are block: nothing then tells a bad host from a
    bad part of one. A null URL or one without ``://`` has an empty host and
    path. Existing columns of these names are replaced, all others kept; repeated rows count as often
    as they occur.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    paths = (rows.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("given", verdict)
             .withColumns({"segments": F.filter(F.split("path", "/"), lambda s: s != ""),
                           "labelled": F.when(F.col("given").isNotNull(), F.col("n")).otherwise(0),
                           "blocked": F.when(F.col("given") == "block", F.col("n")).otherwise(0)}))
    templated = _templates(paths).select("host", "path", "template", "labelled", "blocked").checkpoint()
    judged = (templated.join(_purities(templated), ["host", "template"], "left")
              .select(F.col("host").alias("__host"), F.col("path").alias("__path"), "template", "impurity"))
    learned = F.when(F.col("impurity") > max_impurity, F.lit("block")).otherwise(F.lit("allow"))
    return (rows.drop("template", "impurity")
            .join(judged, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
            .withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)}).drop("__host", "__path"))
