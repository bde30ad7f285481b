"""URLs, page text and archives on small made-up pages."""

import datetime as dt
import gzip
from itertools import product

import numpy as np
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tally.llm import html_text, url_filter, warc
from tally.llm.labelled_layouts import labelled_pages
from tally.llm.page_tree import page_tree

RULES = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"), url_filter.Rule("com", "/de/", "block")]


def _judged(spark, urls, rules=RULES):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.url: r for r in url_filter.judge_urls(rows, rules).collect()}


def test_host_path_and_longest_rule(spark):
    found = _judged(spark, [
        "http://A.Example.ORG/es/1?x", "https://example.org/en#y", "x://example.org", "http://notexample.com/de/1", "http://b.com?q=/de/",
        "//b.com/de/", "", None, "http://xorg/", "http://u:1/a://b/c"])
    got = {url: (r.host, r.path, r.rule, r.verdict) for url, r in found.items()}
    assert got == {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en#y": ("example.org", "/en", "org/", "allow"),
        "x://example.org": ("example.org", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", "com/de/", "block"),
        "http://b.com?q=/de/": ("b.com", "", None, "allow"),
        "//b.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://xorg/": ("xorg", "/", None, "allow"),
        "http://u:1/a://b/c": ("u:1", "/a://b/c", None, "allow")}


def test_templates_with_mostly_blocked_labels_are_rejected(spark):
    rules = [url_filter.Rule("h.net", f"/tag/{i}", "block") for i in range(1, 10)] + [url_filter.Rule("h.net", "/news/1", "allow")]
    urls = [f"http://h.net/{part}/{i}" for part in ("tag", "news") for i in range(10_000, 99_000, 700)] + ["http://h.net/tag/0", "http://h.net/news/5"]
    found = _judged(spark, urls, rules)
    assert found["http://h.net/tag/0"].template == "/tag/*"
    assert (found["http://h.net/tag/0"].verdict, found["http://h.net/news/5"].verdict) == ("block", "allow")


def test_templates_without_labels_take_the_value_of_their_branch_and_host(spark):
    rules = [url_filter.Rule("bad.net", "/a/", "block"), url_filter.Rule("bad.net", "/b/", "block"), url_filter.Rule("good.net", "/a/", "allow"),
             url_filter.Rule("mixed.net", "/x/a/", "block"), url_filter.Rule("mixed.net", "/y/", "allow")]
    urls = [f"http://{host}/{part}/{i}" for host in ("bad.net", "good.net", "new.net") for part in "abc" for i in range(60)]
    urls += [f"http://mixed.net/{part}/{i}" for part in ("x/a", "x/b", "y", "z") for i in range(60)]
    found = _judged(spark, urls, rules)
    verdicts = {part: found[f"http://{part}/7"].verdict for part in ("bad.net/c", "good.net/c", "new.net/c", "mixed.net/x/b", "mixed.net/z")}
    assert verdicts == {"bad.net/c": "block", "good.net/c": "allow", "new.net/c": "allow", "mixed.net/x/b": "block", "mixed.net/z": "allow"}
    assert found["http://new.net/c/7"].impurity is None and 0 < found["http://good.net/c/7"].impurity < 0.2
    only_blocked = _judged(spark, urls, rules[:1])
    assert (only_blocked["http://bad.net/a/7"].verdict, only_blocked["http://bad.net/c/7"].verdict) == ("block", "allow")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header class="site-header"><div class="logo">Site</div><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav></header>
<div id="cookie-notice">We use cookies</div><div class="wrap"><div class="post"><h1>A &lt;b&gt; title</h1><!-- <p>hidden</p> -->
<p>First <b>bold</b>ly&nbsp;said,\n<a href="x">linked</a>.<p>Second<br>line &amp;amp; more<div class="ad">Buy now</div><ul><li>one<li>two</ul></div>
<div id="comments"><h3>1 comment</h3><ol><li>Nice post, thank you for it</ol></div></div>
<aside class="sidebar"><a href=/p>Popular</a></aside><footer>&copy; Site</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return html_text.ContentModel(labelled_pages(600))


def test_article_of_a_page(model):
    assert model.main_text(PAGE) == "A <b> title\n\nFirst boldly said, linked.\n\nSecond line &amp; more\n\none\n\ntwo"


@pytest.mark.parametrize("page, text", [("", ""), ("just text", "just text"), ("<p>one two three four</p><p>five", "one two three four\n\nfive"),
                                        ("<div", "<div"), ("<script>x", ""), ("</p></div>", ""),
                                        ("<p>one two three<embed src=a> four five", "one two three four five"),
                                        *((f"<p>one two three<{tag}> four five six", "one two three four five six") for tag in ("button", "video", "select", "object")),
                                        ("<p>one two three <button>no</button>four<button> five <button>no</button>six", "one two three four five six")])
def test_odd_pages(model, page, text):
    assert model.main_text(page) == text


def test_model_on_held_out_layouts(model):
    right = total = 0
    for page in labelled_pages(150, seed=77):
        labelled = page_tree(page.replace('data-label="main"', 'role="labelmain"').replace('data-label="rest"', 'role="labelrest"'))
        plain = page_tree(page.replace(' data-label="main"', "").replace(' data-label="rest"', ""))
        states = []
        for node in labelled:
            states.append(True if "labelmain" in node.words else False if "labelrest" in node.words else states[node.parent] if states else True)
        for node, state, chance in zip(plain, states, model.content_probabilities(plain), strict=True):
            if node.text is not None:
                total += len(node.text)
                right += len(node.text) * (state == (chance > 0.5))
    assert right > 0.97 * total


def enumerated(model, nodes):
    edges, total, article = [model._potential(node) for node in nodes], 0.0, np.zeros(len(nodes))
    for rest in product(range(3), repeat=len(nodes) - 1):
        states, weight = (html_text.FRAME, *rest), 1.0
        for i in range(1, len(nodes)):
            step = (states[nodes[i].parent], states[i])
            weight *= edges[i][html_text.STEPS.index(step)] if step in html_text.STEPS else 0.0
        total += weight
        article += [weight * (s != html_text.REST if node.text is not None else s == html_text.MAIN) for s, node in zip(states, nodes, strict=True)]
    return article / total


def test_marginals_equal_enumeration_on_small_trees(model):
    """Chances of single nodes are sums over all ways to call nodes content or not."""
    for page in ("<div class=post><p>one two three<p>four</div>", "<nav><a href=a>b</a></nav><article>text of it<p>more</article>", PAGE[:260]):
        nodes = page_tree(page)[:9]
        assert np.allclose(model.content_probabilities(nodes), enumerated(model, nodes), atol=1e-6)


def test_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "<p>" * 3000 + "deep down below it all", None)], "page_id long, html string, text string")
    found = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert found[2].text == "" and found[2].n_chars == 0 and found[1].n_chars == len(found[1].text) > 0
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"\r\n" * 50, bytes(range(256)) * 9):
        assert warc.dechunked(warc.chunked(payload, 7)) == payload
    with pytest.raises(ValueError):
        warc.dechunked(b"2\r\nabc\r\n0\r\n\r\n")


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 700)
    rng = random.Random(1)
    text = lambda size: "".join(rng.choices(["a", "\u00e9", "\U0001f600", "\r\n\r\n", "WARC/1.1\r\n"], k=size))
    same = text(900)
    rows = [(i, f"http://h/{i}", text(rng.randint(0, 3000))) for i in range(40)]
    rows += [(50, "http://a b\r\n", same), (51, None, same), (52, "u", same), (60, "u", None), (61, "u", ""), (62, "u", "short"), (63, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), str(tmp_path / "warc"))
    found = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    page = lambda record: record and int(record.split(":")[2])
    assert Counter(page(r.record_id) for r in found) == Counter(i for i, *_ in rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        own = html[page(r.record_id)]
        assert r.payload_bytes == len(own) and r.digest == "sha1:" + hashlib.sha1(own).hexdigest()
        assert r.payload is None if r.type == "revisit" else bytes(r.payload) == own
    assert {page(r.record_id): page(r.refers_to) for r in found if r.type == "revisit"} == {50: 52, 51: 52}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_missing_segments_are_an_error(spark, tmp_path):
    import gzip

    block = warc._HEAD + b"\r\nabc"
    first = warc._record(block, WARC_Type="response", WARC_Record_ID="<urn:page:1:x>", WARC_Segment_Number=1)
    (tmp_path / "a.gz").write_bytes(gzip.compress(first))
    with pytest.raises(PySparkException, match="incomplete record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_records_are_dated_and_pages_without_id_are_written_in_full(spark, tmp_path):
    pages = spark.createDataFrame([(None, "http://a/", "x" * 2000), (3, "http://b/", "x" * 2000), (None, None, None)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), date=dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc))
    records = [h for f in (tmp_path / "warc").glob("part-*") for h, _ in warc.parse_records(gzip.decompress(f.read_bytes()))]
    assert {h["warc-date"] for h in records} == {"2026-03-02T09:00:00Z"} and len(records) == 3
    assert sorted((r.type, r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()) == [
        ("response", 0), ("response", 2000), ("response", 2000)]


def test_labels_deep_in_a_path_count(spark):
    rules = [url_filter.Rule("deep.example", f"/a/b/c/d/{part}/known", verdict) for part, verdict in (("bad", "block"), ("good", "allow"))]
    urls = [f"http://deep.example/a/b/c/d/{part}/known{i}" for part in ("bad", "good") for i in range(60)]
    new = [f"http://deep.example/a/b/c/d/{part}/new{i}" for part in ("bad", "good") for i in range(8)]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + new + new[:3])], "page_id long, url string, segment int")
    found = {(r.url.split("/")[7], r.verdict) for r in url_filter.judge_urls(pages, rules).collect() if "new" in r.url}
    assert found == {("bad", "block"), ("good", "allow")}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
