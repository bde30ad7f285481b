"""Small made-up corpora for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, lang string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(count))


def odd_documents():
    """Null and empty texts, ids and sources, blanks of every kind, repeated rows and one long text."""
    rng = random.Random(5)
    long = sentence(rng, 30_000)
    return [(1, None, "a", "en"), (2, "", "a", None), (3, " \t\n\x0b ", None, None), (4, "one", None, "en"), (5, "One\u00a0two \U0001f600", "b", "en"),
            (None, "no id here at all my friend", "b", "en"), (7, long, "c", "de"), (8, long + " x", "c", "de"),
            (9, "same text as before and after it", "a", "en"), (9, "same text as before and after it", "a", "en")]
