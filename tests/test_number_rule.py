"""The amount rule and line valuation against a plain Python implementation, on generated
text: numerals with signs, padding and fractions of any length, and junk."""

import decimal
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tally.functions import amount, line_value

NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SPACES = " \t\n\r\f\v"


def expected_amount(text):
    if text is None:
        return None
    stripped = text.strip(SPACES)
    if not NUMERAL.fullmatch(stripped):
        return None
    value = decimal.Decimal(stripped).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 14 else None


def expected_line(q, p):
    a, b = expected_amount(q), expected_amount(p)
    if a is None or b is None:
        return None
    return int(a * b)


def _numeral(sign, whole, places, fraction, left, right):
    frac = f".{str(fraction)[:places].zfill(places)}" if places else ""
    return f"{left}{sign}{whole}{frac}{right}"


numerals = st.builds(
    _numeral,
    st.sampled_from(["", "+", "-"]),
    st.one_of(st.integers(0, 10_000), st.integers(0, 10 ** 9)),
    st.integers(0, 7),
    st.integers(0, 10 ** 7),
    st.sampled_from(["", " ", "\t", "  "]),
    st.sampled_from(["", " ", "\n"]))
junk = st.sampled_from(["", "x", "1,5", "$1200", "1.200,00", "gratis", "1e3", ".5", "5.", "--1", "1 2", None])
texts = st.one_of(numerals, numerals, junk)


# One example of 100 pairs is one Spark job; shrinking through Spark would take minutes.
@settings(max_examples=3, deadline=None, phases=[Phase.generate],
          suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(texts, texts), min_size=100, max_size=100))
def test_amount_and_line_value_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "q string, p string")
    got = df.select(amount("q").alias("a"), line_value("q", "p").alias("v")).collect()
    for (q, p), row in zip(pairs, got):
        assert row.a == expected_amount(q), (q, row.a)
        assert row.v == expected_line(q, p), (q, p, row.v)
