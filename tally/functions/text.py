"""Text and time column expressions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(text) -> Column:
    """Trim surrounding white space and turn inner runs of white space into one space."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"\s+", " "), r"^ | $", "")


@F.pandas_udf(T.StringType())
def _nfc_folded(names: pd.Series) -> pd.Series:
    def fold(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).lower().split())
    return names.map(fold, na_action="ignore")


def normalized_name(text) -> Column:
    """Name in Unicode NFC form, lower-cased, with white space trimmed and collapsed.

    Spark has no Unicode normalisation function, so this runs as a vectorised pandas UDF;
    callers apply it to distinct names only, never to every row.
    """
    from pyspark.sql import SparkSession
    from tally.workspace import ship_package
    ship_package(SparkSession.getActiveSession())
    return _nfc_folded(_col(text))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
