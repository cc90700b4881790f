"""URL helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom._tasks import ship_with_tasks


def referrer_host(ref: Column | str) -> Column:
    """Lower-cased host of a referrer: the text after the first ``://`` up
    to the next ``/`` or ``?`` or the end.  NULL when there is no ``://``."""
    col = F.col(ref) if isinstance(ref, str) else ref
    host = F.regexp_extract(col, r"^.*?://([^/?]*)", 1)
    return F.when(F.instr(col, "://") > 0, F.lower(host))


@F.pandas_udf(T.StringType())
def _nfc_fold(urls: pd.Series) -> pd.Series:
    return urls.map(
        lambda u: None if u is None else unicodedata.normalize("NFC", u.strip()).lower(),
        na_action="ignore",
    )


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def plain_url(url: Column | str) -> Column:
    """URL without query string, fragment, surrounding blanks and final slash,
    in Unicode NFC form and lower-cased; ``/`` alone stays.

    Spark has no Unicode normalisation function; callers apply this to distinct
    URLs, not to events."""
    path = F.trim(F.regexp_replace(url, r"(?s)[?#].*$", ""))
    return F.lower(_nfc(F.when(path == "/", path).otherwise(F.regexp_replace(path, r"/\z", ""))))


def normalized_url(url: Column | str) -> Column:
    """URL with surrounding white space removed, in Unicode NFC form and
    lower-cased.  Query strings and trailing slashes are kept.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched helper; callers apply it to distinct URLs, not to events.
    """
    col = F.col(url) if isinstance(url, str) else url
    return _nfc_fold(col)


ship_with_tasks(__name__)
