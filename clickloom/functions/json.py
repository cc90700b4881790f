"""JSON text in event properties.

Two readings of the same text are needed:

* :func:`json_field` is the lenient one the page-view jobs use, on Spark's
  ``from_json``: strings come back unquoted, other scalars as text (``true``,
  ``1``), a repeated key gives its first value even if that is null, single
  quotes and text after the object are tolerated, and anything that is not an
  object with the key gives NULL.
* :func:`strict_json_object` is the ingest check: the whole text must be one
  JSON object under strict syntax.  No Spark JSON function rejects text after
  the object, so this one parses with Python's ``json`` module inside an
  Arrow-batched UDF.  It is applied once per row where a quarantine decision
  is needed, never in the page-view path.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom._tasks import ship_with_tasks


def json_field(props: Column | str, key: str) -> Column:
    """Text at top-level ``key`` of JSON ``props`` (lenient, see module doc)."""
    return F.try_element_at(F.from_json(props, "map<string,string>"), F.lit(key))


def json_literal(props: Column | str, key: str) -> Column:
    """Like :func:`json_field`, with numbers as they are written.

    Parsing gives ``1.5`` for ``1.50`` and ``1000.0`` for ``1e3``.  The written
    form is the first unquoted number after the key that has the same value; it
    is looked up only for values that begin like a number."""
    props = F.col(props) if isinstance(props, str) else props
    value = json_field(props, key)
    name = "".join(rf"\x{ord(c):02x}" if c.isascii() and not c.isalnum() else c for c in key)
    written = F.regexp_extract_all(props, F.lit(rf"""["']{name}["']\s*:\s*(-?[0-9][0-9.eE+-]*)"""), F.lit(1))
    same = F.get(F.filter(written, lambda w: w.try_cast("double") == value.try_cast("double")), F.lit(0))
    return F.when(F.substring(value, 1, 1).isin("-", *"0123456789"), F.coalesce(same, value)).otherwise(value)


STRICT_JSON_TYPE = T.StructType(
    [
        T.StructField("is_object", T.BooleanType(), False),
        T.StructField("reason", T.StringType(), True),
        T.StructField("keys", T.ArrayType(T.StringType(), False), True),
        T.StructField("null_first", T.ArrayType(T.BooleanType(), False), True),
    ]
)


def _reject_constant(name: str):
    raise ValueError(f"non-standard number {name}")


def _check(text):
    """Classify one properties text; returns (is_object, reason, keys, null_first)."""
    if text is None:
        return (False, "null properties", None, None)
    try:
        pairs_seen: list = []

        def hook(pairs):
            pairs_seen.append(pairs)
            return dict(pairs)

        value = json.loads(text, object_pairs_hook=hook, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        if not text.strip(" \t\n\r"):
            return (False, "empty text", None, None)
        return (False, f"not strict JSON: {type(exc).__name__}", None, None)
    if not isinstance(value, dict):
        kind = "null" if value is None else type(value).__name__
        return (False, f"JSON {kind}, not an object", None, None)
    # The outermost object is the last one the hook saw.
    top = pairs_seen[-1]
    keys: list[str] = []
    null_first: list[bool] = []
    seen: set[str] = set()
    for k, v in top:
        if k in seen:
            continue
        seen.add(k)
        keys.append(k)
        null_first.append(v is None)
    return (True, None, keys, null_first)


@F.pandas_udf(STRICT_JSON_TYPE)
def _strict_json(texts: pd.Series) -> pd.DataFrame:
    rows = [_check(None if t is None or t is pd.NA else t) for t in texts]
    return pd.DataFrame(rows, columns=["is_object", "reason", "keys", "null_first"])


def strict_json_object(props: Column | str) -> Column:
    """Struct ``(is_object, reason, keys, null_first)`` for JSON text.

    ``is_object`` is true when the whole text, ignoring surrounding JSON
    white space, is exactly one object under strict JSON syntax (double
    quotes only, no NaN, nothing after the object).  ``keys`` lists the
    distinct top-level keys in order of first appearance and ``null_first``
    whether each key's first value is JSON null.  ``reason`` says why a text
    is rejected.
    """
    col = F.col(props) if isinstance(props, str) else props
    return _strict_json(col)


ship_with_tasks(__name__)
