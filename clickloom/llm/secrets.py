"""Credentials in texts, with Spark's own functions only.

Strong findings are reported wherever they stand: values assigned to names
such as ``password``, access key ids and long hexadecimal strings.  Weak ones
(a bare 40-character key, a login name, an endpoint) mean little alone.  An
interval join inside each text reports them only in the scope of the parts
that complete a credential.

Parts are rows of their own from the start, so a text with thousands of them
takes no longer than thousands of texts with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import shared_dir

# Code points between two parts of one credential, at most.
SCOPE = 200
# Kind: pattern, the group whose length counts, and that length at least.
STRONG = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "login": (r"""(?i:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""", 0, 1),
    "endpoint": (r"[a-z][a-z0-9+]{1,9}://[A-Za-z0-9_.:@/-]+", 0, 1),
}
KINDS = [*STRONG, *WEAK]
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
IDENTIFIERS = ["access", "login"]
SECRETS = ["assign", "hex", "key"]


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Leftmost non-overlapping matches: the code points between each and the
    one before, its own and those of the group that counts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    long = lambda texts: F.transform(texts, lambda t: F.length(t))
    zipped = F.arrays_zip(F.slice(long(F.split(text, pattern, -1)), 1, F.size(matches)).alias("gap"), long(matches).alias("size"), long(values).alias("value"))
    return F.when(text.rlike(pattern), zipped)


def _parts(texts: DataFrame) -> DataFrame:
    """One row for each part of a credential: ``doc``, ``rank``, ``kind``,
    ``start`` and ``end``."""
    rules = STRONG | WEAK
    found = F.array(*[F.struct(F.lit(k).alias("rank"), _matches(F.col("text"), *rules[kind][:2]).alias("matches")) for k, kind in enumerate(KINDS)])
    each = (
        texts.select("doc", F.inline(found)).where("matches IS NOT NULL")
        .select("doc", "rank", F.posexplode("matches").alias("i", "m")).distinct()
    )
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("doc", "rank").orderBy("i"))
    least = F.get(F.array(*[F.lit(rules[kind][2]) for kind in KINDS]), F.col("rank"))
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("rank"))
    placed = each.select("doc", "rank", kind.alias("kind"), end.cast("int").alias("end"), "m")
    return placed.where(F.col("m.value") >= least).select("doc", "rank", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with what completes them in their scope.  Parts meet in cells
    of the text that are as wide as the scope."""
    cells = lambda start, end: F.explode(F.sequence(F.floor(start / scope), F.floor(end / scope))).alias("cell")
    others = parts.where(F.col("kind").isin(*IDENTIFIERS, *SECRETS)).select(
        "doc", F.col("kind").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), cells(F.col("start"), F.col("end"))
    )
    weak = parts.where(F.col("kind").isin(*WEAK)).select("*", cells(F.col("start") - scope, F.col("end") + scope))
    near = weak.join(others, ["doc", "cell"]).where((F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("start") - scope))
    has = lambda kinds: F.bool_or(F.col("other").isin(kinds))
    met = near.groupBy(*parts.columns).agg(has(IDENTIFIERS).alias("identified"), has(SECRETS).alias("secret"))
    complete = F.when(F.col("kind") == "key", F.col("identified")).when(F.col("kind") == "login", F.col("secret")).otherwise(F.col("identified") & F.col("secret"))
    return met.where(complete).select(*parts.columns)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Adds ``strong`` and ``spans`` to every row: arrays of ``start``,
    ``rank``, ``end`` (code points, end exclusive) and ``kind`` of the strong
    findings and of all findings, in order of start and rank.

    A bare key counts near an access key id or login, a login near a secret,
    and an endpoint near both an identifier and a secret.  Takes ``doc_id`` and
    ``text``; a NULL text counts as empty.  Columns of the two names are
    replaced; all others stay.  Repeated rows each get the same findings.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    doc = F.concat_ws(" ", F.col("doc_id").cast("string"), F.xxhash64(text).cast("string"))
    parts = _parts(documents.select(doc.alias("doc"), text.alias("text"))).checkpoint()
    spans = parts.where(F.col("kind").isin(*STRONG)).union(_linked(parts, scope)).groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans")
    )
    kept = [c for c in documents.columns if c not in ("strong", "spans")]
    joined = documents.select(doc.alias("doc"), F.struct(*kept).alias("row")).join(spans, "doc", "left")
    found = F.coalesce("spans", F.array().cast(SPANS))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in kept], F.filter(found, lambda s: s["rank"] < len(STRONG)).alias("strong"), found.alias("spans"))
