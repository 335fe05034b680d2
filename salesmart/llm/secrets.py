"""Secrets in texts: clear patterns, and weak parts that only count together.

Assignments, access identifiers and long hex strings are reported wherever
they stand. An identifier, a random-looking string or an address alone means
little; an identifier and a random string close to each other are a
credential, and an address near both tells where it is valid. Such parts are
linked by an interval join within each document: spans meet in the stretches of
text that they reach, so a text with very many parts stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import whole

# Name, pattern, the group whose length counts, its least length.
CLEAR = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+(?<=[0-9a-f]{32})", 0, 32),
]
_TOKEN = "[A-Za-z0-9+/_=-]"
WEAK = [
    ("identifier", r"""(?i:user(?:_?name|_?id)?|login|client_?id|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 0),
    ("secret", rf"(?<!{_TOKEN})(?={_TOKEN}*[0-9])(?={_TOKEN}*[a-z])(?={_TOKEN}*[A-Z]){_TOKEN}{{20,}}", 0, 0),
    ("endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""", 0, 0),
]
KINDS = [name for name, *_ in CLEAR + WEAK]
SCOPE = 200


def _matches(df: DataFrame, name: str, pattern: str, group: int) -> DataFrame:
    """Add ``_<name>``: for each match the text before it since the last one, and lengths.

    All matches count, also those that are dropped later: they use up their text.
    """
    found = F.col("_text").rlike(pattern)
    all_of = lambda g: F.when(found, F.regexp_extract_all("_text", F.lit(pattern), F.lit(g)))
    df = df.withColumns({"_m": all_of(0), "_v": all_of(group),
                         "_g": F.when(found, F.split("_text", pattern))})
    return df.withColumn(f"_{name}", F.transform("_m", lambda m, i: F.struct(
        F.lit(KINDS.index(name)).alias("kind"), i.alias("i"),
        F.length(F.get("_g", i)).cast("long").alias("gap"), F.length(m).cast("long").alias("length"),
        F.length(F.get("_v", i)).alias("counted")))).drop("_m", "_v", "_g")


def find_spans(docs: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, end), end exclusive, for all clear and weak matches.

    ``kind`` is a position in ``KINDS``. A document without matches has one
    row with null spans. ``row`` tells repeated rows of a document apart.
    """
    df = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                     whole("text").alias("_text"))
    for name, pattern, group, _ in CLEAR + WEAK:
        df = _matches(df, name, pattern, group)
    parts = F.concat(*[F.coalesce(F.col(f"_{n}"), F.array()) for n in KINDS])
    df = df.select("row", "doc_id", F.inline_outer(parts))
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    df = df.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    least = F.get(F.array(*[F.lit(n) for *_, n in CLEAR + WEAK]), F.col("kind"))
    kept = F.col("counted") >= least
    return df.select("row", "doc_id", F.when(kept, F.col("kind")).alias("kind"),
                     F.when(kept, F.col("end") - F.col("length")).alias("start"),
                     F.when(kept, F.col("end")).alias("end"))


def _meeting(spans: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """``spans`` joined with those of ``others`` less than ``reach`` characters away (0: overlapping).

    The columns of ``others`` get a leading underscore. A pair may come up more than once.
    """
    stretch = lambda first, last: F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))
    near = others.select(*[F.col(c).alias(f"_{c}") for c in others.columns]).withColumn(
        "_there", stretch(F.col("_start") - reach, F.col("_end") + reach))
    return spans.withColumn("_here", stretch(F.col("start"), F.col("end"))).join(
        near, (F.col("row") == F.col("_row")) & (F.col("_here") == F.col("_there"))
        & (F.col("start") < F.col("_end") + reach) & (F.col("_start") < F.col("end") + reach)).drop("_here", "_there")


def linked_credentials(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(row, secret, identifier, endpoint) of the weak parts that complete each other.

    Each part is a span (kind, start, end). A weak secret counts within
    ``scope`` characters of an identifier, weak or clear; there is one row for
    each such identifier. ``endpoint`` is the first address near the two, null
    without one. Weak parts that overlap a clear span or an address are part of
    that and link with nothing.
    """
    of = lambda *names: spans.where(F.col("kind").isin([KINDS.index(n) for n in names]))
    key = ["row", "kind", "start", "end"]
    weak = of("identifier", "secret")
    covered = _meeting(weak, of("assign", "access", "hex", "endpoint").select(*key), 0).select(*key).distinct()
    free = weak.join(covered, key, "left_anti")
    identifiers = free.where(F.col("kind") == KINDS.index("identifier")).unionByName(of("access")).select(*key)
    secrets = free.where(F.col("kind") == KINDS.index("secret")).select(*key)
    part = lambda prefix: F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in key[1:]])
    pairs = _meeting(secrets, identifiers, scope).select(
        "row", part("").alias("secret"), part("_").alias("identifier"),
        F.least("start", "_start").alias("start"), F.greatest("end", "_end").alias("end")).distinct()
    placed = _meeting(pairs, of("endpoint").select(*key), scope).groupBy("row", "secret", "identifier").agg(
        F.min(F.struct(F.col("_start").alias("start"), F.col("_end").alias("end"))).alias("place"))
    endpoint = F.when(F.col("place").isNotNull(), F.struct(
        F.lit(KINDS.index("endpoint")).alias("kind"), F.col("place.start").alias("start"),
        F.col("place.end").alias("end")))
    return pairs.join(placed, ["row", "secret", "identifier"], "left").select(
        "row", "secret", "identifier", endpoint.alias("endpoint"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document with the spans of its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the clear ones;
    ``base_spans`` and ``spans`` list the clear and all spans as
    ``kind:start:end`` in code points, ordered by start and then kind, joined
    by commas; ``base_sha256`` is the digest of ``base_spans``. ``credentials``
    joins the spans that belong together by ``+``. Null texts are
    empty, repeated rows keep a row each, an empty table gives no rows.
    """
    spans = stored(find_spans(docs), "secret-spans")
    linked = linked_credentials(spans, scope).groupBy("row").agg(
        F.collect_set(F.struct("identifier", "secret", "endpoint")).alias("_linked"))
    clear = F.col("kind") < len(CLEAR)
    per_doc = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.collect_list(F.when(clear, F.struct("start", "kind", "end"))).alias("_clear"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{n}") for k, (n, *_) in enumerate(CLEAR)])
    names = F.array(*[F.lit(n) for n in KINDS])
    text = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), text), ",")
    parts = F.array_compact(F.flatten(F.transform("_linked", lambda c: F.array(
        *[F.when(c[p].isNotNull(), F.struct(c[p]["start"].alias("start"), c[p]["kind"].alias("kind"),
                                            c[p]["end"].alias("end")))
          for p in ("identifier", "secret", "endpoint")]))))
    credentials = F.transform(F.array_sort("_linked"), lambda c: F.concat_ws(
        "+", text(c["identifier"]), text(c["secret"]), F.when(c["endpoint"].isNotNull(), text(c["endpoint"]))))
    return (per_doc.join(linked, "row", "left").withColumn("base_spans", joined(F.col("_clear")))
            .select("doc_id", "n_assign", "n_access", "n_hex",
                    F.sha2("base_spans", 256).alias("base_sha256"),
                    joined(F.array_union("_clear", F.coalesce(parts, F.array()))).alias("spans"),
                    F.coalesce(F.array_join(credentials, ","), F.lit("")).alias("credentials"), "base_spans"))
