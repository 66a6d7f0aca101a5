"""Secrets in texts, also those that only their neighbours give away.

Strong signs (an assigned secret, an access key id, a long hexadecimal run)
count by themselves. Weak ones (a user name, a short password, the address of a
service) are in most texts harmless; they are reported only where the parts that
make them a credential stand close by, found by an interval join on position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.common import staged, text_or_empty

#: How far apart the parts of one credential may start, in code points.
REACH = 300


@dataclass(frozen=True)
class Kind:
    """``group`` of a match of ``pattern`` must have ``least`` signs. A weak kind needs
    parts of all roles in ``needs`` within reach."""

    name: str
    pattern: str
    least: int
    role: str
    group: int = 0
    needs: tuple[str, ...] = ()


#: In the order in which spans with one start are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, "secret", 2),
    Kind("access", r"AKIA[A-Z0-9]+", 18, "identifier"),
    Kind("hex", r"[0-9a-f]+", 16, "secret"),
    Kind("login", r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([\w.@+-]+)""", 3, "identifier", 2, ("secret",)),
    Kind("pass", r"""(?i)\b(pass|pwd|password|auth|secret_?key|private_?key)["']?\x20*[:=]\x20*["']?([^\s"',;]+)""", 6, "secret", 2, ("identifier",)),
    Kind("endpoint", r"""(?i)\b(?:https?|ftp|jdbc:\w+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 12, "endpoint", 0, ("identifier", "secret")),
)


def matches(kind: Kind, number: int) -> Column:
    """Every match of a kind, leftmost first and non-overlapping, as (kind, nth, gap, length, fits).

    ``gap`` is the text since the match before. Short matches are kept, as later positions build on them."""
    text, pattern = F.col("body"), F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )
    rows = F.transform(
        F.filter(found, lambda x: x["whole"].isNotNull()),
        lambda x, i: F.struct(
            F.lit(number).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
            F.length(x["whole"]).alias("length"), (F.length(x["value"]) >= kind.least).alias("fits"),
        ),
    )
    # most texts hold nothing, and one search tells
    return F.when(text.rlike(kind.pattern if kind.name != "hex" else "[0-9a-f]{16}"), rows)


def parts(docs: DataFrame) -> DataFrame:
    """(row, kind, start, end) of all matches that are long enough."""
    rows = docs.select("row", F.explode("found").alias("m")).select("row", "m.*")
    upto = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    placed = rows.withColumn("end", upto.cast("long"))
    return placed.where("fits").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def linked(found: DataFrame) -> DataFrame:
    """The weak parts that have a part of every role they need within :data:`REACH`.

    Blocks of that width hold the first and last start of each role. Whatever is
    in a part's own block is near enough, in the block before the last start is
    the nearest, in the block after the first. So a part meets three rows for
    each role, however many parts a text has."""
    role = F.array(*[F.lit(k.role) for k in KINDS])
    block = F.floor(F.col("start") / REACH)
    blocks = found.groupBy("row", F.get(role, F.col("kind")).alias("role"), block.alias("at")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    near = blocks.select("row", "role", "at", "first", "last", F.explode(F.expr("array(at - 1, at, at + 1)")).alias("block"))
    needs = F.array(*[F.array(*[F.lit(n) for n in k.needs]).cast("array<string>") for k in KINDS])
    weak = found.withColumns({"block": block, "needs": F.get(needs, F.col("kind"))}).where(F.size("needs") > 0)
    reached = (F.col("at") == F.col("block")) | (
        (F.col("at") < F.col("block")) & (F.col("last") >= F.col("start") - REACH)
    ) | ((F.col("at") > F.col("block")) & (F.col("first") <= F.col("start") + REACH))
    pairs = weak.join(near, ["row", "block"]).where(reached & F.array_contains("needs", F.col("role")))
    return pairs.groupBy("row", "kind", "start", "end", F.size("needs").alias("needed")).agg(
        F.count_distinct("role").alias("met")
    ).where("met = needed").select("row", "kind", "start", "end")


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, spans) for every row: an array of (start, kind, end), by start, then kind.

    ``kind`` is a place in :data:`KINDS`; positions are code points, ends exclusive.
    Null and empty texts have no spans. Repeated rows are scanned each for itself."""
    every = F.flatten(F.filter(F.array(*[matches(k, i) for i, k in enumerate(KINDS)]), lambda x: x.isNotNull()))
    bodies = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("body"))
    held = staged(bodies.select(F.monotonically_increasing_id().alias("row"), "key", every.alias("found")))
    found = staged(parts(held))
    strong = [i for i, k in enumerate(KINDS) if not k.needs]
    spans = found.where(F.col("kind").isin(strong)).unionByName(linked(found)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")
    )
    return held.select("row", "key").join(spans, "row", "left").select(
        "key", F.coalesce("spans", F.expr("array()").cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans")
    )


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and places of the strong kinds, and all places."""
    base = ("assign", "access", "hex")
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.size(F.filter("spans", (lambda i: lambda s: s["kind"] == i)(i))).cast("long").alias(f"n_{n}") for i, n in enumerate(base)]
    return found.select(
        F.col("key").alias("doc_id"), *counts,
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
