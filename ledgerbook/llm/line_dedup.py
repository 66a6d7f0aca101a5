"""Lines that repeat across a corpus, exactly or with one edit.

Two lines within one edit (a sign inserted, deleted or replaced) agree on their
first or on their second half. So every line is cut into two segments, and
hashes of the segments meet in a shuffle. The key holds the length of the
shorter line, and a line one sign longer is cut so that it can match. Lines
that share a segment are compared with a banded edit distance while they are
few. Where many share one, as lines made from a template do, the part in which
they may differ is halved again, until what is left must be one edit. So no
group is ever compared pair by pair, and no link is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.common import components, staged, text_or_empty

#: Lines under this length repeat only lines that equal them: one edit may change all they say.
LEAST_CHARS = 20
#: Up to so many lines with a common segment are compared with each other.
COMPARED = 32

LINES = r"""filter(transform(split(body, '\n'), (x, i) -> struct(i as line_no, x as line)),
    x -> length(x.line) >= {} or x.line rlike '[^\\x20\\x09-\\x0D]')"""


def filled_lines(docs: DataFrame, text: str, key: str, least: int = LEAST_CHARS) -> DataFrame:
    """(doc, line_no, line, digest) of all lines but blank ones under ``least`` signs. Lines are numbered from 0."""
    bodies = docs.select(F.col(key).alias("doc"), text_or_empty(text).alias("body"))
    lines = bodies.select("doc", F.explode(F.expr(LINES.format(least))).alias("x")).select("doc", "x.*")
    return lines.withColumn("digest", F.unhex(F.md5("line")))


def parts(line: Column, length: Column, low: Column, high: Column, short: Column) -> Column:
    """Hash of what lies around the window [low, high) of a line that is paired
    with lines of the length ``short``; in a longer line the window is one sign wider."""
    after = length - high - (length - short)
    return F.xxhash64(short, low, high, F.left(line, low), F.right(line, after))


def windows(length: Column) -> Column:
    """The two halves in which a line may differ, as the shorter and as the longer line."""
    found = []
    for extra in (0, 1):
        short = (length - extra).cast("int")
        half = F.floor(short / 2).cast("int")
        for low, high in ((F.lit(0), half), (half, short)):
            found.append(F.struct(short.alias("short"), low.alias("low"), high.alias("high")))
    return F.array(*found)


def shared(members: DataFrame) -> DataFrame:
    """Members whose part another line has too, with the number ``n`` of lines that have it."""
    counts = members.groupBy("part").agg(
        F.count("*").alias("n"), F.max((F.col("length") == F.col("short")).cast("int")).alias("any_short")
    )
    return members.join(counts.where("n > 1 and any_short = 1").drop("any_short"), "part")


def compared(group: DataFrame) -> DataFrame:
    """Links a-b between the lines of small groups that are within one edit."""
    near = """flatten(transform(g, (x, i) -> transform(
        filter(slice(g, i + 2, size(g)), y -> levenshtein(x.line, y.line, 1) >= 0),
        y -> struct(x.digest as a, y.digest as b))))"""
    lists = group.groupBy("part").agg(F.collect_list(F.struct("digest", "line")).alias("g"))
    return lists.select(F.inline(F.expr(near)))


def stars(group: DataFrame) -> DataFrame:
    """Links within large groups whose window leaves room for one edit only:
    all lines of one length that differ in one sign, or that lack or have one sign there."""
    sure = group.where("high = low or (high = low + 1 and length = short)")
    least = sure.groupBy("part").agg(F.min("digest").alias("b"))
    return sure.join(least, "part").select(F.col("digest").alias("a"), "b").where("a <> b")


def halved(group: DataFrame) -> DataFrame:
    """Members of large groups with each half of their window."""
    halves = F.expr("""case when high = low then array()
        when high = low + 1 then array(struct(low as low, low as high), struct(high as low, high as high))
        else array(struct(low as low, int((low + high) / 2) as high), struct(int((low + high) / 2) as low, high as high)) end""")
    split = group.select("digest", "line", "length", "short", F.explode(halves).alias("w"))
    split = split.select("digest", "line", "length", "short", "w.*")
    return split.withColumn("part", parts(*[F.col(c) for c in ("line", "length", "low", "high", "short")]))


def near_links(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links a-b of digests that join all lines within one edit into the same components."""
    segments = distinct.select("digest", "first", "length", F.explode("segments").alias("s")).select("digest", "first", "length", "s.*")
    members = staged(shared(segments).drop("n"))
    wanted = members.select("digest", F.col("first.doc").alias("doc"), F.col("first.line_no").alias("line_no")).distinct()
    # one occurrence of every line, so a frequent line isn't a frequent key
    same = [lines["digest"] == wanted["digest"], lines["line_no"] == wanted["line_no"], lines["doc"].eqNullSafe(wanted["doc"])]
    texts = lines.join(wanted, same).select(wanted["digest"], "line").dropDuplicates(["digest"])
    members = members.drop("first").join(texts, "digest")
    links = []
    while True:
        group = staged(shared(members))
        links.append(compared(group.where(F.col("n") <= COMPARED)))
        large = group.where(F.col("n") > COMPARED).drop("n")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, links)
        links.append(stars(large))
        members = halved(large)


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = LEAST_CHARS) -> DataFrame:
    """(doc, repeats): for every document with lines that repeat an earlier one,
    an array of (line_no, first_doc, first_line_no), by line_no.

    Lines that a chain of single edits joins are one class; its first line by
    document and number stays, nulls first. Lines under ``least`` signs repeat
    only equal lines, and blank ones among them always stay. Rows that share a key
    count as one document."""
    lines = filled_lines(docs, text, key, least)
    length = F.length("line")
    segments = F.transform(
        windows(length),
        lambda w: F.struct(w["short"].alias("short"), w["low"].alias("low"), w["high"].alias("high"),
                           parts(F.col("line"), length, w["low"], w["high"], w["short"]).alias("part")),
    )
    distinct = staged(
        lines.select("digest", F.struct("doc", "line_no").alias("at"), length.alias("length"), F.when(length >= least, segments).alias("segments"))
        .groupBy("digest")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"), F.first("length").alias("length"), F.first("segments").alias("segments"))
    )
    classes = components(near_links(lines, distinct))
    members = classes.join(distinct, F.col("node") == F.col("digest")).select("digest", "component", "first")
    kept = members.groupBy("component").agg(F.min("first").alias("kept"))
    near = members.join(kept, "component").select("digest", "kept")
    repeats = distinct.select("digest", "first", "n").join(near, "digest", "left").where("n > 1 or kept is not null")
    found = lines.select("digest", "doc", "line_no").join(repeats.select("digest", F.coalesce("kept", "first").alias("kept")), "digest")
    gone = found.where(~F.struct("doc", "line_no").eqNullSafe(F.col("kept")))
    row = F.struct("line_no", F.col("kept.doc").alias("first_doc"), F.col("kept.line_no").alias("first_line_no"))
    return gone.groupBy("doc").agg(F.sort_array(F.collect_set(row)).alias("repeats"))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(row, body, repeats): every row of ``docs``, its text without the lines
    that repeat an earlier one, and these lines as in :func:`repeated_lines`.

    A null text stays null. A document may be left with an empty text."""
    repeats = repeated_lines(docs, text, key)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(repeats, rows[f"row.{key}"].eqNullSafe(repeats["doc"]), "left")
    left = """array_join(transform(array_except(sequence(0, size(x) - 1), repeats.line_no), i -> x[i]), '\n')"""
    body = F.expr(f"transform(array(split(row.{text}, '\n')), x -> {left})[0]")
    return joined.select("row", F.when(F.col("repeats").isNull(), F.col(f"row.{text}")).otherwise(body).alias("body"), "repeats")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts and lengths after the repeated lines are gone."""
    changed = without_repeats(docs).select("row.*", F.col("body").alias("__body"))
    return changed.withColumns({"text": F.col("__body"), "n_chars": F.length("__body").cast("long")}).select(docs.columns)


def document_lines(spark, sf_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and where each of these lines stands first."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "row.doc_id", F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_removed"), "repeats", F.col("body").alias("text")
    )
