"""Remove multi-line passages that recur across documents.

Every two neighbouring lines of a text are one pair.  Pairs are counted over
the corpus by hash and compared byte by byte with their first occurrence, and
the lines of all others are removed.  A shared run of lines is covered by its
pairs from its first line to its last, so it goes whole, however short it is
and wherever it stands.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflows.llm.storage import row_key, stored


#: Occurrences of one pair that are compared with the first in one group.
COPIES_AT_ONCE = 1000


def _pairs(lines: Column) -> Column:
    """Each line that holds text with the next such line and the blank ones
    between them, as (start, size, hash); ``start`` counts from 1."""
    full = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(r"\S"), i + 1)), lambda i: i.isNotNull())
    spans = F.zip_with(full, F.slice(full, 2, F.greatest(F.size(full), F.lit(1))), lambda a, b: F.struct(a.alias("start"), (b - a + 1).alias("size")))
    return F.transform(
        F.filter(spans, lambda s: s["size"].isNotNull()),
        lambda s: F.struct(s["start"].alias("start"), s["size"].alias("size"), F.xxhash64(F.slice(lines, s["start"], s["size"])).alias("hash")),
    )


def _kept_lines(lines: Column, gone: Column, first: Column) -> Column:
    """``lines`` without those in the spans in ``gone``, but for those in ``first``."""
    def numbers(spans: Column) -> Column:
        return F.flatten(F.transform(spans, lambda g: F.sequence(g["start"], g["start"] + g["size"] - 1)))

    dropped = F.array_except(numbers(gone), numbers(first))
    return F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), dropped), lambda i: F.get(lines, i - 1))


def repeated_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where texts repeat a pair of lines that stands elsewhere first.

    Returns ``key`` (see ``row_key``) and ``gone``, the spans of lines as
    (start, size), for each text that has any, and ``first``, the spans that are
    themselves first occurrences of a repeated pair.  The first occurrence is the
    one with the smallest id, then the smallest key and line.
    """
    texts = docs.where(F.col(text_col).contains("\n")).select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.split(F.col(text_col), "\n", -1).alias("lines")
    )
    pairs = texts.select("id", "key", F.explode(_pairs(F.col("lines"))).alias("p")).select("id", "key", "p.*")
    again = (
        pairs.groupBy("hash")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "start")).alias("first"))
        .where("n > 1")
        .select(
            "hash", F.ceil(F.col("n") / COPIES_AT_ONCE).cast("int").alias("groups"),
            F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start"),
        )
    )
    marks = pairs.join(again, "hash").select(
        "key", "start", "size", "hash", "groups", ((F.col("key") == F.col("first_key")) & (F.col("start") == F.col("first_start"))).alias("is_first")
    )
    marks = stored(marks.groupBy("key").agg(F.collect_set(F.struct("start", "size", "hash", "groups", "is_first")).alias("marks")), "line-marks")
    found = (
        texts.join(marks.hint("merge"), "key")
        .select("key", "lines", F.explode("marks").alias("m"))
        .select("key", "m.*", F.array_join(F.slice("lines", F.col("m.start"), F.col("m.size")), "\n").alias("body"))
    )
    found = stored(found, "line-pairs")
    # A very common pair is compared in several groups, each with its own copy of the first.
    first = found.where("is_first").select("hash", "body", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")).distinct()
    dealt = found.where("not is_first").withColumn("group", F.pmod(F.xxhash64("key", "start"), F.col("groups")).cast("int"))
    same = dealt.join(first, ["hash", "group", "body"], "left_semi")
    spans = same.select("key", "start", "size", "is_first").unionByName(found.where("is_first").select("key", "start", "size", "is_first"))
    span = F.struct("start", "size")
    return (
        spans.groupBy("key")
        .agg(F.collect_set(F.when(~F.col("is_first"), span)).alias("gone"), F.collect_set(F.when(F.col("is_first"), span)).alias("first"))
        .where(F.size("gone") > 0)
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated runs of two or more lines removed from ``text_col``.

    The first occurrence of every repeated pair of lines stays whole, also where
    it overlaps a run that stands in an earlier text.  Blank lines do not count,
    and single lines that recur between others stay.
    All rows and columns are returned, whatever the columns' names.  Null and
    empty texts, and texts of one line, stay as they are; a text that repeats
    others throughout becomes empty.  Rows repeated in full count as one
    document, so the copies keep the same lines.
    """
    gone = stored(repeated_pairs(docs, id_col, text_col), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(gone.hint("merge"), "key", "left")
    lines = F.split(F.col(f"row.`{text_col}`"), "\n", -1)
    text = F.when(F.col("gone").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join(_kept_lines(lines, F.col("gone"), F.col("first")), "\n"))
    return rows.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
