"""Rebuild conversations from loose messages that quote each other.

Lines behind ``>`` marks are quotations, one level for each mark.  Quoted
passages and each of their paragraphs are normalised and hashed, the hashes are
joined to the messages that wrote them, and the links give each message's place
in its conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflows.llm.storage import stored

_MARKS = re.compile(r"((?:[ \t]*>)*)[ \t]?(.*)")
#: The line that mail programs put above a quotation.
_INTRODUCTION = re.compile(r"(On|Le|Am|El)\b.*[:：]\s*")
_BLANK_LINES = re.compile(r"\n\s*\n")


def passages(text: str | None) -> list[tuple[int, str]]:
    """Runs of lines of one quote level, as (level, text); blank runs and the
    line that introduces a quotation are left out."""
    runs: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        marks, body = _MARKS.fullmatch(line).groups() if "\r" not in line else (("", line))
        level = marks.count(">")
        if runs and runs[-1][0] == level:
            runs[-1][1].append(body)
            continue
        if runs and level > runs[-1][0]:
            above = runs[-1][1]
            while above and not above[-1].strip():
                above.pop()
            if above and _INTRODUCTION.fullmatch(above[-1]):
                above.pop()
        runs.append((level, [body]))
    return [(level, "\n".join(lines).strip()) for level, lines in runs if any(x.strip() for x in lines)]


def _hash(text: str) -> int:
    """Same for texts that differ in capitals and white space alone."""
    normal = " ".join(text.lower().split()).encode("utf-8")
    return int.from_bytes(hashlib.blake2b(normal, digest_size=8).digest(), "big", signed=True)


def _parsed(messages: DataFrame) -> DataFrame:
    """Own text of each message, and hashes of what it wrote, quoted directly
    and quoted one level deeper: of whole passages and of their paragraphs, for
    a reply may quote either."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, hashes = [], ([], [], [])
            for text in batch.column(2):
                found = passages(text.as_py())
                own.append("\n".join(t for at, t in found if at == 0))
                for level, out in enumerate(hashes):
                    out.append(sorted({_hash(x) for at, t in found if at == level for x in (t, *_BLANK_LINES.split(t))}))
            columns = [batch.column(0), batch.column(1), pa.array(own, pa.string()), *(pa.array(h, pa.list_(pa.int64())) for h in hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "sent", "text", "wrote", "quoted", "deeper"])

    kinds, many = dict(messages.dtypes), "array<bigint>"
    return messages.mapInArrow(run, f"id {kinds['id']}, sent {kinds['sent']}, text string, wrote {many}, quoted {many}, deeper {many}")


def _source(parsed: DataFrame, column: str, writers: DataFrame, name: str) -> DataFrame:
    """What the passages in ``column`` come from, as a number ``name`` for each
    ``id``: the first writer of the one that fewest wrote.  It is the same
    whichever paragraphs of a message are quoted; if nobody wrote any of them,
    it stands for the text."""
    said = parsed.select("id", F.explode(column).alias("hash")).join(writers, "hash", "left")
    best = F.max(F.struct((-F.col("n")).alias("few"), "first", "hash")).alias("best")
    return said.groupBy("id").agg(best).select("id", F.coalesce(F.when(F.col("best.first").isNotNull(), F.xxhash64("best.first.id")), "best.hash").alias(name))


def conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """Conversations in reply order, without their quotations.

    Returns a row for each message id, sorted by conversation, depth and time:
    ``conversation_id`` (id of its first message), ``message_id``,
    ``parent_id`` (the message replied to, null for a first one), ``depth``
    (replies from the first message), ``sent`` and ``text``.

    A message replies to the earlier one that wrote a passage it quotes, in
    full or some of its paragraphs.  The passage that fewest messages wrote
    decides, so greetings do not.  Passages are told apart by what they
    themselves reply to, where the quotation still shows it; of messages that
    wrote the same, the earliest is taken, and of several messages quoted, the
    latest.  Rows that share an id
    are one message, of which the earliest copy counts, then the first text.
    Messages without an id or time are left out, for they can be neither linked
    nor ordered; null and empty texts make messages without links.
    """
    rows = messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and sent is not null").groupBy("id").agg(F.min(F.struct("sent", "text")).alias("m")).select("id", "m.*")
    parsed = stored(_parsed(rows), "messages")
    by = F.struct("sent", "id")
    wrote = parsed.select("id", by.alias("by"), F.explode("wrote").alias("hash"))
    writers = stored(wrote.groupBy("hash").agg(F.count("*").alias("n"), F.min("by").alias("first")), "writers")
    answered = wrote.join(_source(parsed, "quoted", writers, "source"), "id", "left").withColumn("source", F.coalesce("source", F.lit(0)))
    exact = answered.groupBy("hash", "source").agg(F.min("by").alias("exact"))
    quoted = parsed.select("id", by.alias("own"), F.explode("quoted").alias("hash")).join(_source(parsed, "deeper", writers, "source"), "id", "left")
    found = quoted.withColumn("source", F.coalesce("source", F.lit(0))).join(exact, ["hash", "source"], "left").join(writers, "hash")
    sure = F.coalesce(F.col("exact") < F.col("own"), F.lit(False))
    parent = F.struct((-F.col("n")).alias("few"), sure.alias("sure"), F.when(sure, F.col("exact")).otherwise(F.col("first")).alias("by"))
    parents = found.where(sure | (F.col("first") < F.col("own"))).groupBy("id").agg(F.max(parent).alias("parent"))
    places = stored(
        parsed.select("id").join(parents, "id", "left").select(
            "id",
            F.col("parent.by.id").alias("parent_id"),
            F.coalesce("parent.by.id", "id").alias("ancestor"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
            F.col("parent").isNull().alias("done"),
        ),
        "replies",
    )
    # Each round doubles how far a message has looked back.  Messages that have
    # reached the first one rest, so long and large conversations cost no more.
    while not places.where("not done").isEmpty():
        above = places.select(F.col("id").alias("at"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("done").alias("top"))
        moved = places.where("not done").join(above, F.col("ancestor") == F.col("at"))
        moved = moved.select("id", "parent_id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"), F.col("top").alias("done"))
        places = stored(places.where("done").union(moved), "replies")
    return (
        places.join(parsed.select("id", "sent", "text"), "id")
        .select(F.col("ancestor").alias("conversation_id"), F.col("id").alias("message_id"), "parent_id", "depth", "sent", "text")
        .orderBy("conversation_id", "depth", "sent", "message_id")
    )
