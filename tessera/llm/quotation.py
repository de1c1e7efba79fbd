"""Quotation linking: which message answers which, from the passages that messages quote.

Lines that start with ``>`` quote another message, one mark per level.  Every
line a message wrote itself, and every line it quotes, is reduced to a hash of
its normalised text (lower case, letters and digits, single blanks).  A quoted
line leads to the latest earlier message of the thread that wrote it, and counts
the less, the more messages wrote it before.  The message that the lines of the
outermost quotation lead to most is the one answered; where no such line is
found, the next deeper level decides.

A quoted line is taken out only if an earlier message of the thread wrote it, so
code or prompts that happen to start with ``>`` stay.  Quoted lines without
letters or digits go where others of their message do.

The result is the thread without quotes, in reply order: sort by ``thread_id``,
``root``, ``depth``, ``turn``.  All steps are column expressions, joins and grouped
counts; no thread is gathered in one task.

Defined results: a message without quotes, or whose quotes lead nowhere, starts
a conversation of its own (depth 0).  A null text counts as empty.  Rows with
equal thread and turn are copies of one message and are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

MARKS = r"^(?:[ \t]*>)+"
#: Turns whose equal lines are looked through together, so that a phrase that a long thread repeats is spread over tasks.
PAGE = 128


def _lines(text: Column) -> Column:
    """(level, said) of every line that has letters or digits; said is the hash of its normalised text without quote marks."""
    marked = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), F.regexp_extract(x, MARKS, 0).alias("marks")))
    plain = F.transform(marked, lambda x: F.struct(
        F.length(F.translate(x["marks"], " \t", "")).alias("level"),
        _normal(F.substr(x["line"], F.length(x["marks"]) + 1)).alias("said")))
    return F.transform(F.filter(plain, lambda x: x["said"] != ""),
                       lambda x: F.struct(x["level"].alias("level"), F.xxhash64(x["said"]).alias("said")))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def own_text(text: Column, quoted: Column) -> Column:
    """The text, trimmed, without the quoted lines whose hashes are in ``quoted``; null: no line is found to be one."""
    def stays(line: Column) -> Column:
        said = _normal(F.regexp_replace(line, MARKS, ""))
        return ~line.rlike(MARKS) | ((said != "") & ~F.array_contains(quoted, F.xxhash64(said)))

    text = F.coalesce(text, F.lit(""))
    own = F.when(quoted.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))
    return F.regexp_replace(own, r"^\s+|\s+$", "")


def answered(messages: DataFrame) -> DataFrame:
    """(thread_id, turn, reply_to, quoted) of every message that quotes an earlier one of its thread, from each message's ``lines``.

    ``quoted`` has the hashes of the lines that earlier messages wrote.
    """
    lines = messages.where("thread_id is not null and turn is not null").select(
        "thread_id", "turn", F.inline("lines")).withColumn("page", F.floor(F.col("turn") / PAGE))
    writer = F.when(F.col("level") == 0, F.col("turn"))
    # Earlier turns of the same page.
    near = Window.partitionBy("thread_id", "said", "page").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = lines.select("*", F.max(writer).over(near).alias("near"), F.count(writer).over(near).alias("near_uses")).where("level > 0")
    # Earlier pages; only long threads have some.
    long = lines.where("page != 0").select("thread_id").distinct()
    before = Window.partitionBy("thread_id", "said").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = lines.join(long, "thread_id", "left_semi").groupBy("thread_id", "said", "page").agg(
        F.max(writer).alias("last"), F.count(writer).alias("uses"))
    pages = pages.select("thread_id", "said", "page", F.max("last").over(before).alias("far"),
                         F.sum("uses").over(before).alias("far_uses")).where("far is not null")
    found = quoted.join(pages, ["thread_id", "said", "page"], "left").select(
        "thread_id", "turn", "level", "said", F.coalesce("near", "far").alias("reply_to"),
        (F.col("near_uses") + F.coalesce("far_uses", F.lit(0))).alias("uses")).where("reply_to is not null")
    # A phrase that many messages wrote tells little about which of them is quoted.
    votes = found.groupBy("thread_id", "turn", "level", "reply_to").agg(F.sum(F.floor(F.lit(1 << 20) / F.col("uses"))).alias("lines"),
                                                                            F.collect_set("said").alias("said"))
    return votes.groupBy("thread_id", "turn").agg(
        F.max_by("reply_to", F.struct(-F.col("level"), "lines", "reply_to")).alias("reply_to"),
        F.flatten(F.collect_list("said")).alias("quoted"))


def reply_order(links: DataFrame) -> DataFrame:
    """``links`` with the root of every message's chain of replies and its depth below it.

    Each round joins a message to the message that its known chain ends in, so
    the chains double in length; a reply follows what it answers, so they end.
    Chains that have reached their root take no part in further rounds but as
    an end for others.
    """
    growing = links.select("*", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("ended"))
    ended = growing.where("ended")
    while not growing.isEmpty():
        further = ended.unionByName(growing).select(
            "thread_id", F.col("turn").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"),
            F.col("ended").alias("last"))
        longer = stored(growing.join(further, ["thread_id", "root"], "left").select(
            "thread_id", "turn", "reply_to", F.coalesce("above", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("ended")))
        ended, growing = ended.unionByName(longer.where("ended")), longer.where(~F.col("ended"))
    return ended.drop("ended")


def link_quotations(messages: DataFrame) -> DataFrame:
    """``messages`` (thread_id, turn, role, text) without quotes, with reply_to, root and depth."""
    messages = stored(messages.select("thread_id", "turn", "role", "text", _lines(F.col("text")).alias("lines")))
    links = stored(answered(messages))
    placed = reply_order(links.drop("quoted")).join(links.select("thread_id", "turn", "quoted"), ["thread_id", "turn"])
    return messages.drop("lines").join(placed, ["thread_id", "turn"], "left").select(
        "thread_id", "turn", "role", own_text(F.col("text"), F.col("quoted")).alias("text"), "reply_to",
        F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"))
