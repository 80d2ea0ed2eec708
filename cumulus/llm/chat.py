"""Chat transcripts as training text that reads back exactly.

A turn is written as ``### role: text``, a line break and ``</turn>``.  Every
conversation is rendered, parsed again by the template's grammar and compared
with its turns.  Where they differ, because a text holds the template's own
marks, the marks in the texts are escaped and the check is made again.
Only built-in SQL functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, END = "### ", "\n</turn>\n"
#: The template's marks inside a text: these strings, after a whole run of backslashes, which is tried once.
MARKS = r"(\\*+)(###|</turn>)"
_TURNS = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    """One more backslash before every mark."""
    return F.regexp_replace(text, r"(?<!\\)" + MARKS, r"\\$1$2")


def unescaped(text: Column) -> Column:
    """One backslash less before every mark that has one."""
    return F.regexp_replace(text, r"(?<!\\)\\" + MARKS, "$1$2")


def header(role: Column) -> Column:
    """A colon would end the role, so it is written as in a URL."""
    return F.concat(F.lit(OPEN), F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A")), F.lit(": "))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t.role), t.text, F.lit(END))), "")


def parsed(formatted: Column) -> Column:
    """The turns of a rendered conversation."""
    parts = F.split(formatted, END, -1)
    turn = r"(?s)^### ([^:]*): (.*)$"

    def read(part: Column) -> Column:
        role = F.replace(F.replace(F.regexp_extract(part, turn, 1), F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.regexp_extract(part, turn, 2)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read).cast(_TURNS)


def assistant_spans(turns: Column) -> Column:
    """(start, length) in characters of every assistant text in the rendered conversation."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        text = done.at + F.length(header(turn.role))
        span = F.array(F.struct(text.alias("start"), F.length(turn.text).alias("length")))
        return F.struct((text + F.length(turn.text) + len(END)).alias("at"),
                        F.when(turn.role == "assistant", F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done.spans)


def format_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``, the assistant's texts in it.

    Turns follow ``turn_col``, null first; turns that tie go by role and text,
    and repeated rows are repeated turns.  A null role or text is empty.  Rows
    without a conversation id form one conversation.  Fails if a conversation
    doesn't read back as it was.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).cast(_TURNS)
    safe = F.transform("source", lambda t: F.struct(escaped(t.role).alias("role"), escaped(t.text).alias("text"))).cast(_TURNS)
    found = rows.groupBy(F.col(conv_col).alias(conv_col)).agg(turns.alias("turns")).select(conv_col, source.alias("source"))
    found = found.withColumn("written", F.when(parsed(rendered(F.col("source"))) == F.col("source"), F.col("source")).otherwise(safe))
    found = found.withColumn("formatted", rendered(F.col("written")))
    checked = F.when(parsed(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a conversation does not read back as it was")).cast("string"))
    return found.select(conv_col, checked.alias("formatted"), assistant_spans(F.col("written")).alias("loss_spans"))


def digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and hashes of each conversation's turns and of its loss text, read back from the output."""
    turns = parsed(F.col("formatted"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s.start + 1, s.length))), "")
    return formatted.withColumn("turns", turns).withColumn("loss", loss).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
