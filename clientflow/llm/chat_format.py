"""Turn conversations into training examples, one for each assistant turn.

An example shows all turns before a reply as context, and only the reply is to
be learnt. Everything is done by Spark's own functions.

In the formatted text a turn reads ``### Role: its text </turn>`` and a line
feed. Inside roles and texts a backslash goes before every ``\\``, ``#``, ``<``
and ``:``, so no text can pass for a mark, and taking the backslashes away
gives back what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = " </turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn, and one for the turns behind the last reply.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Rows of a conversation follow each other by ``turn``
    (nulls first), then role, then text; repeated rows stay. Null roles and
    texts count as empty. Rows without a ``conv_id`` form one conversation.
    Returns:

    - ``conv_id``, ``example`` (from 1), ``n_turns`` shown, ``is_last``
    - ``prompt``: what stands before the reply; never trained on
    - ``reply``: the escaped text to learn; null where no reply follows
    - ``ending``: what closes the example; not trained on

    Prompt, reply and ending, joined, are the formatted text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = conversations.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("said"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    opening = F.transform("said", lambda t: F.concat(F.lit("### "), escape(t["role"]), F.lit(": ")))
    formatted = turns.select(
        "conv_id",
        F.transform("said", lambda t: t["role"] == "assistant").alias("learnt"),
        opening.alias("opening"),
        F.transform("said", lambda t: escape(t["text"])).alias("escaped"),
    ).withColumn("whole", F.zip_with("opening", "escaped", lambda a, b: F.concat(a, b, F.lit(END))))
    n = F.size("learnt")
    replies = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("learnt", i))
    ends = F.when(F.element_at("learnt", -1), replies).otherwise(F.concat(replies, F.array(n + 1)))
    placed = formatted.withColumn("ends", ends).select("*", F.posexplode("ends").alias("number", "at"))
    is_reply = F.col("at") <= F.size("learnt")
    before = F.array_join(F.slice("whole", F.lit(1), F.col("at") - 1), "")
    return placed.select(
        "conv_id",
        (F.col("number") + 1).alias("example"),
        F.least("at", F.size("learnt")).alias("n_turns"),
        (F.col("number") + 1 == F.size("ends")).alias("is_last"),
        F.when(is_reply, F.concat(before, F.get("opening", F.col("at") - 1))).otherwise(before).alias("prompt"),
        F.when(is_reply, F.get("escaped", F.col("at") - 1)).alias("reply"),
        F.when(is_reply, F.lit(END)).otherwise("").alias("ending"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    marked = F.filter(F.split(formatted, r" </turn>\n", -1), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, r"(?s)^### ([^\\:]*+(?:\\.[^\\:]*+)*+): ", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^### [^\\:]*+(?:\\.[^\\:]*+)*+: ", "")).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, to check that nothing was lost or learnt twice.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, each with
    a line feed), ``loss_chars`` and ``loss_sha256`` of all text to learn, and
    ``formatted_chars`` over all examples.
    """
    whole = F.concat("prompt", F.coalesce("reply", F.lit("")), "ending")
    parts = examples.select(
        "conv_id",
        F.char_length(whole).cast("long").alias("size"),
        F.when(F.col("is_last"), whole).alias("last"),
        F.struct("example", unescape(F.col("reply")).alias("text")).alias("learnt"),
    )
    found = parts.groupBy("conv_id").agg(F.sum("size").alias("formatted_chars"), F.max("last").alias("last"), F.sort_array(F.collect_list("learnt")).alias("learnt"))
    turns = found.select("conv_id", "formatted_chars", read_turns(F.col("last")).alias("turns"), F.array_join(F.transform("learnt", lambda x: x["text"]), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
