"""Chat training texts from typed content parts, with a loss mask and attachment records.

A turn is written ``<|turn|>role<|says|>content<|end|>``. Strings that models read
as control strings never appear inside a role or a content: a backslash goes
between their first character and the rest, after any backslashes already there,
so the original comes back by taking one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings start with < or [ and go on with one of these.
_TAILS = r"(\||/?s>|/?INST\]|/?SYS>)"
# Tokens that one unit of an attachment expands to: an image per 14x14 patch,
# audio per 40 ms frame, a document per page.
UNIT_TOKENS = {"image": 1, "audio": 1, "document": 512}
PART = "struct<type: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    """Break up control strings inside a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)(?=" + _TAILS + ")", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\(?=" + _TAILS + ")", "$1$2")


def _visited(part: Column) -> Column:
    """One part flattened to text: its own, escaped, or the placeholder of its type."""
    return (F.when(part["type"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def _attachment(part: Column) -> Column:
    tokens = F.coalesce(*[F.when(part["type"] == kind, part["units"] * n) for kind, n in UNIT_TOKENS.items()], F.lit(0))
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: its formatted text, loss mask, and attachments.

    ``parts`` is an array of ``PART`` structs. Text parts are escaped; image,
    audio and document parts become placeholders. Returns the id, ``segments``
    (array of text and ``loss``; joined they are the formatted text, and ``loss``
    marks what a model learns to write: the assistant's contents), ``formatted``,
    ``attachments`` (type, ref, tokens; the n-th belongs to the n-th placeholder)
    and ``expanded_tokens``, the sum of their tokens.

    Turns stand in the order of ``turn``; ties by role and then content, nulls
    first; repeated rows are all kept. Null texts and roles are empty, null parts
    are no parts, and a part of a null or unknown type is shown by its text. Rows
    with a null id form one conversation. Other columns play no part.
    """
    parts = F.filter(F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    said = turns.select(F.col(id_col), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visited), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*UNIT_TOKENS)), _attachment).alias("attachments")).alias("said"))

    def segments(turn: Column) -> Column:
        mark = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["content"].alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    gathered = said.groupBy(id_col).agg(F.sort_array(F.collect_list("said")).alias("said"))
    flat = gathered.select(id_col, F.flatten(F.transform("said", segments)).alias("segments"),
                           F.flatten("said.attachments").alias("attachments"))
    return flat.select(
        id_col, "segments", F.array_join("segments.text", "").alias("formatted"), "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    def turn(piece: Column) -> Column:
        halves = F.split(F.substring(piece, len(TURN) + 1, 2 ** 31 - 1), SAYS.replace("|", r"\|"))
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    pieces = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, read back from the formatted text."""
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learnt = done.withColumn("learnt", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    every_turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return learnt.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every_turn, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "expanded_tokens")
