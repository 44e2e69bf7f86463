"""Formatting conversations of typed parts as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE = "<|line|>"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """Text without control strings: one backslash more between every ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line break, so its own are written as a control string."""
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE))


def text_parts(text: str | Column) -> Column:
    """The parts of a turn that is plain text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def _visited(parts: str) -> Column:
    """The text that parts become: placeholders for attachments, and escaped texts between them.

    Neighbouring texts are joined before they are escaped, or two harmless ones could
    make a control string together.
    """
    def visit(state: Column, part: Column) -> Column:
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        placeholder = F.concat(state["done"], escape(state["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        attached = F.coalesce(part["kind"].isin(*ATTACHMENTS), F.lit(False))
        return F.struct(F.when(attached, placeholder).otherwise(state["done"]).alias("done"),
                        F.when(attached, F.lit("")).otherwise(text).alias("text"))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit,
                       lambda state: F.concat(state["done"], escape(state["text"])))


def format_chats(turns: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its text, loss mask and attachments.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    structs ``kind`` (text, image, audio or document), ``text``, ``ref`` and
    ``tokens``. Parts are written in order; an attachment becomes a placeholder
    of its kind, and ``attachments`` lists turn place, kind, ref and tokens in the
    order of the placeholders. ``expanded_tokens`` is what they add once a model
    has put them in.

    ``loss`` has a span (place of the turn, first character within the turn,
    length) for each turn of a trained role. Turns come by number, then role
    and text, null first; repeated rows are repeated turns. Null roles count as
    empty, and null conversation ids form one conversation.

    A conversation's turns end in one string, so they meet in one task.
    """
    body = F.coalesce(_visited("parts"), F.lit(""))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    files = F.transform(F.filter("parts", lambda p: p["kind"].isin(*ATTACHMENTS)),
                        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    written = turns.select(
        "conv_id", F.struct(F.col("turn"), role.alias("role"), body.alias("body"), head.alias("head"),
                            files.alias("files")).alias("t"))
    return (
        written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
        .select(
            "conv_id",
            F.concat_ws("", F.transform("ts", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n")))).alias("formatted"),
            F.array_compact(F.transform("ts", lambda t, i: F.when(t["role"].isin(*trained), F.struct(
                i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"))))).alias("loss"),
            F.flatten(F.transform("ts", lambda t, i: F.transform(t["files"], lambda f: F.struct(
                i.alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens"))))).alias("attachments"))
        .withColumn("expanded_tokens", F.aggregate(
            "attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)))))


def _turn_texts(formatted: Column) -> Column:
    """The text of each turn as written, from its start string to before the next one's."""
    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2_000_000_000),
                       lambda t: F.concat(F.lit(START), t))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs ``role`` and ``text``.

    Attachments stay placeholders.
    """
    def turn(t: Column) -> Column:
        t = F.substring(t, F.lit(len(START) + 1), F.length(t) - len(START) - len(END) - 1)
        line = F.instr(t, "\n")
        return F.struct(unescape(F.replace(F.substring(t, F.lit(1), line - 1), F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(F.substring(t, line + 1, F.length(t))).alias("text"))
    return F.transform(_turn_texts(formatted), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, cut out of the formatted text and unescaped."""
    return F.transform(F.transform(loss, lambda s: F.substring(
        F.get(F.col("_turns"), s["turn"]), s["start"] + 1, s["length"])), unescape)


def format_digest(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads the result back, as counts and digests.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts("text").alias("parts")))
    trained = F.concat_ws("", read_loss(F.col("formatted"), F.col("loss")))
    return (
        chats.select("*", read_turns(F.col("formatted")).alias("read"), _turn_texts(F.col("formatted")).alias("_turns"))
        .select("*", trained.alias("trained"))
        .select(
            "conv_id", F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", F.transform(
                "read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars")))
