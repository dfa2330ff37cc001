r"""Chat formatting of typed content parts, with a loss mask and reversible escaping.

A turn is a role and a list of parts: text, image, audio or document. A
conversation becomes one string

    <|turn|>role<|text|>content<|end|><|turn|>role<|text|>content<|end|>...

where text parts are written out and every other part leaves a placeholder.
Placeholders stand in the order of the `attachments` list, which records
each one's reference and how many tokens it expands to.

Texts cannot forge control strings: whatever looks like one gets a
backslash after its first character, as do strings that already carry
backslashes there, so taking one away restores the text exactly. The
strings of other common templates are escaped as well.

Everything is built from Spark functions. A conversation is one row of
output, so its turns meet in one task; its length is bounded by what a
single string can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")

#: Control strings, as first character, backslashes so far, and rest.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>|</SYS>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """The text with every control string made harmless."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A text as the only part of a turn."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(*fields, *empty))


def expanded_tokens(part: Column, patch: int, audio_rate: float, page_tokens: int) -> Column:
    """Tokens an attachment takes in the model's input: image patches, audio frames or page tokens."""
    patches = F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)
    return F.coalesce(F.when(part["type"] == "image", patches)
                      .when(part["type"] == "audio", F.ceil(part["seconds"] * audio_rate))
                      .when(part["type"] == "document", part["pages"].cast("long") * page_tokens),
                      F.lit(0)).cast("long")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", loss_role: str = "assistant", patch: int = 28,
                 audio_rate: float = 25.0, page_tokens: int = 256) -> DataFrame:
    """(conversation, n_turns, formatted, loss_spans, attachments), one row per conversation.

    `loss_spans` are (start, length) in characters of `formatted`: the
    contents of the turns of `loss_role`. Turns follow `turn_col`, nulls
    first; equal turn numbers follow role and content. Null roles and texts
    count as empty, null or missing part lists as no content. A part of any
    other type is text. Rows without a conversation id form one conversation.
    """
    def is_attached(part: Column) -> Column:
        return F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))

    def visit(part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        return F.when(is_attached(part), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))

    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    flat = turns.select(
        F.col(conv_col).alias("_conv"), F.col(turn_col).alias("_turn"),
        F.coalesce(role_col, F.lit("")).alias("_role"),
        F.array_join(F.transform(parts, visit), NEXT).alias("_content"),
        F.transform(F.filter(parts, is_attached), lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"),
            expanded_tokens(p, patch, audio_rate, page_tokens).alias("tokens"))).alias("_attached"))
    head = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(TEXT))
    order = Window.partitionBy("_conv").orderBy("_turn", "_role", "_content")
    placed = (flat.withColumn("_piece", F.concat(head, "_content", F.lit(END)))
              .withColumn("_at", F.sum(F.length("_piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("_piece")))
    span = F.when(F.col("_role") == loss_role, F.struct(
        (F.col("_at") + F.length(head)).alias("start"), F.length("_content").cast("long").alias("length")))
    rows = placed.groupBy("_conv").agg(F.sort_array(F.collect_list(F.struct(
        "_at", "_piece", span.alias("_span"), "_attached"))).alias("_rows"))
    return rows.select(
        F.col("_conv").alias(conv_col), F.size("_rows").cast("long").alias("n_turns"),
        F.array_join("_rows._piece", "").alias("formatted"),
        F.filter("_rows._span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("_rows._attached").alias("attachments"))


def _texts(content: Column) -> Column:
    """The text of a content: unescaped, without separators and placeholders."""
    return unescape(F.regexp_replace(content, r"<\|[a-z]+\|>", ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) list a formatted conversation was made from."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescape(F.regexp_extract(piece, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        _texts(F.regexp_replace(piece, r"(?s)^<\|turn\|>.*?<\|text\|>", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: _texts(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def round_trip_digests(turns: DataFrame) -> DataFrame:
    """Formats (conv_id, turn, role, text) rows and returns digests of what is read back."""
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.withColumn("_loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size(said).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
