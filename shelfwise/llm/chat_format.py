"""Chat turns with typed content parts, written as one training text per conversation.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Text that holds
such control strings is escaped: a backslash goes into every ``<|``, and one more
into every ``<\\|`` and so on, so the original comes back exactly.  Images,
audio and documents become ordered placeholders; what they refer to and how many
tokens they expand to is recorded beside the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What separates two text parts that follow each other, so that neither runs into the other.
PART = "<|part|>"
#: What a line end within a role is written as.
LINE = "<|line|>"
PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens a model spends on an attachment."""

    image_patch: int = 14
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1000

    def of(self, part: Column) -> Column:
        """Tokens that one part expands to; unknown sizes count as one patch, one token or one page."""
        side = lambda name: F.ceil(F.greatest(F.coalesce(part[name], F.lit(1)), F.lit(1)) / F.lit(self.image_patch))
        return (
            F.when(part["kind"] == "image", side("width") * side("height"))
            .when(part["kind"] == "audio", F.greatest(F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * F.lit(self.audio_tokens_per_second)), F.lit(1)))
            .otherwise(F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * F.lit(self.tokens_per_page))
            .cast("bigint")
        )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))


def text_part(text: Column) -> Column:
    """A content that is one text part."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text).cast("struct<kind:string,text:string>"))


def written_content(parts: Column) -> Column:
    """The parts of a turn in order: escaped text, and a placeholder for each attachment."""

    def visit(part: Column, at: Column) -> Column:
        follows_text = (at > 0) & ~is_attachment(F.get(parts, at - 1))
        text = F.concat(F.when(follows_text, F.lit(PART)).otherwise(F.lit("")), escape(F.coalesce(part["text"], F.lit(""))))
        return F.when(is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(text)

    return F.array_join(F.transform(parts, visit), "")


def format_conversations(turns: DataFrame, costs: TokenCosts = TokenCosts()) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, and parts or text).

    ``parts`` is an array of structs with kind, text, ref, width, height,
    seconds and pages; without that column each turn is one text part.  An
    unknown kind counts as text.  Returns conv_id, ``formatted``, ``attachments``
    (kind, ref, tokens of each placeholder in order) and ``attachment_tokens``.

    Turns are ordered by turn, then role, then text; repeated turns are written
    again.  Null roles and texts are empty, a null turn comes first, and turns
    with a null conv_id form one conversation.
    """
    if "parts" in turns.columns:
        turns = turns.withColumn("parts", F.coalesce(F.col("parts").cast(f"array<{PART_TYPE}>"), F.array().cast(f"array<{PART_TYPE}>")))
        parts = F.col("parts")
        found = F.transform(
            F.filter(parts, is_attachment),
            lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), costs.of(part).alias("tokens")),
        )
    else:
        parts = text_part(F.col("text"))
        found = F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>")
    role = F.replace(escape(F.coalesce(F.col("role"), F.lit(""))), F.lit("\n"), F.lit(LINE))
    body = F.concat(F.lit(START), role, F.lit("\n"), written_content(parts), F.lit(END + "\n"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), body.alias("body"), found.alias("attachments")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    attachments = F.flatten(F.col("rows.attachments"))
    return whole.select(
        "conv_id",
        F.array_join("rows.body", "").alias("formatted"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda total, one: total + one["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, content), both as they were before escaping.

    Placeholders stay in the content, and text parts that followed each other are joined.
    """
    written = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        body = F.substring(turn, F.lit(len(START) + 1), F.length(turn))
        line = F.locate("\n", body)
        # Each part is unescaped alone, as two of them can look like an escaped string together.
        parts = F.split(F.substring(body, line + 1, F.length(body)), r"<\|part\|>")
        return F.struct(
            unescape(F.replace(F.substring(body, F.lit(1), line - 1), F.lit(LINE), F.lit("\n"))).alias("role"),
            F.array_join(F.transform(parts, unescape), "").alias("content"),
        )

    return F.transform(written, read)


def loss_text(formatted: Column) -> Column:
    """All text under the loss mask: what the assistant says, in order."""
    said = F.filter(read_turns(formatted), lambda turn: turn["role"] == "assistant")
    return F.array_join(F.transform(said, lambda turn: turn["content"]), "")
