"""Render canonical chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from formguide.llm.expressions import extract_spans, let, prefix_scan, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Loss is computed only on the text of ``learned_role`` turns. In roles and texts, a backslash is escaped as
    ``\\0`` and the markers as ``\\1`` to ``\\3``. This prevents turn injection and makes the round trip lossless.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = {self.opening, self.separator, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "A template needs three different markers of the form <name>, so that none can overlap."
            )

    def escape(self, text: Column) -> Column:
        for literal, escaped in self._codes():
            text = replace(text, lit(literal), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for literal, escaped in reversed(self._codes()):
            text = replace(text, lit(escaped), lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (literal, f"\\{i}")
            for i, literal in enumerate(
                ["\\", self.opening, self.separator, self.closing]
            )
        ]


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate per-turn rows into one row per ``conv_id``, with a ``turns`` array ordered by ``turn``.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept, null roles and
    texts become empty strings, and other columns are ignored. Each conversation becomes a single training
    text, so it must fit in one row.
    """
    sort_key = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = transform(
        sort_array(collect_list(sort_key)),
        lambda x: struct(x["role"].alias("role"), x["text"].alias("text")),
    )
    return turns_df.groupBy("conv_id").agg(turns.alias("turns"))


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to each row's ``turns``, returning ``conv_id``, ``formatted`` and ``loss_spans``.

    Each span (``start``, ``end``: code point offsets, end exclusive) covers exactly the escaped text of one
    ``learned_role`` turn. Empty ``turns`` produce an empty string, and null ``turns`` produce nulls.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        header = concat(lit(template.opening), role, lit(template.separator))
        is_target = turn["role"] == template.learned_role
        return struct(
            header.alias("head"), text.alias("body"), is_target.alias("learned")
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(turn_suffix)
        return when(
            turn["learned"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    def assemble_chat(turns: Column) -> Column:
        texts = transform(
            turns, lambda turn: concat(turn["head"], turn["body"], lit(turn_suffix))
        )
        end_offsets = prefix_scan(
            transform(texts, lambda text: length(text)),
            lambda left, right: left + right,
        )
        spans = array_compact(zip_with(turns, end_offsets, get_loss_span))
        return array(
            struct(array_join(texts, "").alias("formatted"), spans.alias("loss_spans"))
        )

    turn_suffix = f"{template.closing}\n"
    return conversations.select(
        "conv_id", inline(let(transform("turns", render_turn), assemble_chat))
    )


def parse_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Invert ``format_chats``, adding the parsed ``turns`` and the ``loss_text`` covered by the loss spans."""

    def parse_turn(turn: Column) -> Column:
        role = substr(
            substring_index(turn, template.separator, 1), lit(len(template.opening) + 1)
        )
        text = substring_index(turn, template.separator, -1)
        return struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    turns = array_remove(split("formatted", f"\\Q{template.closing}\\E\n"), "")
    loss_text = array_join(extract_spans(col("formatted"), col("loss_spans")), "")
    return chats.withColumns(
        {
            "turns": transform(turns, parse_turn),
            "loss_text": template.unescape(loss_text),
        }
    )


def chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats and return their sizes and SHA-256 digests for auditing."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_chats(chats, template).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
