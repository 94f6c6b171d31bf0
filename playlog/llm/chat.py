"""Chat formatting: conversations as training text with a loss mask, from a declarative template.

A finite-state machine over roles checks the order of turns.  Each turn becomes
three segments: an opening marker with the role, the text, and a closing marker.  A
segment's `loss` flag says whether the model is trained to write it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, the roles that are trained on, and which role may follow which."""

    opening: str = "<|turn|>"
    after_role: str = "<|text|>"
    closing: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    # None stands for the beginning of a conversation.
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)
    # Strings that the tokenizer reads as control tokens although this template doesn't write them.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def control_strings(self) -> tuple[str, ...]:
        return (self.opening, self.after_role, self.closing, *self.reserved)


TEMPLATE = ChatTemplate()


def escaped(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    r"""`text` without control strings: `\.` goes in behind the first character of each, and `\` is doubled."""
    starts = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in template.control_strings())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({starts})", "$1\\\\.")


def unescaped(text: Column) -> Column:
    """The inverse of `escaped`."""
    return F.regexp_replace(text, r"\\(?:(\\)|\.)", "$1")


def turn_segments(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per turn: `conv_id`, `turn`, `role`, `text` and its three `segments` (text, loss).

    A null role or text is an empty one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    no = F.lit(False)
    head = F.concat(F.lit(template.opening), escaped(role, template), F.lit(template.after_role))
    segments = F.array(
        F.struct(head.alias("text"), no.alias("loss")),
        F.struct(escaped(text, template).alias("text"), role.isin(*template.trained).alias("loss")),
        F.struct(F.lit(template.closing).alias("text"), no.alias("loss")),
    )
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), segments.alias("segments"))


def _state_after(roles: Column, template: ChatTemplate) -> Column:
    """Runs the state machine: the last role if every role may follow the one before, else `(invalid)`."""
    invalid, start = F.lit("(invalid)"), F.lit("(start)")

    def move(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == (start if before is None else F.lit(before))) & role.isin(*after))
        return F.when(allowed, role).otherwise(invalid)

    return F.aggregate(roles, start, move)


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """`conv_id`, `valid` and `segments` for each conversation of `turns` (conv_id, turn, role, text).

    Turns stand in the order of `turn`; rows that share a number are ordered by role and
    text, and repeated rows stay.  `valid` says whether the roles follow the template's
    order and end with a role that may be last.  An invalid conversation is formatted all
    the same.  A null `conv_id` is a conversation of its own.  Other columns are ignored.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "segments")))
    return (
        turn_segments(turns, template)
        .groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            _state_after(F.transform("turns", lambda t: t["role"]), template).isin(*template.last).alias("valid"),
            F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parse_turns(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns (role, text) read back from a formatted conversation."""
    opening, middle, closing = (re.escape(s) for s in (template.opening, template.after_role, template.closing))
    pattern = F.lit(f"(?s){opening}(.*?){middle}(.*?){closing}")
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, 1), unescaped).alias("role"),
        F.transform(F.regexp_extract_all(text, pattern, 2), unescaped).alias("text"),
    )
