"""Chat conversations as training text, with a loss flag per segment.

A declarative template says how a turn is written, which roles are trained on
and which role may follow which. Control strings inside a text are escaped, so
no text can open or close a turn, and :func:`unescape` gives back the original.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``opening``, role, ``header_end``, text, ``closing``.

    Control strings start with ``<|``. ``follows`` is a finite-state machine:
    the state is the last role ("" at the start), and it names the roles that
    may come next. ``last`` are the roles that a conversation may end with.
    """

    opening: str = "<|im_start|>"
    header_end: str = "\n"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and a following ``|`` or backslash."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=[|\\])", "<")


def escape_role(role: Column) -> Column:
    """Escape a role, which ends at the first line break."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def turns_in_order(role: Column, template: ChatTemplate) -> Column:
    """Whether an array of roles takes the template's state machine from start to an end."""
    moves = [f"{a}>{b}" for a, next_roles in template.follows.items() for b in next_roles]
    step = lambda state, r: F.when(F.concat(state, F.lit(">"), r).isin(moves), r).otherwise(F.lit(None))
    return F.coalesce(F.aggregate(role, F.lit(""), step).isin(list(template.last)), F.lit(False))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: ``segments`` (text and loss flag, in order) and ``valid``.

    Joining the segments gives the training text. Each turn has three: its
    header, its text and its closing. Null roles and texts count as empty.
    Texts of any length are kept whole; other columns are ignored.
    Turns are ordered by number, null first, and equal numbers by role and text,
    so repeated rows are repeated turns. A wrong turn order clears ``valid``;
    the conversation is still written. Rows with a null conversation form one.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    write = lambda t: F.array(
        segment(F.concat(F.lit(template.opening), escape_role(t["role"]), F.lit(template.header_end)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(list(template.trained))),
        segment(F.lit(template.closing), F.lit(False)),
    )
    return (
        turns.groupBy(F.col(conversation).alias(conversation))
        .agg(F.sort_array(F.collect_list(said)).alias("said"))
        .select(
            conversation,
            F.flatten(F.transform("said", write)).alias("segments"),
            turns_in_order(F.transform("said", lambda t: t["role"]), template).alias("valid"),
        )
    )


def read_back(formatted: DataFrame, template: ChatTemplate = CHAT_TEMPLATE, conversation: str = "conv_id") -> DataFrame:
    """Recover the turns and the trained text of formatted conversations.

    ``turns`` holds role and text as they were before formatting, found in the
    joined text by its control strings alone. ``trained`` is all text under the
    loss mask, unescaped, nothing between.
    """
    joined = formatted.select(
        conversation,
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("trained"),
        "valid",
    )
    # what stands before the first opening is no turn
    opened = F.split("formatted", re.escape(template.opening))
    role = lambda turn: F.substring_index(turn, template.header_end, 1)
    text = lambda turn: F.substring_index(F.right(turn, F.length(turn) - F.length(role(turn)) - len(template.header_end)), template.closing, 1)
    turns = F.transform(F.slice(opened, F.lit(2), F.size(opened) - 1), lambda t: F.struct(unescape_role(role(t)).alias("role"), unescape(text(t)).alias("text")))
    return joined.select(conversation, turns.alias("turns"), "trained", "formatted", "valid")


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format every conversation and return digests of what is read back from the output."""
    back = read_back(format_conversations(turns, template), template)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
