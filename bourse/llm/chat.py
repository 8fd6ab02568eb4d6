"""Format conversations for training from a declarative template.

A template names the control strings around a turn, the roles that may follow
each other and the roles whose text is trained on. A finite-state machine over
the roles judges the order of turns. Formatting emits text segments, each with
a flag that says whether it counts towards the loss.

Control strings inside a text would read as turns. Each ``<`` that begins ``<|``
there gets a backslash after it, and so does every ``<`` followed by backslashes
and ``|``; removing one backslash restores the text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, allowed role order and trained roles.

    Control strings that follow or precede a text must begin with ``<|``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    first_roles: tuple[str, ...] = ("system", "user")
    last_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",), "user": ("assistant",), "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; see :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _order_is_valid(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles; its state is the last role."""
    steps = [(f"\n{role}", role) for role in template.first_roles]
    steps += [(f"{a}\n{b}", b) for a, after in template.next_roles.items() for b in after]
    table = F.create_map(*[F.lit(x) for step in steps for x in step])
    last = F.aggregate(
        turns,
        F.lit(""),
        lambda state, turn: F.coalesce(
            F.try_element_at(table, F.concat(state, F.lit("\n"), turn["role"])), F.lit("\n")
        ),
    )
    return last.isin(*template.last_roles)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, valid_order, segments (array of text and loss
    flag) and formatted (all segment texts joined). Conversations whose roles
    break the order are formatted too, with valid_order false. Null roles and
    texts are empty; a line break in a role becomes a space. Turns with equal
    numbers, repeated rows included, follow each other by role and text. Rows
    without conv_id form one conversation. Other columns are not read.
    """
    t = template or ChatTemplate()
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    gathered = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(t.turn_start), escape(turn["role"]), F.lit(t.role_end)), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*t.trained_roles)),
            segment(F.lit(t.turn_end), F.lit(False)),
        )

    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _order_is_valid(F.col("turns"), t).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    t = template or ChatTemplate()
    parts = F.array_remove(F.split(formatted, "\\Q" + t.turn_end + "\\E"), "")

    def turn(part: Column) -> Column:
        body = F.substring(part, len(t.turn_start) + 1, 2**31 - 1)
        role = F.substring_index(body, t.role_end, 1)
        text = F.substr(body, F.length(role) + F.lit(len(t.role_end) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as the conversation had it."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from the output of :func:`format_conversations`.

    turns_sha256 covers role, line break, text, line break of every turn;
    loss_sha256 covers the text under the loss mask.
    """
    read = formatted.select(
        "conv_id", "valid_order", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
