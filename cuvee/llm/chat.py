"""Chat formatting: conversations to marked-up training text with a loss mask.

A template declares how each turn is opened and closed, which roles count for the loss
and which role may follow which. A finite-state machine over the roles validates the turn
order; every conversation is formatted, and ``valid`` and ``first_fault`` tell whether and
where the order broke. The output is a list of segments, each a piece of text and a loss
flag, whose concatenation is the training text.

Control strings inside turn texts are escaped so that they never read as markup: a
backslash becomes ``\\s`` and the first two characters of every marker, ``<|``, become
``<\\p``. ``unescape`` reverses that exactly, so the turns can be read back. The string that
ends a role becomes ``\\n`` inside one.

Defined cases: turns are ordered by turn number, then role and text; null numbers come
first, repeated rows are separate turns, a null role is formatted as the empty role (never
valid) and a null text as the empty text; a null conversation id is one conversation. A
conversation is one row of the result: conversations are bounded by what a model can
attend to, and rows of one conversation must meet to be ordered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
FAULT = "fault"


@dataclass(frozen=True)
class Template:
    """Markup and turn order of a chat format. ``open`` and ``close`` start with ``<|``."""

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    after_turn: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


CHAT = Template()


def escape(text: Column) -> Column:
    escaped = F.replace(text, F.lit("\\"), F.lit("\\s"))
    return F.replace(escaped, F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    plain = F.replace(text, F.lit("\\p"), F.lit("|"))
    return F.replace(plain, F.lit("\\s"), F.lit("\\"))


def _escape_role(role: Column, template: Template) -> Column:
    return F.replace(escape(role), F.lit(template.after_role), F.lit("\\n"))


def _unescape_role(role: Column, template: Template) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit(template.after_role)))


def _steps(template: Template) -> Column:
    """The machine's transitions, ``state>role`` to the next state."""
    pairs = [F.lit(x) for state, roles in template.follows.items() for role in roles
             for x in (f"{state}>{role}", role)]
    return F.create_map(*pairs)


def first_fault(roles: Column, template: Template = CHAT) -> Column:
    """0-based position of the first role that may not come where it stands, or null."""
    steps = _steps(template)
    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("passed"))

    def step(at: Column, role: Column) -> Column:
        after = F.when(at["state"] == FAULT, F.lit(FAULT)).otherwise(F.coalesce(
            F.try_element_at(steps, F.concat(at["state"], F.lit(">"), role)), F.lit(FAULT)))
        return F.struct(after.alias("state"),
                        (at["passed"] + F.when(after == FAULT, 0).otherwise(1)).alias("passed"))

    end = F.aggregate(roles, start, step)
    return F.when(end["state"] == FAULT, end["passed"])


def _segments(turns: Column, template: Template) -> Column:
    """Three segments a turn: its opening, its text and its closing."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    quiet = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(template.open), _escape_role(t["role"], template), F.lit(template.after_role)), quiet),
        piece(escape(t["text"]), t["role"].isin(*template.loss_roles)),
        piece(F.lit(template.close + template.after_turn), quiet))))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conv_id: its segments, the formatted text and whether its order is valid."""
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    fault = first_fault(F.col("turns")["role"], template)
    return (gathered
            .select("conv_id", _segments(F.col("turns"), template).alias("segments"),
                    fault.alias("first_fault"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"),
                    F.col("first_fault").isNull().alias("valid"), "first_fault"))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: an array of (role, text), unescaped."""
    parts = F.split(formatted, _quoted(template.open))
    end = F.lit(template.close + template.after_turn)

    def turn(part: Column) -> Column:
        cut = F.instr(part, template.after_role)
        body = F.substring(part, cut + len(template.after_role), F.length(part))
        return F.struct(_unescape_role(F.substring(part, F.lit(1), cut - 1), template).alias("role"),
                        unescape(F.substring(body, F.lit(1), F.length(body) - F.length(end)))
                        .alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Hashes and sizes of formatted conversations, read back from their segments."""
    chats = format_conversations(turns, template)
    back = read_turns(F.col("formatted"), template)
    spoken = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (chats
            .select("conv_id", "formatted", "valid", back.alias("turns"),
                    F.array_join(spoken, "").alias("spoken"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("spoken").cast("long").alias("loss_chars"),
                    F.sha2("spoken", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
