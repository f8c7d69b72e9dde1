"""Formatting conversations for training.

A template is data: the order in which roles may speak, the text around each turn,
the roles whose words are trained on, and the control strings of this and of other
formats.  A finite-state machine walks over a conversation's roles and says whether the
order is allowed.  The result is a list of segments, each with a loss flag; joined,
they are the formatted text.

Control strings inside a turn get a backslash after their first character (and one
more if there are backslashes already), which ``unescaped`` takes away again.

Turns are ordered by number, then role and text.  Null roles and texts are empty, and a
line end in a role becomes a space.  Repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.  ``next_roles`` gives the roles allowed after each role; "" is the start."""

    next_roles: dict[str, list[str]] = field(default_factory=lambda: {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]})
    last_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def places(self, backslash: str) -> str:
        """A pattern for the place after a control string's first character."""
        controls = [self.start, self.end, *self.other_controls]
        return "|".join(rf"(?<={re.escape(c[0])}){backslash}(?=\\*{re.escape(c[1:])})" for c in controls)

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.places("")), F.lit(r"\\"))

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.places(r"\\")), F.lit(""))


CHAT = Template()


def _allowed(roles: Column, template: Template) -> Column:
    """Whether the machine accepts the roles in this order."""
    after = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in template.next_roles.items() for x in pair))
    step = lambda state, role: F.when(F.coalesce(F.array_contains(F.element_at(after, state), role), F.lit(False)), role)
    return F.coalesce(F.aggregate(roles, F.lit(""), step).isin(*template.last_roles), F.lit(False))


def format_conversations(turns: DataFrame, template: Template = CHAT, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, valid, segments``; a segment is ``text, loss``."""
    role = F.translate(F.coalesce(F.col(role_col).cast("string"), F.lit("")), "\n", " ")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), template.escaped(role).alias("role"), template.escaped(text).alias("text"))
    talks = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    segment = lambda words, loss: F.struct(words.alias("text"), loss.alias("loss"))
    segments = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(template.start), t["role"], F.lit("\n")), F.lit(False)),
            segment(t["text"], t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end + "\n"), F.lit(False)),
        ),
    )
    return talks.select("conv_id", _allowed(F.transform("turns", lambda t: t["role"]), template).alias("valid"), F.flatten(segments).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The segments as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column | str, template: Template = CHAT) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    pattern = rf"(?s){re.escape(template.start)}([^\n]*)\n(.*?){re.escape(template.end)}\n"
    part = lambda group: F.regexp_extract_all(formatted, F.lit(pattern), F.lit(group))
    return F.zip_with(part(1), part(2), lambda role, text: F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text")))


def loss_text(segments: Column | str, template: Template = CHAT) -> Column:
    """All text that is trained on, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    done = format_conversations(turns).select("conv_id", "valid", "segments", formatted_text("segments").alias("formatted"))
    read = done.select("conv_id", "valid", "formatted", read_turns("formatted").alias("turns"), loss_text("segments").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
