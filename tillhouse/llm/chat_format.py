"""Chat conversations as training text, with a loss flag on every segment.

A template declares the control strings, who speaks when, and whose text the
model learns. The roles of a conversation drive a finite-state machine that
accepts or refuses the order of turns; each turn becomes three segments (its
opening, its text, its closing), of which only texts of learned roles bear loss.

Control strings inside a text are escaped by a backslash within ``<|``, so that
a text can never open or close a turn; reading the output takes it out again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What a conversation looks like; ``turns`` holds the roles that may follow each state."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """``<|`` with any backslashes inside gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_written(role: Column) -> Column:
    """A role in one line without control strings: %, | and line breaks as %XX."""
    for raw, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(raw), F.lit(code))
    return role


def _role_read(role: Column) -> Column:
    for raw, code in (("\n", "%0A"), ("|", "%7C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(raw))
    return role


def last_state(roles: Column, template: ChatTemplate) -> Column:
    """The machine's state after the roles: the last role, or ``refused`` for ever after a wrong turn."""
    moves = F.create_map(
        *[
            F.lit(x)
            for state, roles_after in template.turns.items()
            for role in roles_after
            for x in (f"{state}\n{role}", role)
        ]
    )
    return F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.coalesce(
            F.try_element_at(moves, F.concat(state, F.lit("\n"), role)), F.lit("refused")
        ),
    )


def format_conversations(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conv_id: accepted, and segments (text, loss) in order.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by ``turn`` (NULL first), equal ones by role and text, and
    repeated rows stay. A NULL role or text counts as empty, and rows without a
    conv_id are one conversation. Conversations whose turns come in a wrong
    order are formatted too, with ``accepted`` false.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        no = F.lit(False)
        return F.array(
            segment(F.concat(F.lit(template.open), _role_written(t["role"]), F.lit("\n")), no),
            segment(escaped(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.close), no),
        )

    return talks.select(
        "conv_id",
        (~last_state(F.col("turns.role"), template).isin("start", "refused")).alias("accepted"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_conversations(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Reads ``format_conversations``: adds formatted, turns (role, text) and learned (texts).

    ``formatted`` is the whole text, from which the turns are parsed; ``learned``
    holds the texts under the loss flags.
    """
    whole = formatted.withColumn("formatted", F.array_join("segments.text", ""))
    parts = F.split(F.col("formatted"), "\\Q" + template.open + "\\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.char_length(role) + 2
        length = F.char_length(part) - start + 1 - len(template.close)
        return F.struct(
            _role_read(role).alias("role"),
            unescaped(F.substring(part, start, length)).alias("text"),
        )

    return whole.withColumns(
        {
            "turns": F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn),
            "learned": F.transform(
                F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])
            ),
        }
    )


def conversation_digests(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Formats conversations, reads them back, and sums up what was read.

    Per conv_id: accepted, n_turns, turns_sha256 (of role, line break, text and
    line break per turn), loss_chars and loss_sha256 (of the texts under the loss
    flags, joined by nothing), formatted_chars.
    """
    read = read_conversations(format_conversations(rows, template), template)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "accepted",
    )
