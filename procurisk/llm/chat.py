"""Chat conversations as training text, with a loss flag for every segment.

A template states how a turn is written, which roles are learnt and which role
may follow which.  A small state machine walks each conversation in order and
emits a turn's segments: its opening marks, its text and its closing marks.
Control strings inside a text are escaped, so the formatted text can always be
read back to the turns that it came from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "turn_no long, text string, learnt boolean, in_order boolean"
_DIGESTS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and checked; ``follows`` starts from the empty role."""

    turn: str = "<|im_start|>{role}\n{text}<|im_end|>\n"
    marks: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self):
        if any(m[0] in other[1:] for m in self.marks for other in self.marks):
            raise ValueError("the first character of a mark must not occur later in any mark")
        if not self._parts[2].startswith(self.marks):
            raise ValueError("a mark must follow the text of a turn")

    @cached_property
    def _parts(self) -> tuple[str, str, str]:
        before, rest = self.turn.split("{role}")
        return before, *rest.split("{text}")

    @cached_property
    def _escapes(self) -> tuple[re.Pattern, re.Pattern]:
        starts = "".join(re.escape(m[0]) for m in self.marks)
        rests = "|".join(re.escape(m[1:]) for m in self.marks)
        return re.compile(rf"([{starts}])(?=\\*(?:{rests}))"), re.compile(rf"([{starts}])\\(?=\\*(?:{rests}))")

    @cached_property
    def _written(self) -> re.Pattern:
        before, between, after = map(re.escape, self._parts)
        return re.compile(f"{before}(.*?){between}(.*?){after}", re.DOTALL)

    def escape(self, text: str) -> str:
        """``text`` without control strings: a backslash more stands inside each."""
        return self._escapes[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escapes[1].sub(r"\1", text)

    def segments(self, role: str, text: str) -> tuple[str, str, str]:
        """Opening marks, text and closing marks of one turn."""
        before, between, after = self._parts
        role = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return before + role + between, self.escape(text), after

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn of a formatted text."""
        at = 0
        while at < len(formatted):
            found = self._written.match(formatted, at)
            if not found:
                raise ValueError(f"no turn starts at character {at}")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(found[1]))
            yield role, self.unescape(found[2])
            at = found.end()


def format_turns(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """The segments of all conversations, three rows per turn.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, turn_no (from
    0), text, learnt (whether the segment counts for the loss) and in_order
    (whether the turn's role may follow the one before).  Turns out of order are
    marked and formatted like others.  Rows without a turn come first, then ties
    go by role and text; a null role or text is empty, and rows without a conv_id
    form one conversation.  Within a partition each conversation's segments
    follow one another; a conversation of any length is never held in memory.
    """
    form = template or ChatTemplate()
    kind = turns.schema["conv_id"].dataType

    def emit(frames):
        conv, number, state = ..., 0, ""
        for x in frames:
            out = []
            for owner, role, text in zip(x["conv"], x["role"], x["text"]):
                if owner != conv:
                    conv, number, state = owner, 0, ""
                in_order = role in form.follows.get(state, ())
                before, inside, after = form.segments(role, text)
                out += [
                    (owner, number, before, False, in_order),
                    (owner, number, inside, role in form.learnt, in_order),
                    (owner, number, after, False, in_order),
                ]
                number, state = number + 1, role
            yield pd.DataFrame(out, columns=["conv", "turn_no", "text", "learnt", "in_order"])

    # Ids travel as text: numbers with nulls among them would lose digits in pandas.
    ordered = (
        turns.select(
            F.col("conv_id").cast("string").alias("conv"),
            "turn",
            *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        )
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
    )
    return ordered.mapInPandas(emit, f"conv string, {SEGMENTS}").select(
        F.col("conv").cast(kind).alias("conv_id"), *[c.split()[0] for c in SEGMENTS.split(", ")]
    )


def formatted_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from each formatted conversation.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (all learnt text, unescaped), formatted_chars
    and in_order (no turn is out of order).
    """
    form = template or ChatTemplate()
    kind = turns.schema["conv_id"].dataType

    def read(frames):
        conv, state = ..., None
        for x in frames:
            out = []
            for owner, text, learnt, in_order in zip(x["conv"], x["text"], x["learnt"], x["in_order"]):
                if owner != conv:
                    if state:
                        out.append((conv, *state.result()))
                    conv, state = owner, _Reader(form)
                state.add(text, learnt, in_order)
            yield pd.DataFrame(out, columns=names)
        if state:
            yield pd.DataFrame([(conv, *state.result())], columns=names)

    names = ["conv", *(c.split()[0] for c in _DIGESTS.split(", "))]
    segments = format_turns(turns, form).withColumn("conv", F.col("conv_id").cast("string"))
    return segments.mapInPandas(read, f"conv string, {_DIGESTS}").select(
        F.col("conv").cast(kind).alias("conv_id"), *names[1:]
    )


class _Reader:
    """Reads one conversation back from its segments, a turn at a time."""

    def __init__(self, form: ChatTemplate):
        self.form, self.open = form, []
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True

    def add(self, text: str, learnt: bool, in_order: bool) -> None:
        self.open.append(text)
        self.chars += len(text)
        self.in_order &= bool(in_order)
        if learnt:
            said = self.form.unescape(text)
            self.loss_chars += len(said)
            self.loss.update(said.encode("utf-8", "surrogatepass"))
        if len(self.open) == 3:
            for role, said in self.form.read("".join(self.open)):
                self.n_turns += 1
                self.turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
            self.open = []

    def result(self) -> tuple:
        return (
            self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order
        )
