"""Chat templates that define the allowed turn order, role markers and loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class RoleFormat:
    """The opening and closing markers for a role, and which segments are included in the loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with the text that each transition emits.

    ``moves`` is the transition table, mapping a state and a role to the next state. A conversation
    begins in ``start`` and is complete if it ends in one of the ``final_states``. ``controls`` are
    the model's control strings; every opening marker begins with one, and message text must not
    contain one unescaped. A role with no format is rendered as its name between ``name_markers``.
    """

    formats: Mapping[str, RoleFormat]
    moves: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    controls: tuple[str, ...]
    beginning: str = ""
    name_markers: tuple[str, str] = ("[ROLE]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._all_controls()):
            raise ValueError(
                "A control string has two characters or more, and no backslash."
            )
        if not all(
            fmt.opening.startswith(self.controls) for fmt in self.formats.values()
        ):
            raise ValueError("Every opening must begin with a control string.")
        referenced_states = {
            START,
            *(
                state
                for transitions in self.moves.values()
                for state in transitions.values()
            ),
        }
        if not referenced_states <= set(self.moves):
            raise ValueError(
                f"States without moves: {sorted(referenced_states - set(self.moves))}."
            )

    def escape(self, text: Column) -> Column:
        r"""Escape control strings by inserting a backslash after their first character.

        ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. All other text is unchanged.
        """
        return F.regexp_replace(text, self._control_start(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, self._control_start(r"\\++") + r"\\", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as three (``text``, ``loss``) segments: opening, escaped text, closing."""

        def format_turn(opening: Column, fmt: RoleFormat) -> Column:
            return F.array(
                segment(opening, False),
                segment(self.escape(text), fmt.loss_on_text),
                segment(F.lit(fmt.closing), fmt.loss_on_closing),
            )

        name_prefix, name_suffix = map(F.lit, self.name_markers)
        fallback = format_turn(
            F.concat(name_prefix, self.escape(role), name_suffix), RoleFormat("", "")
        )
        role_cases = (
            F.when(role == name, format_turn(F.lit(fmt.opening), fmt))
            for name, fmt in self.formats.items()
        )
        return F.coalesce(*role_cases, fallback)

    def parse(self, formatted: Column) -> Column:
        """Parse the text of a formatted conversation into (``role``, ``text``) turns."""
        name_prefix, name_suffix = self.name_markers
        openings = [name_prefix, *(fmt.opening for fmt in self.formats.values())]

        def make_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        def strip_markers(text: Column, opening: str, closing: str) -> Column:
            return F.substring(
                text, len(opening) + 1, F.length(text) - len(opening + closing)
            )

        def parse_turn(raw_turn: Column) -> Column:
            role_cases = []
            for role, fmt in sorted(
                self.formats.items(), key=lambda item: -len(item[1].opening)
            ):
                text = strip_markers(raw_turn, fmt.opening, fmt.closing)
                role_cases.append(
                    F.when(
                        raw_turn.startswith(fmt.opening), make_turn(F.lit(role), text)
                    )
                )
            name = strip_markers(
                F.substring_index(raw_turn, name_suffix, 1), name_prefix, ""
            )
            return F.coalesce(
                *role_cases,
                make_turn(name, F.substring_index(raw_turn, name_suffix, -1)),
            )

        body = strip_markers(formatted, self.beginning, "")
        raw_turns = F.split(body, f"(?={'|'.join(map(re.escape, openings))})")
        return F.transform(F.array_remove(raw_turns, ""), parse_turn)

    def _all_controls(self) -> tuple[str, ...]:
        return (*self.controls, *self.name_markers)

    def _control_start(self, backslash_pattern: str) -> str:
        """Build a regex that captures the first character of a control string, escaped or not."""
        alternatives = (
            f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
            for control in self._all_controls()
        )
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self._all_controls()})
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"


def segment(text: Column, loss: bool) -> Column:
    """Build a struct of formatted text and a flag for whether it is included in the loss."""
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


INSTRUCT = ChatTemplate(
    formats={
        "system": RoleFormat("[SYS] ", " [/SYS]"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat("[REPLY] ", "</s>", loss_on_text=True),
        "tool": RoleFormat("[TOOL] ", " [/TOOL]"),
    },
    moves={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [TOOL] [/TOOL]".split()
    ),
    beginning="<s>",
)
