"""Chat turn delimiters, with escaping to prevent delimiter injection from message text."""

import re
from dataclasses import dataclass
from functools import cached_property

ESCAPE = "\\"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The control strings are these three delimiters plus the ``reserved`` strings used by other
    templates. Only text from ``trained_roles`` contributes to the training loss.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The turn delimiters, ordered by special token id."""
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return *self.marks, *self.reserved

    def escape(self, text: str) -> str:
        """Double every backslash, and put one after the first character of each control string."""
        doubled = text.replace(ESCAPE, 2 * ESCAPE)
        return self._control_start.sub(lambda match: match[0] + ESCAPE, doubled)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return ESCAPED.sub(r"\1", text)

    @cached_property
    def _control_start(self) -> re.Pattern:
        patterns = (
            f"{re.escape(ctrl[0])}(?={re.escape(ctrl[1:])})" for ctrl in self.controls
        )
        return re.compile("|".join(patterns))
