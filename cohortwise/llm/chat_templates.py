"""Chat templates with round-trip rendering and parsing.

Turns are first rendered without escaping. The result is parsed and compared with the input, and any turn that doesn't
round-trip is escaped at increasing levels until it does. Text without conflicts is therefore left unchanged, and no
text can close its turn, open another or inject a control string. ``\\x{HEX}`` is the escape for one code point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Matches an escape for any non-surrogate code point, in upper-case hex without leading zeros.
_ESCAPE_PATTERN = (
    r"\\x\{(?!D[89A-F][0-9A-F]{2}\})(?:0|[1-9A-F][0-9A-F]{0,4}|10[0-9A-F]{4})\}"
)


class Turn(NamedTuple):
    """A single message in a conversation: the speaker's role and the text."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its escaped text, from ``start`` to ``end`` (exclusive)."""

    turn: Turn
    start: int
    end: int


class RenderedChat(NamedTuple):
    """The ``formatted`` text, the turns parsed from it, and the number of turns that needed escaping."""

    formatted: str
    turns: list[ParsedTurn]
    n_escaped: int


class ChatSyntaxError(ValueError):
    """Raised when a text doesn't follow a template's grammar."""


class ChatTemplate:
    """A chat format defined by its markers.

    A conversation starts with ``begin``. ``roles`` maps each known role to its opening and closing markers. Any other
    role is rendered by name: ``other`` holds the markers before the role, between role and text, and after the text.
    ``controls`` are the strings a tokenizer would turn into special tokens; no rendered role or text may contain one.
    """

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        controls: Sequence[str],
    ) -> None:
        self.begin = begin
        self.roles = dict(roles)
        self.other = other
        self.controls = tuple(controls)
        self._role_of = {opening: role for role, (opening, _) in roles.items()} | {
            other[0]: None
        }
        markers = [
            *(marker for pair in roles.values() for marker in pair),
            *other,
            *controls,
        ]
        if not all(markers) or len(self._role_of) <= len(roles):
            raise ValueError(
                "Markers can't be empty, and each role needs an opening of its own."
            )
        self._opening = re.compile(_build_alternation(self._role_of))
        self._scanners = {
            closing: re.compile(
                f"(?P<escape>{_ESCAPE_PATTERN})|(?P<closing>{re.escape(closing)})|{_build_alternation(controls)}"
            )
            for closing in (*(closing for _, closing in roles.values()), *other[1:])
        }
        plain_closings = [
            closing
            for closing in self._scanners
            if not any(control in closing for control in controls)
        ]
        # Escape levels: (0) nothing; (1) the first character of anything the parser would treat as syntax; (2) also the
        # first and last characters of the content, which could merge with a marker; (3) every character.
        syntax_pattern = (
            f"(?={_ESCAPE_PATTERN}|{_build_alternation([*controls, *plain_closings])})."
        )
        self._conflicts = [
            re.compile(pattern, re.DOTALL)
            for pattern in ("(?!)", syntax_pattern, rf"{syntax_pattern}|\A.|.\Z", ".")
        ]

    def render(self, turns: Sequence[Turn], continued: bool = False) -> RenderedChat:
        """Render turns so that they round-trip. Set ``continued`` to omit ``begin`` when they follow earlier turns."""
        begin = "" if continued else self.begin
        escape_levels = [self._least_level(turn, 0) for turn in turns]
        while True:
            formatted = begin + "".join(map(self._write, turns, escape_levels))
            parsed_turns, is_valid = self._recover(formatted, len(begin))
            if is_valid and [parsed.turn for parsed in parsed_turns] == list(turns):
                return RenderedChat(
                    formatted, parsed_turns, sum(map(bool, escape_levels))
                )
            # Each turn round-trips in isolation, so the failing turn's content must merge with an adjacent marker.
            mismatches = (
                index
                for index, (parsed, turn) in enumerate(zip(parsed_turns, turns))
                if parsed.turn != turn
            )
            index = next(mismatches, min(len(parsed_turns), len(turns) - 1))
            escape_levels[index] = self._least_level(
                turns[index], escape_levels[index] + 1
            )

    def parse(self, formatted: str, continued: bool = False) -> list[ParsedTurn]:
        """Parse formatted text into turns in a single left-to-right pass."""
        if not continued and not formatted.startswith(self.begin):
            raise ChatSyntaxError(f"A conversation starts with {self.begin!r}.")
        return list(self._turns(formatted, 0 if continued else len(self.begin)))

    def _least_level(self, turn: Turn, min_level: int) -> int:
        """Return the lowest escape level, starting at ``min_level``, at which the turn round-trips in isolation."""
        for level in range(min_level, len(self._conflicts)):
            parsed_turns, is_valid = self._recover(self._write(turn, level), 0)
            if is_valid and [parsed.turn for parsed in parsed_turns] == [turn]:
                return level
        raise ValueError(
            f"The template is ambiguous: no escaping brings back a turn of {turn.role!r}."
        )

    def _write(self, turn: Turn, level: int) -> str:
        role, text = (
            (self._conflicts[level].sub(_escape_match, content) for content in turn)
            if level
            else turn
        )
        if turn.role in self.roles:
            return text.join(self.roles[turn.role])
        return f"{self.other[0]}{role}{self.other[1]}{text}{self.other[2]}"

    def _recover(self, formatted: str, pos: int) -> tuple[list[ParsedTurn], bool]:
        """Return the turns parsed before the first syntax error, and whether parsing succeeded."""
        parsed_turns = []
        try:
            for parsed in self._turns(formatted, pos):
                parsed_turns.append(parsed)
        except ChatSyntaxError:
            return parsed_turns, False
        return parsed_turns, True

    def _turns(self, formatted: str, pos: int) -> Iterator[ParsedTurn]:
        while pos < len(formatted):
            if not (opening := self._opening.match(formatted, pos)):
                raise ChatSyntaxError(f"No turn starts at code point {pos}.")
            role = self._role_of[opening[0]]
            start = opening.end()
            closing = self.other[2] if role is None else self.roles[role][1]
            if role is None:
                end = self._find(self.other[1], formatted, start)
                role = unescape(formatted[start:end])
                start = end + len(self.other[1])
            end = self._find(closing, formatted, start)
            yield ParsedTurn(Turn(role, unescape(formatted[start:end])), start, end)
            pos = end + len(closing)

    def _find(self, closing: str, formatted: str, start: int) -> int:
        for match in self._scanners[closing].finditer(formatted, start):
            if match.lastgroup == "closing":
                return match.start()
            if match.lastgroup != "escape":
                raise ChatSyntaxError(
                    f"There is a stray {match[0]!r} at code point {match.start()}."
                )
        raise ChatSyntaxError(
            f"The content at code point {start} is never closed by {closing!r}."
        )


def unescape(content: str) -> str:
    """Decode the escape sequences in a rendered role or text."""
    return re.sub(_ESCAPE_PATTERN, lambda found: chr(int(found[0][3:-1], 16)), content)


def _escape_match(found: re.Match) -> str:
    return f"\\x{{{ord(found[0]):X}}}"


def _build_alternation(strings: Sequence[str] | Mapping[str, object]) -> str:
    """Build a regex that matches any of the strings, preferring the longest."""
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"


# Two widely used chat formats. The first defines no markers for custom roles, so we add some in the same style.
INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    other=("[ROLE]", "[/ROLE] ", " [/TURN]"),
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
)
CHATML = ChatTemplate(
    "",
    {},
    other=("<|im_start|>", "\n", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_end|>"),
)
