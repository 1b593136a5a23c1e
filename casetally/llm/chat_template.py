"""A grammar-based chat template that escapes text as needed for a lossless render/parse round trip.

    conversation = begin, {turn}
    turn         = opening marker of a role, body, its closing marker
                 | other[0], body, other[1], body, other[2]      (* any other role, then its text *)
    body         = text without a marker

A marker is escaped by inserting a backslash after its first character, as in ``<\\/s>``. This also
prevents a tokenizer from treating it as a control token.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}


class Turn(NamedTuple):
    """A parsed turn. ``start:end`` is the span of its escaped text in the formatted input."""

    role: str
    text: str
    start: int
    end: int


class RenderedTurn(NamedTuple):
    """A turn rendered with its markers, and whether it required escaping."""

    escaped: bool
    text: str


class ChatTemplate:
    """Renders and parses a marker-delimited chat format.

    Each marker must have at least two characters and must not contain another marker.
    """

    def __init__(
        self,
        begin: str = "<s>",
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]"),
    ):
        self.begin = begin
        self._roles = dict(roles)
        self._other = tuple(other)
        self._role_by_markers = {
            tuple(markers): role for role, markers in roles.items()
        }
        markers = sorted(
            {begin, *other, *(marker for pair in roles.values() for marker in pair)}
        )
        for marker in markers:
            if (
                len(marker) < 2
                or "\\" in marker
                or sum(marker in m for m in markers) > 1
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told apart or escaped"
                )

        def compile_escape_pattern(backslashes: str) -> re.Pattern:
            parts = (
                (re.escape(marker[0]), re.escape(marker[1:])) for marker in markers
            )
            return re.compile(
                "|".join(f"{first}(?={backslashes}{rest})" for first, rest in parts)
            )

        self._marker = re.compile("|".join(map(re.escape, markers)))
        # Escaping levels, tried in order: markers only, then also text that looks already escaped.
        self._escapes = (compile_escape_pattern(""), compile_escape_pattern(r"\\*+"))
        self._escaped = re.compile(
            "(" + compile_escape_pattern(r"\\++").pattern + r")\\"
        )

    def render(self, role: str, text: str) -> RenderedTurn:
        """Render a turn with the lowest escaping level that round-trips through the parser."""
        for pattern in (None, *self._escapes):
            name, body = (
                pattern.sub(r"\g<0>\\", part) if pattern else part
                for part in (role, text)
            )
            if role in self._roles:
                rendered = body.join(self._roles[role])
            else:
                rendered = (
                    self._other[0] + name + self._other[1] + body + self._other[2]
                )
            if self._reads_as(rendered, role, text):
                return RenderedTurn(pattern is not None, rendered)
        raise ValueError(
            f"the template cannot express a turn of {role!r}: {text[:80]!r}"
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a full or partial conversation into turns; raise ``ValueError`` if malformed."""
        turns = []
        position = len(self.begin) if formatted.startswith(self.begin) else 0
        matches = self._marker.finditer(formatted, position)
        for opening in matches:
            n_bodies = 2 if opening[0] == self._other[0] else 1
            turn_matches = [
                opening,
                *(match for _, match in zip(range(n_bodies), matches)),
            ]
            markers = tuple(match[0] for match in turn_matches)
            if opening.start() != position or markers not in (
                self._other,
                *self._role_by_markers,
            ):
                raise ValueError(f"malformed turn at position {position}")
            spans = [
                (left.end(), right.start())
                for left, right in zip(turn_matches, turn_matches[1:])
            ]
            bodies = [self.unescape(formatted[start:end]) for start, end in spans]
            turns.append(
                Turn(
                    self._role_by_markers.get(markers, bodies[0]),
                    bodies[-1],
                    *spans[-1],
                )
            )
            position = turn_matches[-1].end()
        if position != len(formatted):
            raise ValueError(f"text outside any turn at position {position}")
        return turns

    def unescape(self, body: str) -> str:
        """Remove marker escaping from a body to recover the original text."""
        return self._escaped.sub(r"\1", body) if "\\" in body else body

    def _reads_as(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [(turn.role, turn.text) for turn in self.parse(rendered)] == [
                (role, text)
            ]
        except ValueError:
            return False
