"""Declarative mappings from chat record layouts to turns, selected by schema fingerprint.

A path identifies a nested field, with ``[]`` for list elements: ``messages[].content``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

Turn = tuple[str, str]


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Recursively yield the path of every field in a JSON value."""
    if isinstance(value, dict):
        for key, child in value.items():
            child_path = f"{path}.{key}" if path else key
            yield child_path
            yield from field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{path}[]")


def fingerprint(paths: frozenset[str]) -> str:
    """Return a schema hash that is independent of values, key order and list lengths."""
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _get_path_values(root: Any, path: str) -> list:
    values = [root]
    for segment in filter(None, path.split(".")):
        key = segment.removesuffix("[]")
        values = [
            value[key] for value in values if isinstance(value, dict) and key in value
        ]
        if key != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _join_scalars(values: Sequence) -> str:
    """Join the non-null, non-empty scalars with blank lines."""
    scalars = (
        value
        for value in values
        if isinstance(value, (str, int, float)) and value != ""
    )
    text = "\n\n".join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return text.encode(errors="replace").decode()


@dataclass(frozen=True)
class TurnRule:
    """A rule that extracts a turn from each value at ``each`` that has a text or role field.

    ``each`` defaults to the record itself. The text is the concatenation of the values at
    ``texts``. The role is ``role`` if set, otherwise the value at ``role_path``, mapped through
    ``aliases``.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: dict) -> Iterator[Turn]:
        for item in _get_path_values(record, self.each):
            texts = [
                value for path in self.texts for value in _get_path_values(item, path)
            ]
            roles = _get_path_values(item, self.role_path) if self.role_path else []
            if texts or roles:
                role = self.role or _join_scalars(roles)
                yield self.aliases.get(role, role), _join_scalars(texts)

    @property
    def paths(self) -> set[str]:
        relative_paths = filter(None, (*self.texts, self.role_path))
        return {f"{self.each}.{path}" if self.each else path for path in relative_paths}


@dataclass(frozen=True)
class ChatLayout:
    name: str
    rules: tuple[TurnRule, ...]

    def turns(self, record: dict) -> list[Turn]:
        return [turn for rule in self.rules for turn in rule.turns(record)]


def choose_layout(
    paths: frozenset[str], layouts: Sequence[ChatLayout]
) -> ChatLayout | None:
    """Return the layout matching the most paths (the first on a tie), or None if none match."""

    def count_matches(layout: ChatLayout) -> int:
        return len(paths & set().union(*(rule.paths for rule in layout.rules)))

    return max(filter(count_matches, layouts), key=count_matches, default=None)


_SYSTEM_RULE = TurnRule(("system", "system_prompt"), "system")
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS = (
    ChatLayout(
        "messages",
        (
            _SYSTEM_RULE,
            TurnRule(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_RULE,
            TurnRule(
                ("value",),
                role_path="from",
                each="conversations[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    ChatLayout(
        "parts",
        (
            _SYSTEM_RULE,
            TurnRule(
                ("parts[].text",),
                role_path="role",
                each="contents[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_RULE,
            TurnRule(("instruction", "input", "context"), "user"),
            TurnRule(("output", "response"), "assistant"),
        ),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_RULE,
            TurnRule(("prompt",), "user"),
            TurnRule(("completion", "response"), "assistant"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_RULE,
            TurnRule(("context", "question"), "user"),
            TurnRule(("answer", "response"), "assistant"),
        ),
    ),
    ChatLayout("turn", (TurnRule(("text", "content"), role_path="role"),)),
)
