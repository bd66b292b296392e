"""Fallback parser for the rare JSON documents that exceed the JVM parser's depth, key or number limits."""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass, field

OUTLINE_TYPE = "struct<body: string, timestamp: string, fields: array<struct<path: string, json_type: string>>>"

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALUE = re.compile(
    rf"{_WHITESPACE}(?:(?P<object>\{{)|(?P<array>\[)|(?P<string>{_STRING})|(?P<boolean>true|false)|(?P<null>null)"
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?))"
)
_MEMBER_NAME = re.compile(f"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_NEXT_CHARACTER = re.compile(f"{_WHITESPACE}(.?)", re.DOTALL)
_CLOSING_BRACKETS = {"object": "}", "array": "]"}
# Keys and values up to this length are well within the JVM parser's limits.
_MAX_NUMBER_LENGTH = 100


@dataclass
class _JsonNode:
    json_type: str
    start: int
    end: int
    members: dict[str, _JsonNode] = field(default_factory=dict)


def _parse_json(text: str) -> _JsonNode | None:
    """Parse `text` as exactly one JSON value, or return None. Uses an explicit stack instead of recursion."""
    root, position = _JsonNode("", 0, 0), 0
    stack = [root]
    while True:
        parent, name = stack[-1], ""
        if parent.json_type == "object":
            if not (match := _MEMBER_NAME.match(text, position)):
                return None
            name, position = json.loads(match[1]), match.end()
        if not (match := _VALUE.match(text, position)):
            return None
        parent.members[name] = node = _JsonNode(
            match.lastgroup, *match.span(match.lastgroup)
        )
        lookahead = _NEXT_CHARACTER.match(text, position := node.end)
        if node.json_type in _CLOSING_BRACKETS:
            stack.append(node)
            if lookahead[1] != _CLOSING_BRACKETS[node.json_type]:
                continue
        while lookahead[1] == _CLOSING_BRACKETS.get(stack[-1].json_type):
            stack.pop().end = lookahead.end()
            lookahead = _NEXT_CHARACTER.match(text, lookahead.end())
        if stack[-1] is root:
            return None if lookahead[1] else root.members[""]
        if lookahead[1] != ",":
            return None
        position = lookahead.end()


def _compact_number(node: _JsonNode, text: str) -> str:
    """Return a finite number's JSON literal, rounded to the nearest double if too long; otherwise JSON `null`."""
    if node.json_type != "number" or not math.isfinite(
        float(literal := text[node.start : node.end])
    ):
        return "null"
    return literal if len(literal) <= _MAX_NUMBER_LENGTH else f"{float(literal):.17e}"


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can escape but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def parse_outline(text: str) -> dict | None:
    """Parse a message into an `OUTLINE_TYPE` record. Return None unless the text is exactly one JSON value.

    `body` is a flat object with the message's top-level numbers, `timestamp` is that member's exact text, and
    `fields` lists the members of all objects outside arrays.
    """
    if (message := _parse_json(text)) is None:
        return None
    members = message.members if message.json_type == "object" else {}
    body_entries = (
        f"{json.dumps(name)}:{_compact_number(members[name], text)}"
        for name in members
        if len(name) <= _MAX_NUMBER_LENGTH
    )

    timestamp = None
    if (
        timestamp_node := members.get("timestamp")
    ) and timestamp_node.json_type != "null":
        literal = text[timestamp_node.start : timestamp_node.end]
        timestamp = (
            _sanitize_surrogates(json.loads(literal))
            if timestamp_node.json_type == "string"
            else literal
        )

    fields, stack = set(), [("", members)]
    while stack:
        prefix, children = stack.pop()
        fields.update(
            (_sanitize_surrogates(prefix + name), node.json_type)
            for name, node in children.items()
        )
        stack += [
            (f"{prefix}{name}.", node.members)
            for name, node in children.items()
            if node.json_type == "object"
        ]
    return {
        "body": f"{{{','.join(body_entries)}}}",
        "timestamp": timestamp,
        "fields": sorted(fields),
    }
