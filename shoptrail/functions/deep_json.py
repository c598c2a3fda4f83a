"""Field extraction for JSON lines that exceed standard parsers' depth or number-length limits."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A double represents every integer up to this magnitude exactly.
MAX_SAFE_INTEGER = 2**53

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+ (?:
        (?P<object>\{) | (?P<array>\[) | (?P<boolean>true|false) | (?P<null>null)
        | (?P<string>"(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+")
        | (?P<number>-?(?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][+-]?[0-9]++)?)
        | (?P<mark>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"object": "}", "array": "]"}


def extract_line_fields(text: str) -> list[str]:
    """Return the line's field types and paths, encoded as in ``operators.json_shapes``."""
    try:
        fields = set()
        stack = [("", _parse_structure(text))]
    except ValueError:
        return ["invalid"]
    while stack:
        path, (kind, children) = stack.pop()
        fields.add(kind + path)
        for key, child in children.items():
            segment = (
                "*" if kind == "array" else key.encode(errors="replace").hex().upper()
            )
            stack.append((f"{path}/{segment}", child))
    return sorted(fields)


def _parse_structure(text: str) -> tuple[str, dict]:
    """Parse JSON iteratively into a ``(kind, children)`` tree, keyed by field name or index."""
    tokens = (
        (match.lastgroup, match[match.lastgroup])
        for match in _TOKEN_PATTERN.finditer(text)
    )
    root = {}
    stack = [("", root)]
    while stack:
        closing_token, children = stack[-1]
        kind, token = next(tokens)
        if token == closing_token and (closing_token or children):
            stack.pop()
            continue
        if children:
            _require(closing_token and token == ",")
            kind, token = next(tokens)
        key = len(children)
        if closing_token == "}":
            _require(kind == "string" and next(tokens)[1] == ":")
            key, (kind, token) = json.loads(token), next(tokens)
        _require(kind != "mark")
        children[key] = (_number_kind(token) if kind == "number" else kind, {})
        if kind in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[kind], children[key][1]))
    return root[0]


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("the text is not one JSON value")


def _number_kind(token: str) -> str:
    if (
        len(token) > 20
        or not token.lstrip("-").isdigit()
        or not -(2**63) <= int(token) < 2**63
    ):
        return "number"
    return "long" if abs(int(token)) > MAX_SAFE_INTEGER else "integer"
