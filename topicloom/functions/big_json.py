"""Non-recursive validation and parsing of JSON payloads too long or too deeply nested for Spark's parser."""

import json
import re

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^\s"\[\]{}:,]++')
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def parse_score_payload(payload: str) -> tuple[str, dict[str, int] | None]:
    """Return the payload's parse status and scores. Assumes it contains only strictly valid JSON tokens."""
    tokens = _TOKEN.findall(payload)
    members = _parse_top_level_members(tokens)
    if members is None:
        return "not_json", None
    if tokens[0] != "{":
        return "not_object", None
    non_null = {key: value for key, value in members.items() if value != "null"}
    if all(
        re.fullmatch(r"-?[0-9]{1,10}", value) and -(2**31) <= int(value) < 2**31
        for value in non_null.values()
    ):
        return "ok", {key: int(value) for key, value in non_null.items()}
    return "bad_value", None


def _parse_top_level_members(tokens: list[str]) -> dict[str, str] | None:
    """Map each top-level key to the first token of its value, keeping the last value for duplicate keys.

    Return None unless the tokens form exactly one valid JSON value.
    """
    members = {}
    bracket_stack = []
    expected = "value"
    previous = ""
    key = ""
    for token in tokens:
        if bracket_stack[-1:] == [token] and (
            expected == "," or previous in _CLOSING_BRACKETS
        ):
            bracket_stack.pop()
            expected = ","
        elif token == expected and bracket_stack:
            expected = "key" if token == "," and bracket_stack[-1] == "}" else "value"
        elif expected == "key" and token[0] == '"':
            key, expected = token, ":"
        elif expected == "value" and token[0] not in "]}:,":
            if bracket_stack == ["}"]:
                members[json.loads(key).encode(errors="replace").decode()] = token
            bracket_stack += _CLOSING_BRACKETS.get(token, "")
            expected = {"[": "value", "{": "key"}.get(token, ",")
        else:
            return None
        previous = token
    return members if expected == "," and not bracket_stack else None
