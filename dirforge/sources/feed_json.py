"""Strict reading of one stored feed file body (runs inside Python workers).

A body counts only if the whole text is one JSON array: no byte-order mark,
nothing but whitespace after it. Numbers keep their literal text, so a phone
stored as a number never turns into a float.
"""

from __future__ import annotations

import json

OK = "ok"


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def whole_characters(text: str) -> str:
    """``text`` with each half of a surrogate pair that lacks its other half
    replaced by U+FFFD. JSON escapes can spell such halves; UTF-8 cannot."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _as_text(value):
    if value is None:
        return value
    if isinstance(value, str):
        return whole_characters(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return whole_characters(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def parse_feed_body(body: str | None, fields: list[str]) -> tuple[str, list[dict]]:
    """Return (status, records); status is ``ok`` or why the file is skipped.

    Each object element gives one record with ``row_pos`` (its array index) and
    the named fields as text; an absent key or JSON null gives None.
    """
    if body is None or body == "":
        return "empty body", []
    try:
        data = json.loads(body, parse_int=str, parse_float=str,
                          parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        return f"not one JSON array: {exc}", []
    if not isinstance(data, list):
        return f"not a JSON array but {type(data).__name__}", []
    records = []
    for pos, item in enumerate(data):
        if isinstance(item, dict):
            record = {"row_pos": pos}
            for f in fields:
                record[f] = _as_text(item.get(f))
            records.append(record)
    return OK, records
