"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import json


class JsonNumber(str):
    """A JSON number stored as its original text."""


def _to_compact_json(value: object) -> str:
    if isinstance(value, JsonNumber):
        return value
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def read_envelope(body: str) -> tuple[str, dict[str, str | None]] | None:
    """Parse `body` into (table, payload), preserving number formatting. Return None if it is not a valid envelope."""
    try:
        fields = json.loads(body, parse_int=JsonNumber, parse_float=JsonNumber)
    except ValueError:
        return None
    if (
        not isinstance(fields, dict)
        or fields.get("table") is None
        or not isinstance(fields.get("data"), dict)
    ):
        return None
    return _as_text(fields["table"]), {
        name: _as_text(value) for name, value in fields["data"].items()
    }
