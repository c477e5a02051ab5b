"""Load client settings from a properties file to keep credentials out of command lines and code."""

from pathlib import Path


def read_properties(path: str | None) -> dict[str, str]:
    """Parse a local ``name=value`` file, skipping blank lines and ``#`` comments. Return ``{}`` if no path is given."""
    properties = {}
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    for line_number, line in enumerate(lines, 1):
        if not line.strip() or line.lstrip().startswith("#"):
            continue
        name, separator, value = line.partition("=")
        if not separator:
            raise ValueError(
                f"line {line_number} of {path} is not of the form name=value"
            )
        properties[name.strip()] = value.strip()
    return properties
