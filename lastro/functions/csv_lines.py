"""Parse single CSV lines with comma delimiters, double quotes and backslash escapes."""

from __future__ import annotations

import re

from lastro.functions.sql import literal

# A line counts as a header or record if it contains anything besides spaces and control characters.
VISIBLE_PATTERN = r"[^\x00-\x20]"

_ESCAPED_QUOTE = literal('\\"')
_QUOTED_TEXT = literal('"[^"]*"')
_FIELD_AND_COMMA = literal(r'((?:\\"|"(?:\\"|[^"])*+"|[^,])*+),')
_OUTER_QUOTES = literal(r'(?s)\A"(.*)"\z')


def has_visible_chars(line: str) -> str:
    return f"({line} RLIKE {literal(VISIBLE_PATTERN)})"


def parse_header(line: str) -> tuple[str, ...]:
    """Parse a header line in Python, using the same rules as ``fields``."""
    raw_fields = re.findall(r'((?:\\"|"(?:\\"|[^"])*"|[^,])*),', line + ",")
    return tuple(
        re.sub(r'(?s)\A"(.*)"\Z', r"\1", field).replace('\\"', '"')
        for field in raw_fields
    )


def field_count(line: str) -> str:
    """Count the fields in a line as the number of unquoted commas plus one."""
    unquoted = f"regexp_replace(replace({line}, {_ESCAPED_QUOTE}), {_QUOTED_TEXT}, '')"
    return f"size(split({unquoted}, ','))"


def fields(line: str) -> str:
    """Split a line into a variable-length array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA})"
    unquoted = (
        f"replace(regexp_replace(field, {_OUTER_QUOTES}, '$1'), {_ESCAPED_QUOTE}, '\"')"
    )
    return f"transform({raw_fields}, field -> {unquoted})"
