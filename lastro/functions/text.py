"""SQL expressions for validating and normalising raw text."""

from __future__ import annotations

from lastro.functions.sql import literal

EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
VISIBLE_CHARACTER_PATTERN = r"(?U)\S"
SERIAL_NUMBER_PATTERN = r"\A[1-9][0-9]*\z"

_AMOUNT_FORMATTING_PATTERN = r"(?s)\AR\$ *|\.(?=.*,)"
_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_whitespace(text: str) -> str:
    """Check whether the text is null, empty or only Unicode whitespace (tabs, newlines, etc.)."""
    return f"({text} IS NULL OR {text} NOT RLIKE {literal(VISIBLE_CHARACTER_PATTERN)})"


def is_unparseable(text: str, data_type: str) -> str:
    """Check whether the text is non-null but can't be cast to ``data_type``."""
    return f"({text} IS NOT NULL AND try_cast({text} AS {data_type}) IS NULL)"


def is_email(text: str) -> str:
    """Check whether the text matches name@host.domain with no whitespace; null for null input."""
    return f"({text} RLIKE {literal(EMAIL_PATTERN)})"


def is_serial_number(text: str) -> str:
    """Check whether the text is all digits with no leading zero."""
    return f"({text} RLIKE {literal(SERIAL_NUMBER_PATTERN)})"


def extract_digits(text: str) -> str:
    """Remove all non-digit characters."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def percent_decode(text: str) -> str:
    """Decode the ``%XX`` escapes in a URI or partition directory name."""
    return f"if(contains({text}, '%'), url_decode(replace({text}, '+', '%2B')), {text})"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving accented letters unchanged."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def with_decimal_point(text: str) -> str:
    """Normalise a Brazilian-format amount, e.g. R$ 1.234,56 to 1234.56."""
    return f"replace(regexp_replace({text}, {literal(_AMOUNT_FORMATTING_PATTERN)}, ''), ',', '.')"


def with_year_first(text: str) -> str:
    """Convert a leading day-first date to ISO format, e.g. 17/03/1991 to 1991-03-17."""
    return f"regexp_replace({text}, {literal(_DAY_FIRST_PATTERN)}, '$3-$2-$1')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving accented letters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
