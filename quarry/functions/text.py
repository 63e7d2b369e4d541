"""Text-splitting expressions with exact, documented semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020: the set a classic String.trim() removes from both ends.
_CONTROL_OR_SPACE_ENDS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def space_tokens(line: Column) -> Column:
    """Split a line at every single space, the way ``String.split(" ")`` does.

    An exactly empty line gives one empty token; a line of only spaces gives none;
    otherwise trailing spaces are dropped and leading or doubled spaces give empty tokens.
    Tabs, case and punctuation are kept.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def text_lines(text: Column) -> Column:
    """Split a text into its lines at line feeds.

    A null or empty text has no lines; one final line feed ends the last line instead of
    starting an empty one; carriage returns stay inside their line.
    """
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .otherwise(F.split(body, "\n", -1))
    )


def text_after_last_slash(value: Column) -> Column:
    """The text after the last ``/``, or the whole value when there is none."""
    return F.substring_index(value, "/", -1)


def trim_control(value: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(value, _CONTROL_OR_SPACE_ENDS, "")


def strict_int(value: Column) -> Column:
    """Parse a base-10 32-bit integer with an optional minus sign and nothing else.

    Returns NULL for blanks, signs other than ``-``, decimals and out-of-range values.
    """
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("int"))


def whitespace_tokens_lower(text: Column) -> Column:
    """Lower-case a text and split it at each whitespace character.

    The split characters are space, tab, line feed, vertical tab, form feed and carriage
    return. Leading whitespace gives an empty first token, trailing whitespace gives none,
    doubled whitespace gives an empty token and an empty text gives one empty token.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, r"[ \t\n\x0B\f\r]+\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"[ \t\n\x0B\f\r]", -1))
    )
