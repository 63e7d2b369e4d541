"""Parsers for listening data: play lines, artist names and artist aliases.

Each parser keeps only well-formed lines and leaves the others to a quarantine, instead of
failing the job on the first bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strict_int, trim_control

_PLAY_LINE = r"\A-?[0-9]+ -?[0-9]+ -?[0-9]+\z"


def play_fields(line: Column) -> tuple[Column, Column, Column]:
    """The three fields of a line already known to match the play-line pattern."""
    parts = F.split(line, " ", 3)
    return parts[0].try_cast("int"), F.get(parts, 1).try_cast("int"), F.get(parts, 2).try_cast("int")


def parse_play_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user``, ``artist``, ``count`` and ``valid`` to play lines.

    A line is valid when it is exactly three 32-bit decimal integers (optional minus sign)
    joined by single spaces. Invalid lines get NULL fields.
    """
    line = F.col(line_col)
    user, artist, count = play_fields(line)
    shaped = F.coalesce(line.rlike(_PLAY_LINE), F.lit(False))
    valid = F.when(shaped, user.isNotNull() & artist.isNotNull() & count.isNotNull()).otherwise(F.lit(False))
    return lines.withColumns(
        {
            "user": F.when(valid, user),
            "artist": F.when(valid, artist),
            "count": F.when(valid, count),
            "valid": valid,
        }
    )


def valid_plays(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Valid play lines as ``user``, ``artist``, ``count`` (plus the raw line if asked)."""
    extra = [line_col] if keep_line else []
    return parse_play_lines(lines, line_col).filter("valid").select("user", "artist", "count", *extra)


def play_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The first two space-separated fields of each line as ``user`` and ``artist``, ignoring
    any further fields; lines whose first two fields are not integers are dropped."""
    parts = F.split(F.col(line_col), " ", -1)
    return (
        lines.select(strict_int(parts[0]).alias("user"), strict_int(F.get(parts, 1)).alias("artist"))
        .filter(F.col("user").isNotNull() & F.col("artist").isNotNull())
    )


def parse_name_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``name`` and ``valid`` to ``id<TAB>name`` lines.

    The line is split at its first tab; a line with no tab or a non-integer id is not valid.
    The name is trimmed of characters at or below U+0020 at both ends; further tabs inside it
    stay; it may be empty.
    """
    parts = F.split(F.col(line_col), "\t", 2)
    ident, rest = strict_int(parts[0]), F.get(parts, 1)
    return lines.withColumns(
        {"id": ident, "name": trim_control(rest), "valid": F.coalesce(ident.isNotNull() & rest.isNotNull(), F.lit(False))}
    )


def parse_artist_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid name lines as ``id``, ``name``; an id may appear with several names."""
    return parse_name_lines(lines, line_col).filter("valid").select("id", "name")


def parse_alias_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``bad_id``, ``good_id`` and ``valid`` to ``bad<TAB>good`` lines.

    A line is valid when its first two fields are integers; extra fields are ignored.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    bad, good = strict_int(parts[0]), strict_int(F.get(parts, 1))
    return lines.withColumns(
        {"bad_id": bad, "good_id": good, "valid": F.coalesce(bad.isNotNull() & good.isNotNull(), F.lit(False))}
    )


def parse_artist_aliases(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Valid alias lines as one ``good_id`` per ``bad_id``; the last line wins.

    "Last" is the highest ``order_col``. A target may itself be a bad id; it is kept as written.
    """
    pairs = parse_alias_lines(lines, line_col).filter("valid")
    return pairs.groupBy("bad_id").agg(F.max_by("good_id", order_col).alias("good_id"))
