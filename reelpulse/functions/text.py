"""String and list expressions for catalog fields and post texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every character Python's str.isspace() accepts: ASCII tab to carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same set as a regular-expression class, written so that both Java
# regular expressions and RE2 read it.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Separator of the batch path's list split: a comma and any ASCII white space
# right after it (Java's default meaning of \s).
RAW_LIST_SEPARATOR = r",\s*"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's strip()."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_filled(c: str | Column) -> Column:
    """True when something other than white space remains; NULL counts as empty."""
    return F.coalesce(ustrip(c) != F.lit(""), F.lit(False))


def split_list_raw(c: str | Column) -> Column:
    """Split a comma list at each comma plus following ASCII white space.

    Elements keep any other padding and empty elements stay, so ``"A, B,"``
    gives ``["A", "B", ""]``.
    """
    return F.split(col_of(c), RAW_LIST_SEPARATOR)


def keyword_pieces(text: str | Column) -> Column:
    """Keywords of a post: white-space pieces longer than three characters
    that start with neither ``#`` nor ``@``, lower-cased; punctuation stays."""
    pieces = F.split(col_of(text), WHITESPACE_CLASS + "+")
    kept = F.filter(
        pieces,
        lambda p: (F.length(p) > 3) & ~p.startswith("#") & ~p.startswith("@"),
    )
    return F.transform(kept, lambda p: F.lower(p))


def keyword_piece_ok(piece: Column) -> Column:
    """Row-level form of the keyword test, for use after an explode."""
    return (F.length(piece) > 3) & ~piece.startswith("#") & ~piece.startswith("@")


def whole_word_pattern(keywords: list[str]) -> str:
    """Regex finding any keyword as a whole word in lower-cased text.

    A word is a maximal run of Unicode letters, digits and underscores, so
    ``#machinelearning`` matches and ``pythonic`` does not.
    """
    alternatives = "|".join(r"\Q" + k.lower() + r"\E" for k in keywords)
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"


def mentions_any(text: str | Column, keywords: list[str]) -> Column:
    """True when the lower-cased text has a whole word equal to a keyword."""
    return F.lower(col_of(text)).rlike(whole_word_pattern(keywords))


def preview(text: str | Column, width: int = 80) -> Column:
    """The text itself up to ``width`` characters, else its first ``width``
    characters followed by ``...``."""
    t = col_of(text)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)


def hhmmss(ts: str | Column) -> Column:
    """Clock time ``HH:mm:ss`` of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_seconds(col_of(ts))
    day = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", (day / 3600).cast("int"), ((day % 3600) / 60).cast("int"), (day % 60).cast("int")
    )
