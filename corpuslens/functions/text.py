"""Text expressions: trims, whitespace, phrase stripping, word counts, markers.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java's default \s sees it: space, tab, newline, vertical tab,
# form feed and carriage return.  U+00A0 and other Unicode spaces are not in it.
WS_CLASS = r"[ \t\n\x0B\f\r]"
WS_RUN = WS_CLASS + "+"

# Publishing phrases deleted by the cleaning step, exactly as written.
METADATA_PHRASES = ("isbn", "copyright", "all rights reserved", "printed in the u.s.a")

# A "word character" for whole-word matching: a letter or decimal digit of any
# script, or an underscore.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"

# Substring that opens a book, and the delimiter that cuts lines into fragments.
BOOK_MARKER = "isbn"
FRAGMENT_DELIMITER = "isbn-13"


def _escape(phrase: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in phrase)


def phrase_pattern(phrases=METADATA_PHRASES) -> str:
    """Regex matching any phrase where no word character touches either end."""
    alts = "|".join(_escape(p) for p in phrases)
    return rf"(?<!{_WORD_CHAR})(?:{alts})(?!{_WORD_CHAR})"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(col_of(c))


def trim_control(c) -> Column:
    """Remove every character U+0000..U+0020 at both ends."""
    return F.regexp_replace(col_of(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def normalize_whitespace(c) -> Column:
    """Replace each maximal whitespace run by one space; edges are not trimmed."""
    return F.regexp_replace(col_of(c), WS_RUN, " ")


def strip_metadata(c, phrases=METADATA_PHRASES) -> Column:
    """Delete whole-word publishing phrases, scanning left to right."""
    return F.regexp_replace(col_of(c), phrase_pattern(phrases), "")


def clean_text(c, trim: str = "spaces", lowercase: bool = False,
               phrases=METADATA_PHRASES) -> Column:
    """The book cleaning chain: trim, optional lower-case, collapse whitespace, strip phrases.

    ``trim='spaces'`` removes U+0020 only; ``trim='control'`` removes every
    control character and space.  The chain is not idempotent by design.
    """
    if trim == "spaces":
        x = trim_spaces(c)
    elif trim == "control":
        x = trim_control(c)
    else:
        raise ValueError(f"unknown trim mode {trim!r}")
    if lowercase:
        x = F.lower(x)
    return strip_metadata(normalize_whitespace(x), phrases)


def split_fields(c) -> Column:
    """Split at whitespace runs, keeping empty first and last fields."""
    return F.split(col_of(c), WS_RUN, -1)


def count_fields(c) -> Column:
    """Number of whitespace-separated fields, empty edge fields included ('' gives 1)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.size(split_fields(c))).cast("long")


def count_words_jvm(c) -> Column:
    """Field count with trailing empty fields ignored: '' gives 1, blank gives 0."""
    c = col_of(c)
    stripped = F.regexp_replace(c, WS_RUN + r"\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, WS_RUN, -1)))
        .cast("long")
    )


def count_tokens(c) -> Column:
    """Number of maximal non-whitespace runs ('' and blank give 0)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.regexp_count(c, F.lit(r"[^ \t\n\x0B\f\r]+"))).cast("long")


def count_words(c, mode: str = "fields") -> Column:
    """Word count by mode: 'fields', 'jvm' or 'tokens'."""
    if mode == "fields":
        return count_fields(c)
    if mode == "jvm":
        return count_words_jvm(c)
    if mode == "tokens":
        return count_tokens(c)
    raise ValueError(f"unknown word-count mode {mode!r}")


def is_book_start(c, marker: str = BOOK_MARKER) -> Column:
    """True when the line contains the marker as a case-sensitive substring; null gives false."""
    return F.coalesce(col_of(c).contains(marker), F.lit(False))
