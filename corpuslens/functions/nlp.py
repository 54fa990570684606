"""Token, word and sentence patterns for the annotation jobs (Java regex syntax)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of letters and digits of any script, extended by directly
# following groups of an apostrophe and letters (don't, o'neil).
WORD = r"[\p{L}\p{N}]+(?:'\p{L}+)*"
# A token: a word, or any other single character that is not white space.
# White space here is Unicode's, so U+00A0 separates tokens.
TOKEN = WORD + r"|[^\p{L}\p{N}\p{IsWhite_Space}]"
# A plain letter-digit run, the word unit of the sentiment lexicon.
LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"

# A sentence starts at a character that is neither white space nor . ! ? and
# runs through the next run of those marks, or to the end of the line.
SENTENCE = r"[^.!?\p{IsWhite_Space}][^.!?]*[.!?]*"

# Abbreviations whose dots never end a sentence (matched as whole words, any case).
ABBREVIATIONS = ("mr.", "mrs.", "dr.", "st.", "a.m.", "p.m.", "e.g.", "etc.", "no.", "vol.")

# Stands in for a protected dot while sentences are cut: a code point that is never a
# character, as texts from PDF files hold private-use ones.
_DOT_MASK = "\ufdd0"
_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"


def _protected_dot_pattern() -> str:
    """A regex matching exactly the dots that must not end a sentence.

    Every alternative starts at the dot itself, so the engine rejects all
    other characters at once; look-behind and look-ahead then test the
    abbreviation around the dot.
    """
    alts = []
    for abbr in ABBREVIATIONS:
        parts = abbr.rstrip(".").split(".")
        for i in range(len(parts)):
            before = r"\.".join(parts[: i + 1]) + r"\."
            after = "".join(rf"{p}\." for p in parts[i + 1:])
            alts.append(rf"(?<={_NOT_WORD_BEFORE}{before})" + (f"(?={after})" if after else ""))
    alts.append(r"(?<=\p{Nd}\.)(?=\p{Nd})")
    return r"(?i)\.(?:" + "|".join(alts) + ")"


# Dots that must not end a sentence: those of a listed abbreviation standing
# as a whole word (any case), and a dot between two digits.
PROTECTED_DOT = _protected_dot_pattern()


def mask_protected_dots(c: Column) -> Column:
    """Replace dots that must not end a sentence by a mask character."""
    return F.regexp_replace(c, PROTECTED_DOT, _DOT_MASK)


def sentence_array(text: Column) -> Column:
    """The sentences of a text, in order, trailing white space dropped; null gives null."""
    found = F.regexp_extract_all(mask_protected_dots(text), F.lit(SENTENCE), 0)
    return F.transform(found, lambda s: F.translate(
        F.regexp_replace(s, r"\p{IsWhite_Space}+\z", ""), _DOT_MASK, "."))


def token_array(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def word_array(text: Column) -> Column:
    """Lower-cased words (letter-digit runs with apostrophe groups)."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.lower(w))


def letter_digit_words(text: Column) -> Column:
    """Lower-cased plain letter-digit runs."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_DIGIT_RUN), 0), lambda w: F.lower(w))


def is_letters(c: Column) -> Column:
    return c.rlike(r"\A\p{L}+\z")
