"""Text cleaning as native Column expressions.

Every function maps a Column to a Column and stays inside the JVM, so the
cleaning of names and places runs vectorised over whole tables instead of one
value at a time.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Honorifics removed from person names, as whole words with an optional dot.
HONORIFICS = ("sr", "sra", "srta", "dr", "dra", "prof", "profª")


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Return the (from, to) strings that map accented letters to their base.

    The mapping is generated from Unicode canonical decomposition: a
    character whose decomposition is one base character plus combining marks
    maps to that base character.
    """
    src, dst = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch)[:1] in ("", "<"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_empty(c: Column | str) -> Column:
    """A null text becomes the empty string."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode whitespace at both ends; inner runs stay.

    ``trim`` with a character set runs without a regular expression.
    """
    return F.trim(col_of(c), F.lit(WHITESPACE))


def strip_accents(c: Column | str) -> Column:
    """Canonical decomposition with combining marks dropped.

    Precomposed letters are mapped through the generated table; combining
    marks already present in the text are then deleted.
    """
    src, dst = accent_table()
    return F.regexp_replace(F.translate(col_of(c), src, dst), r"\p{Mn}", "")


def remove_honorifics(c: Column | str, words: tuple[str, ...] = HONORIFICS) -> Column:
    """Delete each whole honorific word, with one optional following dot.

    A whole word has no letter, digit or underscore directly before or after
    it.  Longer alternatives come first so that ``profª`` wins over ``prof``.
    """
    alts = "|".join(sorted(words, key=len, reverse=True))
    pattern = rf"(?<![\p{{L}}\p{{N}}_])(?:{alts})(?:\.(?=[\p{{L}}\p{{N}}_])|(?![\p{{L}}\p{{N}}_]))"
    return F.regexp_replace(col_of(c), pattern, "")


def keep_ascii_alnum_space(c: Column | str) -> Column:
    """Delete every character other than ASCII letters, digits and whitespace."""
    return F.regexp_replace(col_of(c), r"(?U)[^a-zA-Z0-9\s]", "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Works on text already reduced to ASCII: the text is split in front of
    every letter preceded by a non-letter and each piece gets its first
    character upper-cased, so ``2nd`` becomes ``2Nd`` as in Python's title().
    """
    pieces = F.split(F.lower(col_of(c)), r"(?<=[^a-z])(?=[a-z])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def clean_person_name(c: Column | str) -> Column:
    """Standard person name: no honorifics, accents or punctuation, title case.

    Order: null to '', lower, trim, honorifics, accents, non-ASCII-alnum
    removal, trim, title case.
    """
    s = trim_unicode(F.lower(null_to_empty(c)))
    s = remove_honorifics(s)
    s = strip_accents(s)
    s = keep_ascii_alnum_space(s)
    return title_case(trim_unicode(s))


def normalize_city(c: Column | str) -> Column:
    """Normalised city: null to '', trimmed, accents removed, upper case."""
    return F.upper(strip_accents(trim_unicode(null_to_empty(c))))


def normalize_state(c: Column | str) -> Column:
    """Normalised state code: trimmed and upper-cased; null or empty is null."""
    s = F.upper(trim_unicode(col_of(c)))
    return F.when(s != "", s)


def normalize_kind(c: Column | str) -> Column:
    """Category spelling key: trimmed, accents removed, lower-cased; null stays."""
    return F.lower(strip_accents(trim_unicode(col_of(c))))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming Unicode whitespace."""
    return trim_unicode(col_of(c)) == ""
