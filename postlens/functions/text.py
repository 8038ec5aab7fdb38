"""Tokenizer, hashtag and mention extraction, and the printed token-list codec.

Everything here is a chain of built-in string, regular-expression and
higher-order array functions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.columns import text_or_empty

# Tokenizer rules, applied in this order:
# 1. Separators become a space: ; @ # $ % & ? ! * ( ) [ ] { } < > " , runs of
#    two or more dots, and "--".
# 2. A colon or comma not directly followed by a digit becomes a space, so
#    "1,000" and "10:30" stay whole.
# 3. Curly quotes and guillemets get a space on each side.
# 4. English contraction suffixes (any case) before white space, a period or
#    the end of the text are split off: "don't" -> "do n't".
# 5. The 32 ASCII punctuation characters are deleted inside tokens.
# 6. Tokens are separated by white space, Unicode space separators included.
# 7. Empty tokens and stop words are dropped.
#
# Single-character rules use translate, which is cheaper than a regular
# expression; rules 2 and 3 share one pass.  Rule 4 only puts a space before the
# suffix: what follows a period stays joined to it ("don't.Next" -> "do ntNext").
SEPARATOR_CHARS = ';@#$%&?!*()[]{}<>"'
SEPARATOR_RUNS = r"\.{2,}|--"
CURLY_QUOTES = "«»“”‘’„"
QUOTES_AND_COMMAS = r"([" + CURLY_QUOTES + r"])|[:,](?![0-9])"
CONTRACTION = r"(?i)(n't|'(?:s|m|d|ll|re|ve))(?=[\t-\r .]|\z)"
PUNCTUATION_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WHITESPACE = r"[\t-\r\p{Z}]+"

# A hashtag: '#' then a maximal run of Unicode letters, decimal digits, marks
# or underscores.
HASHTAG = r"#([\p{L}\p{Nd}\p{M}_]+)"
# A mention: '@' then a maximal run of ASCII letters, digits or underscores.
MENTION = r"@([A-Za-z0-9_]+)"


def strip_punctuation(c: Column) -> Column:
    """Delete ASCII punctuation; emoji, accents and other scripts survive."""
    return F.translate(c, PUNCTUATION_CHARS, "")


def split_words(c: Column) -> Column:
    """Raw word list of a text after rules 1-6 (empty strings still present)."""
    t = text_or_empty(c)
    t = F.translate(t, SEPARATOR_CHARS, " " * len(SEPARATOR_CHARS))
    t = F.regexp_replace(t, SEPARATOR_RUNS, " ")
    t = F.regexp_replace(t, QUOTES_AND_COMMAS, " $1 ")
    t = F.regexp_replace(t, CONTRACTION, " $1")
    t = strip_punctuation(t)
    return F.split(t, WHITESPACE)


def remove_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop empty tokens and exact (case-sensitive) stop words, keeping order and repeats."""
    words = sorted(set(stop_words))
    if words:
        return F.filter(tokens, lambda w: (w != F.lit("")) & ~w.isin(*words))
    return F.filter(tokens, lambda w: w != F.lit(""))


def tokenize(c: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """Words of a text: separators and punctuation removed, case, order and
    repeats kept, stop words dropped.  Null text gives an empty list."""
    col = F.col(c) if isinstance(c, str) else c
    return remove_stop_words(split_words(col), stop_words)


def hashtags(c: str | Column) -> Column:
    """Distinct lower-cased hashtags of a text, without '#'; null text gives []."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract_all(text_or_empty(col), F.lit(HASHTAG), 1)
    return F.array_distinct(F.transform(found, lambda h: F.lower(h)))


def mentions(c: str | Column) -> Column:
    """Every lower-cased mention of a text, repeats kept, without '@'."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract_all(text_or_empty(col), F.lit(MENTION), 1)
    return F.transform(found, lambda h: F.lower(h))


def encode_tokens(c: str | Column) -> Column:
    """Print a token list as ``['a', 'b']`` (``[]`` when empty, null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    quoted = F.transform(col, lambda w: F.concat(F.lit("'"), w, F.lit("'")))
    return F.when(
        col.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    )


def decode_tokens(c: str | Column) -> Column:
    """Recover a token list from its printed form: the substrings enclosed by
    successive pairs of single quotes.  ``[]`` is the empty list, an empty or
    null field is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        col.isNotNull() & (col != F.lit("")),
        F.regexp_extract_all(col, F.lit("'([^']*)'"), 1),
    )
