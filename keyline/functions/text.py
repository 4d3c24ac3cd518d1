"""Word tokens of a text line.

A line is lower-cased (Unicode default, locale-free) and split at every run of
characters other than ASCII letters, digits and underscore; empty pieces are
dropped. Accented letters therefore separate words: ``Größenordnung`` gives
``gr`` and ``enordnung``. A long word has more than five characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A separator is any run of characters other than ASCII word characters.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"
# Words of more than this many characters are long words.
LONG_WORD_MIN_EXCLUSIVE = 5


def tokens(text: Column) -> Column:
    """Array of the non-empty lower-case tokens of ``text`` (null stays null)."""
    return F.filter(F.split(F.lower(text), WORD_SEPARATOR), lambda t: t != F.lit(""))


def long_tokens(token_array: Column, min_exclusive: int = LONG_WORD_MIN_EXCLUSIVE) -> Column:
    """The tokens of an array that are longer than ``min_exclusive`` characters."""
    return F.filter(token_array, lambda t: F.length(t) > F.lit(min_exclusive))


def is_long_word(word: Column, min_exclusive: int = LONG_WORD_MIN_EXCLUSIVE) -> Column:
    return F.length(word) > F.lit(min_exclusive)
