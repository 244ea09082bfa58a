"""Tokenising and keyword words.

Tokens follow the counting job: the raw string is cut at every U+0020 and
nothing else, so tabs, newlines and JSON escapes stay inside tokens and
adjacent spaces yield empty tokens.  Words follow the keyword relay:
maximal runs of Unicode letters, decimal digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between words: anything that is not a letter, decimal digit or _.
NON_WORD = r"[^\p{L}\p{Nd}_]+"


def space_tokens(s: Column) -> Column:
    """Array of the pieces of ``s`` between single spaces, empty pieces kept."""
    return F.split(s, " ", -1)


def lower_words(text: Column) -> Column:
    """Distinct lower-cased words of ``text`` (empty array for NULL text)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), NON_WORD, -1), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.lower(w)))
