"""Text normalisation for matching questions.

Both keys lower-case with Unicode rules and apply no NFC/NFKC folding. A "word character" is a
letter of any script, a digit of any kind or the underscore; everything else (white space,
punctuation, symbols, emoji, format characters such as U+200B) is removed or turned into a space.
Spark's ``\\w`` is ASCII-only and would erase Korean text, hence the explicit Unicode classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not a letter, a digit or the underscore (Java regex).
NON_WORD = r"[^\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"

# White space for trimming: Unicode White_Space plus the separators U+001C-U+001F.
# U+200B (zero width space) is deliberately not in the set.
WHITE = r"[\t-\r\u001C- \u0085\p{Z}]"
EDGE_WHITE = rf"^{WHITE}+|{WHITE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_key(text: Column | str) -> Column:
    """Exact-match key: NULL -> '', lower-case, drop every non-word character."""
    return F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), NON_WORD, "")


def soft_text(text: Column | str) -> Column:
    """Fuzzy-match text: NULL -> '', lower-case, each run of non-word characters -> one space, trimmed.

    Removing the spaces of the result gives ``strict_key`` of the same text.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), NON_WORD_RUN, " ")
    return F.trim(spaced)


def strip_white(text: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE``); NULL stays NULL; inner text is kept."""
    return F.regexp_replace(_col(text), EDGE_WHITE, "")


def trimmed_or_empty(text: Column | str) -> Column:
    """NULL read as the empty string, then ``strip_white``."""
    return strip_white(F.coalesce(_col(text), F.lit("")))
