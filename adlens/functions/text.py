"""Text normalisation and tokenising as Spark column expressions.

Word characters are Unicode letters and digits of any script plus '_'. White space is the
Unicode space separators plus tab, line feed, vertical tab, form feed, carriage return,
U+001C to U+001F and U+0085. These classes match Python's Unicode ``\\w`` and ``\\s``, which
plain ``\\w``/``\\s`` in Java regular expressions (ASCII only) do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85"

# Characters that are neither word characters nor white space.
NOT_WORD_OR_SPACE = f"[^{WORD_CLASS}{SPACE_CLASS}]"
# A maximal run of non-word characters (white space included).
NON_WORD_RUN = f"[^{WORD_CLASS}]+"
SPACE_RUN = f"[{SPACE_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Each run of non-word characters becomes one space, then lower-case. No trimming.

    Null stays null and '' stays ''. Applying it twice changes nothing.
    """
    return F.lower(F.regexp_replace(_col(c), NON_WORD_RUN, " "))


def tokens(c: Column | str) -> Column:
    """Delete characters that are neither word nor white space, lower-case, split on white
    space and drop empty tokens. Null text gives an empty array."""
    stripped = F.lower(F.regexp_replace(_col(c), NOT_WORD_OR_SPACE, ""))
    parts = F.split(stripped, SPACE_RUN)
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def clean_tokens(c: Column | str) -> Column:
    """Tokens of the cleaned text: clean, split on spaces, drop empty tokens."""
    parts = F.split(clean_text(c), " ")
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))
