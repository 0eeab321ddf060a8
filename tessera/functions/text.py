"""Text expressions: word tokens and fixed-width line wrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: ASCII punctuation, Unicode white space (no-break space and tabs
# included) and the information separators U+001C to U+001F.
SEPARATOR_CLASS = r"\p{Punct}\p{IsWhite_Space}\x{1c}-\x{1f}"
WORD_PATTERN = f"[^{SEPARATOR_CLASS}]+"


def words(text: Column) -> Column:
    """Array of the non-empty words of a text, in order, each lower-cased by itself.

    Some letters have a lower case that depends on what follows, so a word would
    else be spelled differently before different separators.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda word: F.lower(word))


def wrap_pattern(width: int) -> str:
    """Regex whose successive matches are the display lines of a text.

    A match is the whole remainder if it fits in ``width`` characters, else the
    longest prefix ending in a space within ``width`` characters, else exactly
    ``width`` characters.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    return rf"(?s).{{1,{width}}}\z|.{{0,{width - 1}}} |.{{{width}}}"


def wrap(text: Column, width: int = 52) -> Column:
    """Array of the display lines of a text (see :func:`wrap_pattern`)."""
    return F.regexp_extract_all(text, F.lit(wrap_pattern(width)), 0)
