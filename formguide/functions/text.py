"""Helpers for cleaning raw text values."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, substring, when

# Unicode White_Space plus the separators U+001C to U+001F. Excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only plain spaces.

    Most text starts and ends with visible ASCII. Checking those two bytes is much cheaper than trimming.
    """
    text = col(text) if isinstance(text, str) else text
    first_visible, last_visible = (
        substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(first_visible & last_visible, text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )
