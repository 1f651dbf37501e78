"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove surrounding white space of every kind; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def build_message(*parts: Column | str) -> Column:
    """Join literal strings and columns of any type into a message, skipping nulls."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def too_long(text: Column | str, limit: int) -> Column:
    """Whether ``text`` overflows ``varchar(limit)``, where trailing spaces may be cut off."""
    return F.char_length(F.rtrim(text)) > limit
