"""String expressions shared by cleaning, rules and parsing.

All of them are native Spark expressions, so they run inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the file/group/record/unit separators \x1c-\x1f, space, NEL, no-break
# space, and the Unicode space separators, line and paragraph separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
              + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize(c: Column) -> Column:
    """Strip white space and lower-case: the form keyword rules match against."""
    return F.lower(strip_ws(c))


def split_tokens(c: Column) -> Column:
    """Split a comma-separated list on every comma and strip each piece.

    Case, repeats and empty pieces are kept: ``'AWS,, AWS'`` gives
    ``['AWS', '', 'AWS']``. NULL text gives NULL.
    """
    return F.transform(F.split(c, ",", -1), strip_ws)
