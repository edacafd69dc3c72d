"""Column expressions for identifiers and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from realtyflow.schema import MISSING_TOKENS

# All Unicode white space (tabs, line ends, no-break spaces, ideographic spaces).
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_text(col: Column | str) -> Column:
    """Text with surrounding Unicode white space removed; null stays null.

    ``trim`` alone only removes ASCII spaces, so keys padded with tabs or no-break
    spaces would not match their clean spelling. It is given the characters, as
    a pattern would be tried at every character of every value.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    stripped = strip_text(col)
    return stripped.isNull() | (stripped == F.lit(""))


def is_missing_text(col: Column | str) -> Column:
    """True for null and for the tokens a CSV reader takes as missing.

    White space alone and unparseable text count as present.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def fill_unknown(col: Column | str) -> Column:
    """A place dimension: stripped text, with null or blank as 'Unknown'."""
    return F.coalesce(F.nullif(strip_text(col), F.lit("")), F.lit("Unknown"))
