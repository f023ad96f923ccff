"""String cleaning expressions with the whitespace rules of the feed's parsers.

Two notions of blank are used, matching the parsers that produce the feed:

* *whitespace* (``strip``): space, tab, LF, VT, FF, CR, U+001C to U+001F and
  the Unicode space separators except the no-break spaces U+00A0, U+2007
  and U+202F;
* *trim* (``jtrim``): every character up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class for the whitespace set described above.
WS_CLASS = r"[[ \t\n\x0B\f\r\x1C-\x1F\p{Zs}]&&[^\xA0\u2007\u202F]]"
_STRIP = rf"^{WS_CLASS}+|{WS_CLASS}+$"
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_ws(col: Column) -> Column:
    """Remove whitespace at both ends."""
    return F.regexp_replace(col, _STRIP, "")


def jtrim(col: Column) -> Column:
    """Remove characters up to U+0020 at both ends."""
    return F.regexp_replace(col, _TRIM, "")


def delete_nul(col: Column) -> Column:
    return F.replace(col, F.lit("\u0000"), F.lit(""))


def strip_trailing_at(col: Column) -> Column:
    """Remove the ``@`` padding six-bit text fields carry at their end."""
    return F.regexp_replace(col, "@+$", "")


def clean_name(col: Column) -> Column:
    """Six-bit text as shown to users: padding removed, then trimmed."""
    return jtrim(strip_trailing_at(col))
