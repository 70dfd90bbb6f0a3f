"""String expressions with the exact semantics the counting jobs rely on.

Spark's ``split`` keeps trailing empty items and its ``trim`` removes only
spaces, so the expressions here rebuild the classic line-splitting rules from
built-ins:

* a split drops trailing empty items, and a non-empty input made only of
  separators gives no item at all, while the empty input gives one empty item;
* trimming removes every character up to U+0020 (tabs, CR, LF, NUL, ...);
* a token loses one final comma together with the white space around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set removed by trimming.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# One final comma with the white space (space, tab, LF, VT, FF, CR) around it.
FINAL_COMMA_PATTERN = r"\s*,\s*$"

# A '%' that is not followed by two hexadecimal digits cannot be decoded.
MALFORMED_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def split_dropping_trailing(text: Column, sep: str) -> Column:
    """Split ``text`` on the single character ``sep``, dropping trailing empty items.

    ``''`` gives ``['']``, ``',,'`` gives ``[]`` and ``'a,,b,'`` gives
    ``['a', '', 'b']``.  A null input gives null.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    trimmed = F.rtrim(text, F.lit(sep))
    pattern = "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
    return F.when(
        (F.length(text) > 0) & (F.length(trimmed) == 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, pattern))


def strip_final_comma(text: Column) -> Column:
    """Remove one final comma and the white space on both sides of it.

    The regular expression only runs on values that hold a comma.
    """
    return F.when(
        F.instr(text, ",") > 0, F.regexp_replace(text, FINAL_COMMA_PATTERN, "")
    ).otherwise(text)


def trim_control(text: Column) -> Column:
    """Remove every character <= U+0020 from both ends."""
    return F.btrim(text, F.lit(CONTROL_CHARS))


def clean_token(text: Column) -> Column:
    """A raw piece of a line turned into a word: final comma off, then trimmed."""
    return trim_control(strip_final_comma(text))


def form_decode(text: Column) -> Column:
    """Form-decode: ``+`` is a space, ``%XX`` a byte, bytes read as UTF-8.

    Invalid UTF-8 sequences become U+FFFD.  A malformed escape (a ``%`` not
    followed by two hex digits) gives null, so callers can drop or quarantine
    the record.
    """
    malformed = (F.instr(text, "%") > 0) & text.rlike(MALFORMED_ESCAPE_PATTERN)
    return F.when(~malformed, F.try_url_decode(text))
