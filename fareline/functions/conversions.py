"""Column expressions shared by the marts, loaders and checks.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns used to validate values that the marts read as numbers or dates.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COUNT_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date: str | Column) -> Column:
    """A date as ``yyyy-MM``."""
    return F.date_format(col_(date), "yyyy-MM")


def text_to_date(text: str | Column) -> Column:
    """Reads ``yyyy-MM-dd`` text as a date; malformed text raises (ANSI)."""
    return F.to_date(col_(text), "yyyy-MM-dd")


def text_to_count(text: str | Column) -> Column:
    """Reads a count held as text (leading zeros allowed) as a bigint."""
    return col_(text).cast("bigint")


def text_to_double(text: str | Column) -> Column:
    return col_(text).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def starts_with_ci(text: str | Column, prefix: str) -> Column:
    """Case-insensitive prefix test, untrimmed; NULL text matches nothing."""
    return F.lower(col_(text)).startswith(prefix.lower())


def valid_date_text(text: str | Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    c = col_(text)
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def valid_bigint_text(text: str | Column) -> Column:
    """True for an optionally signed run of digits that fits in 64 bits."""
    c = col_(text)
    return c.rlike(SIGNED_INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def is_true_text(text: str | Column) -> Column:
    """Text flags such as ``TRUE``, ``True`` or `` true ``: true when trimmed
    and lower-cased they read ``true``."""
    return F.coalesce(F.lower(F.trim(col_(text))) == F.lit("true"), F.lit(False))


def glob_to_regex(pattern: str) -> str:
    """Translates a file-name glob (``*`` any run, ``?`` one character) into an
    anchored Java regex; every other character is literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_match(name: str | Column, pattern: str | Column) -> Column:
    """Case-sensitive glob match of a column against a pattern column.

    The pattern is turned into a regex inside Spark: literal parts are quoted
    with ``\\Q..\\E`` and the wildcards become ``[^/]*`` and ``[^/]``.
    """
    p = col_(pattern)
    quoted = F.concat(F.lit("\\Q"), p, F.lit("\\E"))
    rx = F.regexp_replace(quoted, r"\*", r"\\E[^/]*\\Q")
    rx = F.regexp_replace(rx, r"\?", r"\\E[^/]\\Q")
    rx = F.concat(F.lit("^"), rx, F.lit("$"))
    return F.regexp_like(col_(name), rx)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
