"""Parsing of locale-formatted text into typed columns.

Raw snapshot values are strings written with a decimal comma (``1,459``),
padded with tabs or no-break spaces, and sometimes garbage (``n/d``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions._col import as_col

# Every Unicode White_Space code point: the ASCII controls TAB..CR, SPACE,
# NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE
# SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL
# SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain signed decimal number once commas are read as dots: optional sign,
# digits with an optional fraction, or a bare fraction. No exponent, no
# thousands separators, no surrounding white space.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def trim_text(col: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; blank text gives ''."""
    return F.btrim(as_col(col), F.lit(WHITESPACE))


def normalize_code(col: str | Column) -> Column:
    """Trim and upper-case a short code such as ``' d '`` -> ``'D'``."""
    return F.upper(trim_text(col))


def blank_to_null(col: str | Column) -> Column:
    """NULL for empty or white-space-only text; other values kept verbatim."""
    c = as_col(col)
    return F.when(F.length(trim_text(c)) > 0, c)


def is_plain_decimal(col: str | Column) -> Column:
    """True when the text, commas read as dots, is a plain signed decimal."""
    return F.translate(as_col(col), ",", ".").rlike(PLAIN_DECIMAL)


def comma_decimal(col: str | Column, precision: int = 38, scale: int = 9) -> Column:
    """Read a decimal-comma number as ``decimal(precision, scale)``.

    Every ``,`` becomes ``.``; anything that is then not a plain signed
    decimal number gives NULL. Extra digits round half away from zero.
    """
    dotted = F.replace(as_col(col), F.lit(","), F.lit("."))
    # The cast alone would also take exponents ("1e5"), padding and
    # non-ASCII digits. There must be nothing but digits, signs and dots;
    # the cast itself enforces their order.
    return F.when(~dotted.rlike("[^0-9+.-]"), dotted.try_cast(f"decimal({precision},{scale})"))


def comma_double(col: str | Column) -> Column:
    """Read a decimal-comma coordinate as a double; unreadable text is NULL."""
    return F.translate(as_col(col), ",", ".").try_cast("double")


def strict_integer(col: str | Column, what: str = "value") -> Column:
    """Read integer text as bigint (``'01'`` -> 1); NULL stays NULL.

    Text that is not an integer stops the job with an error, whatever the
    session's ANSI setting, because a silently dropped id would detach rows
    from their entity.
    """
    c = as_col(col)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(
            c.try_cast("bigint"),
            F.raise_error(F.concat(F.lit(f"not an integer {what}: "), c)).cast("bigint"),
        )
    )
