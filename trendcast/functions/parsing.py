"""Parsing of locale-formatted export fields with native Spark expressions.

Exports write numbers with ``.`` for thousands and ``,`` for decimals
(``161.092``, ``23,45``), volumes with an optional unit suffix (``8,43B``),
and dates as ``dd.MM.yyyy``.  Everything here is a ``Column`` expression, so
parsing runs inside whole-stage codegen on the executors; no Python UDF is
involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks and controls 0x1c-0x1f
# plus the Unicode space separators.  A byte-order mark (U+FEFF) is not white space.
BLANKS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Anything else (``n/d``, ``--``, ``nan``,
# ``inf``, ``1_000``, hexadecimal or typed literals) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# day.month.year with a 1-2 digit day and month and a 4-digit year.
DATE_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"

# Volume unit suffixes, in the order they are looked for, with their factors.
VOLUME_UNITS = (("B", 1e9), ("M", 1e6), ("K", 1e3))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (``\\r``, tabs, Unicode spaces).

    A character-set trim, not a regular expression: it only looks at the ends.
    """
    return F.trim(_col(c), F.lit(BLANKS))


def _number_or(text: Column, on_error: float | None) -> Column:
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return value if on_error is None else F.coalesce(value, F.lit(float(on_error)))


def parse_price(c: Column | str, on_error: float | None = 0.0) -> Column:
    """A closing price: quotes and every ``.`` removed, ``,`` read as the decimal mark.

    Unparseable text gives ``on_error`` (0.0 by default, ``None`` for NULL).
    """
    text = F.translate(_col(c), ',."', ".")
    return _number_or(text, on_error)


def parse_volume(c: Column | str, on_error: float | None = 0.0) -> Column:
    """A traded volume with an optional B, M or K unit.

    Quotes are removed, ``,`` becomes ``.``, the text is upper-cased and trimmed.
    Empty text or ``NAN`` is 0.0.  The first of B, M, K found anywhere sets the
    factor and every occurrence of that letter is removed; dots are kept, so a
    volume with thousands separators does not parse and gives ``on_error``.
    """
    text = strip_blanks(F.upper(F.translate(_col(c), ',"', ".")))
    factor = F.lit(1.0)
    digits = text
    for unit, mult in reversed(VOLUME_UNITS):
        has = text.contains(unit)
        factor = F.when(has, F.lit(mult)).otherwise(factor)
        digits = F.when(has, F.replace(text, F.lit(unit), F.lit(""))).otherwise(digits)
    value = F.when(digits.rlike(NUMBER_PATTERN), digits.try_cast("double") * factor)
    if on_error is not None:
        value = F.coalesce(value, F.lit(float(on_error)))
    return F.when((text == "") | (text == "NAN"), F.lit(0.0)).otherwise(value)


def parse_day_month_year(c: Column | str) -> Column:
    """A ``d.M.yyyy`` date, NULL unless it is a real calendar date."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "d.M.yyyy"))


def volume_suffix(c: Column | str) -> Column:
    """The unit suffix of a raw volume field: its last letter, or ``NO_VOLUME`` for ``-``.

    The field is unquoted, upper-cased and trimmed first; text that does not end
    in a letter (of any script) gives NULL.
    """
    text = strip_blanks(F.upper(F.translate(_col(c), '"', "")))
    letter = F.regexp_extract(text, r"(\p{L})$", 1)
    return F.when(text == "-", F.lit("NO_VOLUME")).when(letter != "", letter)
