"""Column expressions shared by the operators.

All of these are built from Spark's built-in functions, so they stay inside whole-stage
code generation and are evaluated on the executors, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII letters, in order; casing changes only these, as the project's rules require.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A leading ISO calendar date, followed by the end of the text, a space or 'T'.
ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """NULL or the empty string; a value of spaces is not blank."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def _is_ascii(c: Column) -> Column:
    """True when every character is one byte, which is cheaper to test than any pattern."""
    return F.length(c) == F.octet_length(c)


def ascii_upper(c: str | Column) -> Column:
    """Upper case for the letters a to z only; other characters are kept as they are.

    Pure ASCII text takes ``upper``'s byte-wise fast path, which gives the same result there;
    other text goes through ``translate`` so that accented letters keep their case.
    """
    c = col(c)
    return F.when(_is_ascii(c), F.upper(c)).otherwise(F.translate(c, ASCII_LOWER, ASCII_UPPER))


def ascii_lower(c: str | Column) -> Column:
    """Lower case for the letters A to Z only, as ``ascii_upper``."""
    c = col(c)
    return F.when(_is_ascii(c), F.lower(c)).otherwise(F.translate(c, ASCII_UPPER, ASCII_LOWER))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def number_text(c: str | Column) -> Column:
    """The trimmed text when it reads as a number, else NULL."""
    t = strip_whitespace(c)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def number_double(c: str | Column) -> Column:
    """The value as a double when the text reads as a number, else NULL."""
    return number_text(c).try_cast("double")


def number_decimal(c: str | Column) -> Column:
    """The value as an exact decimal (18 places) when it reads as one, else NULL."""
    return number_text(c).try_cast("decimal(38,18)")


def text_at_least(t: Column, minimum: float) -> Column:
    """Like ``at_least`` for text already reduced by ``number_text``."""
    return F.coalesce(t.try_cast("decimal(38,18)") >= F.lit(minimum), t.try_cast("double") >= F.lit(minimum))


def at_least(c: str | Column, minimum: float) -> Column:
    """True when the text reads as a number of at least ``minimum``, compared before rounding.

    The exact decimal decides where it exists; the double covers magnitudes beyond it.
    NULL when the text is not a number.
    """
    dec = number_decimal(c)
    dbl = number_double(c)
    return F.coalesce(dec >= F.lit(minimum), dbl >= F.lit(minimum))


def below(c: str | Column, minimum: float) -> Column:
    """True when the text reads as a number below ``minimum``; NULL or false otherwise."""
    return ~at_least(c, minimum)


def iso_date(c: str | Column) -> Column:
    """A calendar date read from leading ``yyyy-MM-dd`` text, NULL when absent or impossible."""
    part = F.regexp_extract(col(c), ISO_DATE_PATTERN, 1)
    return F.when(part != F.lit(""), part).try_cast("date")


def id_is_valid(c: str | Column, prefix: str, width: int) -> Column:
    """The prefix, ignoring ASCII case, followed by exactly ``width`` characters of any kind."""
    c = col(c)
    n = len(prefix)
    return (F.length(c) == F.lit(n + width)) & (ascii_lower(F.substring(c, 1, n)) == F.lit(prefix.lower()))


def round_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, as a double.

    ``num`` and ``den`` are exact (integers or decimals of at most 2 places). The quotient
    is taken in integer arithmetic on decimal(38,0) so no intermediate rounding can move a
    half. NULL when either side is NULL or the denominator is 0.
    """
    n = (num * F.lit(100)).cast("decimal(38,0)")
    d = (den * F.lit(100)).cast("decimal(38,0)")
    p = F.lit(factor * 10**scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    a = two * p * F.abs(n) + F.abs(d)
    b = two * F.abs(d)
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("date")


def whole_units_between(start: str | Column, end: str | Column, unit_micros: int) -> Column:
    """Whole units of time from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return ((diff - F.pmod(diff, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def fence(df, derived: list[str]):
    """Emit ``derived`` columns through a one-row generator so that filters on them stop here.

    Catalyst pushes a filter below a projection by substituting the projected expression.
    For a chain of text repairs that each read their input several times, the substituted
    predicate grows exponentially and no longer compiles. A filter on a generator's output
    cannot move below the generator, so the repairs are evaluated once per row; filters on
    the other (pass-through) columns are still pushed down to the scan.
    """
    keep = [c for c in df.columns if c not in derived]
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))
