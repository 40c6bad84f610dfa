"""Scalar column helpers: paths, numbers, commits, symbols.

All helpers build Catalyst expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to a negative 32-bit latency that wrapped around.
UINT32_WRAP = 4294967296

# Whole numbers and decimal numbers as a log writer prints them; stricter than
# a Java cast, which would also accept suffixes such as "5d".
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) '/'-separated segment of a path, '' when absent."""
    return F.split_part(col(path), F.lit("/"), F.lit(index))


def last_segment(path: str | Column) -> Column:
    return F.substring_index(col(path), "/", -1)


def parent_path(path: str | Column) -> Column:
    """The path without its last segment ('' for a one-segment path)."""
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)


def strip_ws(c: str | Column) -> Column:
    """Trim white space of any kind (tabs included) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def strip_quotes(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r'^"|"$', "")


def parse_double(c: str | Column) -> Column:
    """A decimal number, or NULL when the text is not one."""
    c = col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def unwrap_uint32(c: str | Column) -> Column:
    """Undo a wrap of an unsigned 32-bit counter printed as signed."""
    c = col(c)
    return F.when(c < 0, c + F.lit(UINT32_WRAP)).otherwise(c)


def whole_micros(seconds: str | Column) -> Column:
    """Seconds as whole microseconds, rounded to nearest, halves away from zero.

    ``round`` takes every number through its decimal digits, which is slow for
    a column of requests. ``rint`` sends halves to the even neighbour, so those
    it left nearer to zero move on by one.
    """
    exact = col(seconds) * F.lit(1_000_000)
    even, sign = F.rint(exact), F.signum(exact)
    return (even + F.when(exact - even == sign * 0.5, sign).otherwise(0.0)).cast("bigint")


def floor_div(numerator: str | Column, denominator: int) -> Column:
    """Integer floor division (negative values go to the lower slot)."""
    n = col(numerator)
    return F.floor(n / F.lit(denominator)).cast("bigint")


def normalize_commit(line: str | Column) -> Column:
    """A commit hash from a list line: trimmed, one leading 'lp.patch-' removed, case kept."""
    return F.regexp_replace(strip_ws(line), r"^lp\.patch-", "")


def function_name(symbol: str | Column) -> Column:
    """Plain function name of a demangled signature.

    The text before the first '(', then its last space-separated token, then
    one leading '*' or '&' removed: 'char *Pool::take(int n)' -> 'Pool::take'.
    """
    head = F.substring_index(col(symbol), "(", 1)
    token = F.substring_index(head, " ", -1)
    return F.regexp_replace(token, r"^[*&]", "")


def recorded(latency: str | Column = "latency_us") -> Column:
    """A request counts as recorded when its latency is present and not negative."""
    c = col(latency)
    return c.isNotNull() & (c >= 0)
