"""Text matching and name building.

Argument matches ignore case and surrounding white space, and are literal: no
character of an argument acts as a wildcard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


# Space, tab, line feed, vertical tab, form feed, carriage return, no-break space.
WHITE_SPACE = " \t\n\v\f\r\u00a0"


def norm(col: Column | str) -> Column:
    """Lower-cased text without surrounding white space of any kind."""
    return F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE)))


def _arg(value: str) -> Column:
    return F.lit(value.strip().lower())


def norm_equals(col: Column | str, value: str) -> Column:
    return norm(col) == _arg(value)


def norm_in(col: Column | str, values: Iterable[str]) -> Column:
    return norm(col).isin([v.strip().lower() for v in values])


def norm_startswith(col: Column | str, prefix: str) -> Column:
    return F.startswith(norm(col), F.lit(prefix.lower()))


def norm_endswith(col: Column | str, suffix: str) -> Column:
    return F.endswith(norm(col), F.lit(suffix.lower()))


def full_name(first: Column | str, last: Column | str) -> Column:
    """first + ' ' + last; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def joined_name(first: Column | str, last: Column | str) -> Column:
    """first + ' ' + last with null parts taken as empty text (one space when both are null)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
