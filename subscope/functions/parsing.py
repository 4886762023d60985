"""Parsing of staged text columns.

Two disciplines are used.  Billing columns are parsed strictly: a non-empty
value that is not a number or a real ``yyyyMMdd`` date fails the job, because
the billing export is trusted and a bad value means a broken delivery (ANSI
casts raise).  Member columns are typed in by people, so they are parsed behind
a guard: anything that is not exactly the expected shape becomes NULL.

Regular expressions are anchored with ``\\A`` and ``\\z`` because Java's ``$``
also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
EIGHT_DIGITS = r"\A[0-9]{8}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_flag(c) -> Column:
    """``'1'`` is true, NULL stays NULL, any other text is false."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c == F.lit("1"))


def strict_int(c, type_name: str) -> Column:
    """Cast text to an integer type; an empty field is NULL, junk raises (ANSI)."""
    return F.nullif(_col(c), F.lit("")).cast(type_name)


def strict_yyyymmdd(c) -> Column:
    """Parse ``yyyyMMdd`` text to a date; an impossible date raises (ANSI)."""
    return F.to_date(F.nullif(_col(c), F.lit("")), "yyyyMMdd")


def guarded_code(c, type_name: str = "smallint") -> Column:
    """Unsigned digits that fit ``type_name``; anything else (``-1``, `` 4``, ``''``) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast(type_name))


def guarded_signed_int(c, type_name: str = "int") -> Column:
    """An optional ``-`` then ASCII digits, fitting ``type_name``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast(type_name))


def guarded_yyyymmdd(c) -> Column:
    """Exactly eight digits forming a real calendar date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
