"""Month arithmetic on date columns.

Two notions of "a month an interval is active in" exist and are kept apart:

* *touched* months (revenue series): every calendar month whose days overlap
  the half-open interval ``[start, end)``;
* *stepped* months (cohorts): dates reached by adding one calendar month at a
  time to the start date, where the day is cut to the month's length and the
  cut carries forward (31 Jan, 28 Feb, 28 Mar, ...), kept while they are on or
  before ``end - 1 day``.

Both are produced as bounded arrays of month starts and exploded, so their cost
follows the number of months covered, never a join of intervals with months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date column, as a date."""
    return F.trunc(_col(c), "month")



def touched_months(start, end, first: date, last: date) -> Column:
    """Month starts in ``[first, last]`` that overlap ``[start, end)``; empty when none."""
    lo = F.greatest(month_start(start), F.lit(first))
    hi = F.least(month_start(F.date_sub(_col(end), 1)), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi, one_month())).otherwise(
        F.array().cast("array<date>"))


def stepped_months(start, end) -> Column:
    """Month starts reached by cumulative monthly steps from ``start`` up to ``end - 1 day``.

    Every month strictly before the month of ``end - 1`` is reached.  The month
    of ``end - 1`` itself is reached when the stepped day, the smallest of the
    start day and the lengths of the months stepped through, is not after the
    day of ``end - 1``.  Requires ``end > start``.
    """
    start, last_day_in = _col(start), F.date_sub(_col(end), 1)
    months = F.sequence(month_start(start), month_start(last_day_in), one_month())
    stepped_through = F.slice(months, 2, F.greatest(F.size(months) - 1, F.lit(0)))
    shortest = F.array_min(F.transform(stepped_through, lambda m: F.dayofmonth(F.last_day(m))))
    stepped_day = F.least(F.dayofmonth(start), shortest)
    keep_last = stepped_day <= F.dayofmonth(last_day_in)
    return F.when(keep_last, months).otherwise(F.slice(months, 1, F.size(months) - 1))


def whole_month_offset(later, earlier) -> Column:
    """Calendar months from ``earlier`` to ``later`` (year difference x 12 + month difference)."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
