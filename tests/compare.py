"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float("{:.9g}".format(v))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = as_bag(actual), as_bag(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError("{}: {} rows vs {} expected; missing {} extra {}".format(
            label, sum(a.values()), sum(e.values()), missing, extra))
