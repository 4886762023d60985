"""Deal documents into groups of bounded size for work that needs many texts at once."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(docs: DataFrame, group_bytes: int) -> int:
    """Groups that ``docs`` (text) need to hold about ``group_bytes`` of text each."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, math.ceil(size / group_bytes))


def group_number(groups: int) -> F.Column:
    """The group of a document.  Copies of a text are spread, with or without ids."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))


def joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """The arrays that a binary column holds, one after the other."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def cut_by(numbers: np.ndarray, *columns: np.ndarray) -> list[tuple[int, list[bytes]]]:
    """For each number the rows of ``columns`` that have it, as bytes and in their given order."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    bounds = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True]) if len(numbers) else np.zeros(1, np.int64)
    columns = [c[order] for c in columns]
    return [(int(numbers[a]), [c[a:b].tobytes() for c in columns]) for a, b in zip(bounds[:-1], bounds[1:])]


def to_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table; ``schema`` is like ``name long, name binary``."""
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})
