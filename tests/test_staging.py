"""CSV staging keeps values exactly, refuses mismatched headers and reconciles row counts.

The files written here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from subscope.sources import staging


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_stage_keeps_null_empty_and_spaces(spark):
    d = tempfile.mkdtemp(prefix="stage-test-")
    a, b = os.path.join(d, "members_v3.csv"), os.path.join(d, "members_more.csv")
    _write(a, 'msno,bd,gender\nx, 30 ,""\ny,,male\nz,"q""uote",\n')
    _write(b, 'msno,bd,gender\nw,é,female\n')
    report = staging.stage_exports(spark, {"raw_members": [a, b]}, os.path.join(d, "out"))
    assert {r["source_file"]: (r["file_rows"], r["staged_rows"]) for r in report.collect()} == {
        "members_v3.csv": (3, 3), "members_more.csv": (1, 1)}
    staged = {r["msno"]: r for r in spark.read.parquet(os.path.join(d, "out", "raw_members")).collect()}
    assert staged["x"]["bd"] == " 30 " and staged["x"]["gender"] == ""
    assert staged["y"]["bd"] is None and staged["z"]["bd"] == 'q"uote' and staged["z"]["gender"] is None
    assert staged["w"]["bd"] == "é" and staged["w"]["_source_file"] == "members_more.csv"


def test_reordered_headers_are_refused(spark):
    d = tempfile.mkdtemp(prefix="stage-test-")
    a, b = os.path.join(d, "train.csv"), os.path.join(d, "train_v2.csv")
    _write(a, "msno,is_churn\nx,1\n")
    _write(b, "is_churn,msno\n0,y\n")
    with pytest.raises(staging.HeaderMismatch):
        staging.stage_csv(spark, [a, b])


def test_missing_file_is_an_error(spark):
    with pytest.raises(Exception):
        staging.stage_csv(spark, [os.path.join(tempfile.mkdtemp(), "absent.csv")])
