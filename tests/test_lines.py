"""Exported pair files: numbering, header and malformed-line rules, ingestion modes."""

from __future__ import annotations

import os

import pytest

from basketlab.plans import lines as jobs
from basketlab.sources import pair_lines as L

# Made-up export files for the test, with the odd lines exports can hold.
FILES = {
    "exports/00/pairs-00000.csv": "user_id,business_id\nu1,b1\nu2,b2\nuser_id,business_id\nu1,b2\n",
    "exports/00/pairs-00001.csv": ("user_id,business_id\r\nu3,b1\r\n   \r\n\"u4,x\",b1\r\nu5;b5\r\n"
                                   "u6,b6,extra\r\n,b7\r\nu8,\r\nUser_id,business_id\r\nu9, b9 \r\n"),
    "exports/01/pairs-00002.csv": "user_id,business_id\n\nu1,b1\nu1,b1\nonefield\na\rb,c\n",
}


def _write(root: str) -> str:
    for name, body in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))
    return root


@pytest.fixture()
def export_dir(scratch):
    return _write(os.path.join(scratch, "in"))


def _expected_lines():
    out = set()
    for name, body in FILES.items():
        for n, value in enumerate(body.split("\n")[:-1], start=1):
            out.add((name, n, value))
    return out


def test_read_lines_numbers_every_line(spark, export_dir):
    got = {(r.file_name, r.line_no, r.value) for r in L.read_lines(spark, export_dir).collect()}
    assert got == _expected_lines()


def test_read_lines_with_tiny_splits(spark, export_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        got = {(r.file_name, r.line_no, r.value) for r in L.read_lines(spark, export_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == _expected_lines()


def test_pairs_and_quarantine_cover_every_non_header_line(spark, export_dir, scratch):
    pairs = {(r.file_name, r.line_no, r.user_id, r.business_id)
             for r in jobs.pairs_text_scan(spark, export_dir).collect()}
    second = "exports/00/pairs-00001.csv"
    assert (second, 2, "u3", "b1") in pairs
    assert (second, 7, "", "b7") in pairs and (second, 8, "u8", "") in pairs
    assert (second, 10, "u9", " b9 ") in pairs
    assert ("exports/01/pairs-00002.csv", 4, "u1", "b1") in pairs  # repeated line kept
    quarantine = {(r.file_name, r.line_no, r.value, r.reason)
                  for r in jobs.ingest_pairs(spark, export_dir, os.path.join(scratch, "out")).collect()}
    assert (second, 3, "   ", "blank") in quarantine
    assert (second, 4, '"u4,x",b1', "fields") in quarantine
    assert (second, 5, "u5;b5", "fields") in quarantine
    assert (second, 6, "u6,b6,extra", "fields") in quarantine
    assert ("exports/01/pairs-00002.csv", 2, "", "blank") in quarantine
    # A header in other case is data: one comma, so a well-formed pair.
    assert (second, 9, "User_id", "business_id") in pairs
    # A carriage return inside a line is kept.
    assert ("exports/01/pairs-00002.csv", 6, "a\rb", "c") in pairs
    headers = sum(1 for _, _, v in _expected_lines() if v.rstrip("\r") == L.HEADER)
    assert len(pairs) + len(quarantine) + headers == len(_expected_lines())


def test_strict_ingestion_rejects_and_writes_nothing(spark, export_dir, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(jobs.MalformedLinesError) as err:
        jobs.ingest_pairs_strict(spark, export_dir, out)
    assert err.value.n_malformed == 6
    assert not os.path.exists(out)


def test_strict_ingestion_loads_clean_files(spark, scratch):
    root = os.path.join(scratch, "clean")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("user_id,business_id\nu1,b1\nu2,b2\n")
    loaded = jobs.ingest_pairs_strict(spark, root, os.path.join(scratch, "strict"))
    assert sorted((r.user_id, r.business_id) for r in loaded.collect()) == [("u1", "b1"), ("u2", "b2")]


def test_split_fields(spark):
    df = spark.createDataFrame([("f", 1, "a,b,c"), ("f", 2, ""), ("f", 3, "user_id,business_id\r"),
                                ("f", 4, '"x,y",z')], "file_name string, line_no long, value string")
    got = {r.line_no: (r.n_fields, r.field_1, r.field_2) for r in L.split_fields(df).collect()}
    assert got == {1: (3, "a", "b"), 2: (1, "", None), 4: (3, '"x', 'y"')}
