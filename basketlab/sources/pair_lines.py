"""Exported ``user_id,business_id`` text files, as numbered lines and typed pairs.

Reading: every file below a folder is read as text split on LF only, so a
carriage return inside a line is kept. Line numbers are recovered without
reading any file in one task: within one file split, rows come out in file
order, so a row's place is its sequence number minus the split's first one,
plus the number of lines in the earlier splits of the same file (a running
sum over the small table of splits).

Parsing: one final carriage return is removed. A line equal to the header is
dropped wherever it occurs (the comparison is exact). A well-formed line holds
exactly one comma; its untrimmed sides are ``user_id`` and ``business_id``,
possibly empty. Fields are never unquoted: a double quote is an ordinary
character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER = "user_id,business_id"

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _plain_path(path: str) -> str:
    """A path without scheme and authority, with single slashes and no trailing one."""
    bare = _SCHEME.sub("", path)
    bare = re.sub(r"/+", "/", bare)
    return bare.rstrip("/") or "/"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of every file below ``folder``.

    ``file_name`` is the file's path relative to ``folder``; ``line_no``
    counts from 1 within the file; ``value`` is the line without its LF.
    """
    root = _plain_path(folder) + "/"
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
           .select("value",
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["_path", "_block"])
    plain = F.regexp_replace(F.col("_path"), _SCHEME.pattern, "")
    plain = F.regexp_replace(plain, "/+", "/")
    relative = F.substring(plain, len(root) + 1, 1 << 30)
    return numbered.select(
        relative.alias("file_name"),
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long").alias("line_no"),
        "value")


def strip_final_cr(value: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(value, "\r\\z", "")


def comma_count(value: Column) -> Column:
    return (F.length(value) - F.length(F.regexp_replace(value, ",", ""))).cast("long")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (CR removed), ``is_header``, ``well_formed`` and ``reason``.

    ``reason`` is null for headers and well-formed lines, 'blank' for lines
    that are empty or only white space, and 'fields' for any other line
    without exactly one comma.
    """
    text = strip_final_cr(F.col("value"))
    out = lines.withColumn("text", text)
    is_header = F.col("text") == F.lit(HEADER)
    well_formed = comma_count(F.col("text")) == 1
    blank = F.col("text").rlike(r"(?U)^\s*$")
    reason = (F.when(is_header | well_formed, F.lit(None).cast("string"))
              .when(blank, F.lit("blank")).otherwise(F.lit("fields")))
    return (out.withColumn("is_header", is_header)
            .withColumn("well_formed", ~is_header & well_formed)
            .withColumn("reason", reason))


def without_headers(lines: DataFrame) -> DataFrame:
    """Lines whose CR-stripped text differs from the header; ``value`` is that text."""
    text = strip_final_cr(F.col("value"))
    return lines.where(text != F.lit(HEADER)).withColumn("value", text)


def split_fields(lines: DataFrame) -> DataFrame:
    """Per non-header line: ``n_fields`` and the first two comma-separated fields."""
    body = without_headers(lines)
    fields = F.split(F.col("value"), ",", -1)
    n_fields = (comma_count(F.col("value")) + 1).cast("long")
    return body.select("file_name", "line_no", n_fields.alias("n_fields"),
                       F.get(fields, 0).alias("field_1"),
                       F.when(n_fields > 1, F.get(fields, 1)).alias("field_2"))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, user_id, business_id)`` for every well-formed line."""
    classified = classify_lines(lines).where("well_formed")
    return classified.select(
        "file_name", "line_no",
        F.substring_index("text", ",", 1).alias("user_id"),
        F.substring_index("text", ",", -1).alias("business_id"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value, reason)`` for every non-header line that is not well-formed."""
    classified = classify_lines(lines).where(F.col("reason").isNotNull())
    return classified.select("file_name", "line_no", F.col("text").alias("value"), "reason")


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, malformed lines, pairs and distinct pairs."""
    classified = classify_lines(lines)
    pair = F.when(F.col("well_formed"),
                  F.struct(F.substring_index("text", ",", 1).alias("u"),
                           F.substring_index("text", ",", -1).alias("b")))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if("is_header").cast("long").alias("n_headers"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("n_malformed"),
        F.count_if("well_formed").cast("long").alias("n_pairs"),
        F.count_distinct(pair).cast("long").alias("n_distinct_pairs"))
