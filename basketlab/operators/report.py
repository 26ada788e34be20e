"""Presentation of itemsets: levels, result order, text form and the report.

The report has two sections, ``Candidates:`` and ``Frequent Itemsets:``. Each
is its heading line, then, per size k ascending, one line holding every
itemset of that size in element-wise order, written ``('a', 'b')`` and joined
by bare commas, then an empty line. An empty section is its heading alone.
A level line holds a whole level, so the report suits results of moderate
size; the itemset tables are the lossless output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions.itemsets import render_itemset
from basketlab.operators.mining import ITEMSET
from basketlab.operators.ordering import number_rows
from basketlab.sources.pair_lines import read_lines
from basketlab.sources.published import current_folder, publish

CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"


def group_by_size(itemsets: DataFrame) -> DataFrame:
    """``(k, itemsets, n)``: one sorted list of itemsets per size."""
    return (itemsets.groupBy(F.col("k").cast("long").alias("k"))
            .agg(F.array_sort(F.collect_list(ITEMSET)).alias("itemsets"))
            .select("k", "itemsets", F.size("itemsets").cast("long").alias("n")))


def flatten_levels(levels: DataFrame) -> DataFrame:
    """Back from ``(k, itemsets)`` to one row per itemset, with its position in the level."""
    return levels.select("k", F.posexplode("itemsets").alias("index_in_level", ITEMSET))


def in_result_order(itemsets: DataFrame) -> DataFrame:
    """Add ``position``: 1-based place by k, then element by element."""
    return number_rows(itemsets, ["k", ITEMSET], name="position", start=1)


def with_rendering(itemsets: DataFrame, name: str = "rendered") -> DataFrame:
    """Add the itemset's text form."""
    return itemsets.withColumn(name, render_itemset(ITEMSET))


def _section(levels: DataFrame, section: int) -> DataFrame:
    body = levels.select(
        F.lit(section).alias("_section"), F.col("k").cast("long").alias("_k"),
        F.array_join(F.transform("itemsets", lambda s: render_itemset(s)), ",").alias("line"))
    lines = body.withColumn("_sub", F.lit(1))
    blanks = body.select("_section", "_k", F.lit(2).alias("_sub"), F.lit("").alias("line"))
    return lines.unionByName(blanks)


def report_lines(spark: SparkSession, candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the two-section report, numbered from 1.

    The table has two heading rows plus two rows per level, so it is small
    whatever the data size; only the level lines themselves can be long.
    """
    schema = T.StructType([T.StructField("_section", T.IntegerType()),
                           T.StructField("_k", T.LongType()),
                           T.StructField("_sub", T.IntegerType()),
                           T.StructField("line", T.StringType())])
    headings = spark.createDataFrame(
        [(0, 0, 0, CANDIDATES_HEADING), (1, 0, 0, FREQUENT_HEADING)], schema)
    parts = [headings, _section(group_by_size(candidates), 0), _section(group_by_size(frequent), 1)]
    rows = reduce(DataFrame.unionByName, [p.select("_section", "_k", "_sub", "line") for p in parts])
    order = Window.orderBy("_section", "_k", "_sub")
    return rows.select(F.row_number().over(order).cast("long").alias("line_no"), "line")


def write_report(lines: DataFrame, path: str) -> str:
    """Publish the report below ``path`` as one text file; returns the folder that holds it."""
    ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    return publish(ordered, path, "text", lineSep="\n")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report below ``path`` back as ``(line_no, line)``."""
    return read_lines(spark, current_folder(spark, path)).select("line_no", F.col("value").alias("line"))
