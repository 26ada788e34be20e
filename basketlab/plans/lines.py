"""Ingestion, audit and mining of exported ``user_id,business_id`` pair files.

Table jobs read the stored lines ``<tables_dir>/review_lines.parquet``
(``file_name, line_no, value``). Folder jobs read every file below a folder as
text (see ``basketlab.sources.pair_lines``) and write their tables below an
output folder, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.itemsets import support_for
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import report as R
from basketlab.session import materialize, scratch_path
from basketlab.sources import pair_lines as L
from basketlab.sources.tables import table


class MalformedLinesError(ValueError):
    """Strict ingestion found lines that are neither headers nor pairs."""

    def __init__(self, n_malformed: int, n_pairs: int, examples: list[tuple[str, int, str]]):
        self.n_malformed, self.n_pairs = n_malformed, n_pairs
        self.examples = examples
        shown = "; ".join(f"{f}:{n}: {v!r}" for f, n, v in examples)
        super().__init__(f"{n_malformed} malformed line(s), nothing written; first: {shown}")


def _stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "review_lines").select("file_name", "line_no", "value")


# ---------------------------------------------------------------- stored lines

def header_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line except header lines, with one final CR removed."""
    return L.without_headers(_stored_lines(spark, tables_dir)).select("file_name", "line_no", "value")


def lines_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-header line: field count and the first two comma-separated fields."""
    return L.split_fields(_stored_lines(spark, tables_dir))


def pair_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: header, malformed, pair and distinct-pair counts."""
    return L.audit_files(_stored_lines(spark, tables_dir))


# ---------------------------------------------------------------- folders

def pairs_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed data lines of every file below ``folder`` as typed pairs."""
    return L.parse_pairs(L.read_lines(spark, folder))


def ingest_pairs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load pair lines: clean pairs to ``<out>/pairs``, malformed lines to ``<out>/quarantine``.

    Headers are dropped; every other line lands in exactly one of the two
    tables. Returns the quarantine as written.
    """
    out = out_dir or scratch_path(spark, "pairs_ingest")
    classified = materialize(L.classify_lines(L.read_lines(spark, folder)).where(~F.col("is_header")))
    L.parse_pairs(classified.select("file_name", "line_no", "value")) \
        .write.mode("overwrite").parquet(f"{out}/pairs")
    L.malformed_lines(classified.select("file_name", "line_no", "value")) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ingest_pairs_strict(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load pair lines in strict mode: any malformed line stops the job before writing.

    The check runs first, so a rejected load leaves earlier output untouched.
    Raises ``MalformedLinesError``; otherwise writes ``<out>/pairs`` and
    returns it.
    """
    out = out_dir or scratch_path(spark, "pairs_ingest_strict")
    lines = materialize(L.read_lines(spark, folder))
    bad = L.malformed_lines(lines)
    n_bad = bad.count()
    if n_bad:
        examples = [(r.file_name, r.line_no, r.value)
                    for r in bad.orderBy("file_name", "line_no").limit(3).collect()]
        raise MalformedLinesError(n_bad, L.parse_pairs(lines).count(), examples)
    L.parse_pairs(lines).write.mode("overwrite").parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def strict_ingest_outcome(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run strict ingestion and report the outcome as one row.

    ``status`` is 'loaded' or 'failed'; ``n_malformed`` counts the lines that
    stopped the load, ``n_pairs`` the well-formed ones, written or not.
    """
    out = out_dir or scratch_path(spark, "pairs_ingest_strict")
    try:
        loaded = ingest_pairs_strict(spark, folder, out)
        row = ("loaded", 0, loaded.count())
    except MalformedLinesError as err:
        row = ("failed", err.n_malformed, err.n_pairs)
    return spark.createDataFrame([row], "status string, n_malformed bigint, n_pairs bigint")


def _folder_pairs(spark: SparkSession, folder: str, basket_col: str, item_col: str) -> tuple[DataFrame, int]:
    pairs = materialize(B.basket_pairs(pairs_text_scan(spark, folder), basket_col, item_col))
    return pairs, pairs.select(B.BASKET).distinct().count()


def two_pass_itemsets_from_folder(spark: SparkSession, folder: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Mine user baskets of exported pairs with the two-pass method and store both tables.

    Support is max(5, ceil(N/1000)); baskets are split into two chunks by
    rank of user id. Writes ``<out>/candidates`` and ``<out>/frequent_itemsets``
    and returns the frequent itemsets as written.
    """
    out = out_dir or scratch_path(spark, "two_pass_itemsets")
    pairs, n = _folder_pairs(spark, folder, "user_id", "business_id")
    s = support_for(n, 1000)
    candidates, frequent = M.son_frequent_itemsets(materialize(B.chunk_by_rank(pairs, 2)), s)
    candidates.write.mode("overwrite").parquet(f"{out}/candidates")
    frequent.write.mode("overwrite").parquet(f"{out}/frequent_itemsets")
    return spark.read.parquet(f"{out}/frequent_itemsets")


def two_pass_report_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                                basket_col: str = "business_id", item_col: str = "user_id",
                                support: int | None = None) -> DataFrame:
    """Mine baskets of exported pairs, by default businesses of users, and write the text report.

    ``support`` is max(5, ceil(N/100)) unless it is given; two chunks by rank of
    the basket's id. Returns the report lines as read back from the written file.
    """
    out = out_dir or scratch_path(spark, "two_pass_report")
    pairs, n = _folder_pairs(spark, folder, basket_col, item_col)
    candidates, frequent = M.son_frequent_itemsets(materialize(B.chunk_by_rank(pairs, 2)), support or support_for(n, 100))
    R.write_report(R.report_lines(spark, candidates, frequent), out)
    return R.read_report(spark, out)
