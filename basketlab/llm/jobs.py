"""Named jobs on a folder of corpus tables: one per operator, over whole tables and texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.llm import (byte_bpe, decontaminate, fingerprints, language_id, line_dedup, mixing, near_duplicates,
                           phrases, quality, repeats, token_counts, url_filter)
from basketlab.sources.tables import table

TOKEN_LIMIT = 512
GOOD_FROM = 0.3


def _part(of: int):
    """Number of the part that a document falls into when the corpus is split in ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by models fitted on two thirds of the corpus."""
    docs = table(spark, sf_dir, "documents")
    held = _part(3) == 1
    model = language_id.fit(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"),
                        language_id.predict(model, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trips(table(spark, sf_dir, "documents"), path)


URL_RULES = [
    url_filter.Rule("com", "/", True),
    url_filter.Rule("example.com", "/en/", False),
    url_filter.Rule("www.example.com", "/en/", True),
    url_filter.Rule("net", "/es/", False),
    url_filter.Rule("net", "/fr/", False),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    The pages that a rule decides are the labelled URLs from which the verdict on all
    others is learned.
    """
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    url = F.col("url")
    known = pages.select(url_filter.host(url).alias("host"), url_filter.path(url).alias("path"))
    rule = url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES)
    allow = {r.name: r.allow for r in URL_RULES}
    known = known.withColumn("allow", F.create_map(*[F.lit(x) for kv in allow.items() for x in kv])[rule])
    judged = url_filter.judge(pages, URL_RULES, url_filter.fit(known))
    return judged.select("page_id", "host", "path", "rule", "verdict", "allow_score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model fitted on four fifths of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held = _part(5) == 0
    model = quality.fit(docs, labels.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality.score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike these and neighbours are."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    pairs = fingerprints.with_next(docs, "doc_id", ["text", "fingerprint"])
    pairs = pairs.withColumn("edited", fingerprints.edited(F.col("text"), F.col("next_text")))
    pairs = pairs.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the benchmark is in every document, and whether that makes it unfit for training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_overlaps(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontaminate.contaminated(F.col("found")).alias("contaminated"))


def line_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of every document repeat an earlier line, and a digest of the text without them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = line_dedup.deduplicate(docs)
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats an earlier passage, and a digest of what is left."""
    kept = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    size = F.col("n_bytes")
    return kept.select("doc_id", "n_bytes", (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


MIX_WEIGHTS = (3, 1, 2)  # of the sources in code-point order, over and over
MIX_SHARE = 1.5  # words of the mix for each word of the corpus


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a mix of one and a half times the corpus takes, with sources at set weights."""
    docs = table(spark, sf_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, MIX_WEIGHTS)), place % len(MIX_WEIGHTS))
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    return mixing.mix(docs, weights, MIX_SHARE).drop("source")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine(table(spark, sf_dir, "documents"))
