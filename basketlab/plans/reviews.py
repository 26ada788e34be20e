"""Market-basket jobs over the review log.

Every job reads ``<tables_dir>/reviews.parquet`` (and, where stated, the user
and business tables) and returns a DataFrame. Pairs are review rows with both
ids non-null, compared exactly as stored; a repeated user-business pair
counts once. Case 1 baskets are users holding businesses; case 2 baskets are
businesses holding users.

Default supports follow the basket count N: case 1 uses max(5, ceil(N/1000)),
case 2 uses max(5, ceil(N/100)). Chunked (two-pass) jobs split user baskets
into two chunks by the basket's rank in code-point order of its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.itemsets import canonical_itemset, fraction_support, support_for
from basketlab.functions.time import utc_year
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import report as R
from basketlab.operators.recommend import implied_items, related_items
from basketlab.operators.support import array_k_subsets, containment_join, count_support
from basketlab.session import materialize, scratch_path
from basketlab.sources.tables import table

USER_DIVISOR = 1000
BUSINESS_DIVISOR = 100
NUM_CHUNKS = 2
CHUNK_CHOICES = (1, 2, 4, 8)
PROBE_ITEMS = 8
TOP_PAIRS = 100
RELATED, RELATED_USERS = 10, 5  # businesses listed for each, and users that make two related
SWEEP_FRACTIONS = (0.004, 0.002, 0.001)


# ---------------------------------------------------------------- inputs

def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reviews")


def review_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(user_id, business_id)`` with both ids non-null."""
    return (reviews(spark, tables_dir).select("user_id", "business_id")
            .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .distinct())


def user_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case 1: ``(basket_id = user_id, item = business_id)``."""
    return B.basket_pairs(reviews(spark, tables_dir), "user_id", "business_id")


def business_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case 2: ``(basket_id = business_id, item = user_id)``."""
    return B.basket_pairs(reviews(spark, tables_dir), "business_id", "user_id")


def _stored_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the pairs once (they feed several passes) and count baskets."""
    stored = materialize(pairs)
    n = stored.select(B.BASKET).distinct().count()
    return stored, n


def _itemset_cols(df: DataFrame) -> DataFrame:
    return df.select(M.ITEMSET, F.col("k").cast("long").alias("k"),
                     F.col(M.SUPPORT).cast("long").alias(M.SUPPORT))


def _case1(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    return pairs, support_for(n, USER_DIVISOR)


def _case1_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, s = _case1(spark, tables_dir)
    return materialize(_itemset_cols(M.frequent_itemsets(pairs, s)))


def _case1_chunked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    pairs, s = _case1(spark, tables_dir)
    return materialize(B.chunk_by_rank(pairs, NUM_CHUNKS)), s


# ---------------------------------------------------------------- baskets

def clean_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null pairs with ``n_reviews``, their distinct review ids."""
    rows = reviews(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    return rows.groupBy("user_id", "business_id").agg(
        F.countDistinct("review_id").cast("long").alias("n_reviews"))


def baskets_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case 1 baskets: each user's distinct businesses, sorted, and their number."""
    return B.basket_arrays(user_basket_pairs(spark, tables_dir), "user_id")


def baskets_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case 2 baskets: each business's distinct users, sorted, and their number."""
    return B.basket_arrays(business_basket_pairs(spark, tables_dir), "business_id")


def basket_k_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct businesses inside each user's basket."""
    subsets = B.pair_subsets(user_basket_pairs(spark, tables_dir))
    return subsets.select(F.col(B.BASKET).alias("user_id"), "item_a", "item_b")


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many user baskets have each size."""
    sizes = B.basket_sizes(user_basket_pairs(spark, tables_dir))
    return sizes.groupBy("n_items").agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))


def repeat_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs reviewed at least twice (distinct review ids), with first and last time."""
    rows = reviews(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    per_pair = rows.groupBy("user_id", "business_id").agg(
        F.countDistinct("review_id").cast("long").alias("n_reviews"),
        F.min("review_ts").alias("first_ts"), F.max("review_ts").alias("last_ts"))
    return per_pair.where(F.col("n_reviews") >= 2)


def item_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support of every business over user baskets, with its competition rank.

    rank = 1 + the number of businesses with strictly higher support. It is
    computed from the histogram of support values, whose size is bounded by
    the number of distinct supports, instead of a global window over items.
    """
    pairs = user_basket_pairs(spark, tables_dir)
    support = materialize(pairs.groupBy(B.ITEM).agg(F.count(F.lit(1)).cast("long").alias("support")))
    histogram = support.groupBy("support").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("support").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("support", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1)
                             .cast("long").alias("rank"))
    return support.join(ranks, "support").select(
        F.col(B.ITEM).alias("business_id"), "support", "rank")


def orphan_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose user or business is missing from the user or business table."""
    rows = reviews(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    counted = rows.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    users = table(spark, tables_dir, "users").select("user_id", F.lit(True).alias("_user_known"))
    businesses = table(spark, tables_dir, "businesses").select(
        "business_id", F.lit(True).alias("_business_known"))
    matched = counted.join(users, "user_id", "left").join(businesses, "business_id", "left")
    no_user = F.col("_user_known").isNull()
    no_business = F.col("_business_known").isNull()
    missing = (F.when(no_user & no_business, "both").when(no_user, "user")
               .when(no_business, "business"))
    return matched.where(no_user | no_business).select(
        "user_id", "business_id", missing.alias("missing"), "n_rows")


def review_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per review id, written to ``out_dir`` (replacing earlier output).

    Rows sharing a review id are exact copies, so any one may be kept.
    """
    out = out_dir or scratch_path(spark, "review_dedup")
    reviews(spark, tables_dir).dropDuplicates(["review_id"]) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- chunks

def chunk_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk of user baskets: basket count and scaled threshold."""
    chunked, s = _case1_chunked(spark, tables_dir)
    return B.chunk_thresholds(chunked, s)


def basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk of user baskets: count, largest basket, and overall count."""
    chunked, _ = _case1_chunked(spark, tables_dir)
    return B.basket_stats(chunked)


def item_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct businesses per chunk of user baskets."""
    chunked, _ = _case1_chunked(spark, tables_dir)
    return B.item_universe(chunked)


# ---------------------------------------------------------------- mining

def frequent_itemsets_case1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of businesses reviewed together by at least s users (exact supports)."""
    return _case1_frequent(spark, tables_dir)


def frequent_itemsets_case2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of users who reviewed at least s of the same businesses."""
    pairs, n = _stored_pairs(business_basket_pairs(spark, tables_dir))
    return _itemset_cols(M.frequent_itemsets(pairs, support_for(n, BUSINESS_DIVISOR)))


def frequent_itemsets_max_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of at most three businesses at the low support max(5, ceil(N/5000))."""
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    return _itemset_cols(M.frequent_itemsets(pairs, support_for(n, 5000), max_size=3))


def local_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk, itemsets reaching the chunk's scaled threshold, with exact local counts."""
    chunked, s = _case1_chunked(spark, tables_dir)
    return M.local_frequent_itemsets(chunked, s).select(
        F.col(B.CHUNK).cast("long").alias(B.CHUNK), M.ITEMSET, "k", "local_support")


def two_pass_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 1 on user baskets: itemsets locally frequent in either chunk."""
    chunked, s = _case1_chunked(spark, tables_dir)
    return M.candidate_itemsets(chunked, s)


def two_pass_candidates_case2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 1 on business baskets of users, two chunks by business rank."""
    pairs, n = _stored_pairs(business_basket_pairs(spark, tables_dir))
    chunked = materialize(B.chunk_by_rank(pairs, NUM_CHUNKS))
    return M.candidate_itemsets(chunked, support_for(n, BUSINESS_DIVISOR))


def _candidate_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    chunked, s = _case1_chunked(spark, tables_dir)
    return materialize(M.chunk_candidate_counts(chunked, s)), s


def chunk_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 2 per chunk: every candidate's count in every chunk, zeros included."""
    counts, _ = _candidate_counts(spark, tables_dir)
    return counts


def merged_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 2: each candidate's exact total support and whether it is frequent."""
    counts, s = _candidate_counts(spark, tables_dir)
    return M.merge_counts(counts, s)


def candidate_false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates the second pass rejects, with their true support."""
    counts, s = _candidate_counts(spark, tables_dir)
    merged = M.merge_counts(counts, s)
    return merged.where(~F.col("frequent")).select(M.ITEMSET, "k", M.SUPPORT)


def frequent_itemsets_case2_two_pass(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent itemsets of business baskets by the two-pass method, checked against one search.

    The candidates are written to ``out_dir``. Any difference raises ``ValueError``.
    """
    pairs, n = _stored_pairs(business_basket_pairs(spark, tables_dir))
    s = support_for(n, BUSINESS_DIVISOR)
    candidates, frequent = M.son_frequent_itemsets(materialize(B.chunk_by_rank(pairs, NUM_CHUNKS)), s)
    candidates.write.mode("overwrite").parquet(out_dir or scratch_path(spark, "two_pass_candidates"))
    frequent, whole = _itemset_cols(frequent), materialize(_itemset_cols(M.frequent_itemsets(pairs, s)))
    if not (frequent.exceptAll(whole).isEmpty() and whole.exceptAll(frequent).isEmpty()):
        raise ValueError("the two-pass method and the search over all baskets disagree")
    return frequent


def two_pass_candidates_by_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates and false positives of user baskets for 1, 2, 4 and 8 hash chunks."""
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    s = support_for(n, 200, 32)
    rows = []
    for chunks in CHUNK_CHOICES:
        totals = M.merge_counts(M.candidate_counts(B.chunk_by_hash(pairs, chunks), s), s)
        rows.append(totals.agg(F.lit(chunks).cast("long").alias("n_chunks"), F.count(F.lit(1)).alias("n_candidates"),
                               F.count_if(~F.col("frequent")).alias("n_false_positives")))
    return reduce(DataFrame.unionByName, rows)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who reviewed these businesses also reviewed that one, in at least half of the cases."""
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    found = materialize(_itemset_cols(M.frequent_itemsets(pairs, support_for(n, USER_DIVISOR))))
    return M.association_rules(found, n)


def closed_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of user baskets that no larger one with the same support contains."""
    return M.closed_itemsets(_case1_frequent(spark, tables_dir))


def related_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every business the ten others whose reviewers overlap most with its own."""
    found = related_items(materialize(user_basket_pairs(spark, tables_dir)), RELATED_USERS, RELATED)
    return found.select(F.col(B.ITEM).alias("business_id"), "position", F.col("related").alias("related_id"), "shared", "similarity")


def user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses that a user's reviews imply and that the user hasn't reviewed yet."""
    pairs, s = _case1(spark, tables_dir)
    return implied_items(pairs, s).select(F.col(B.BASKET).alias("user_id"), F.col(B.ITEM).alias("business_id"), "confidence")


# ---------------------------------------------------------------- presentation

def level_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of user baskets grouped into one sorted list per size."""
    return R.group_by_size(_case1_frequent(spark, tables_dir))


def itemsets_in_result_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets numbered in result order (by k, then element-wise)."""
    return R.in_result_order(_case1_frequent(spark, tables_dir)).select(
        M.ITEMSET, "k", M.SUPPORT, "position")


def itemset_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets with their report text form."""
    return R.with_rendering(_case1_frequent(spark, tables_dir)).select(M.ITEMSET, "rendered")


def itemset_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size: number of frequent itemsets and the sum of their supports."""
    frequent = _case1_frequent(spark, tables_dir)
    return frequent.groupBy("k").agg(F.count(F.lit(1)).cast("long").alias("n_itemsets"),
                                     F.sum(M.SUPPORT).cast("long").alias("support_sum"))


def itemset_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the two-section report for user baskets; return its lines as read back."""
    chunked, s = _case1_chunked(spark, tables_dir)
    candidates, frequent = M.son_frequent_itemsets(chunked, s)
    out = out_dir or scratch_path(spark, "itemset_report")
    R.write_report(R.report_lines(spark, candidates, frequent), out)
    return R.read_report(spark, out)


def support_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and depth of frequent itemsets at support fractions 0.4%, 0.2%, 0.1%.

    One search at the lowest support answers every fraction, since raising
    the support only removes itemsets.
    """
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    supports = [(f, fraction_support(n, f)) for f in SWEEP_FRACTIONS]
    found = M.frequent_itemsets(pairs, min(s for _, s in supports))

    def at(f: float, s: int) -> Column:
        held = F.col(M.SUPPORT) >= s
        return F.struct(F.lit(f).cast("double").alias("f"), F.lit(s).cast("long").alias("support"),
                        F.count_if(held).alias("n_itemsets"),
                        F.coalesce(F.max(F.when(held, F.col("k"))), F.lit(0)).cast("long").alias("max_k"))

    return found.agg(F.array(*[at(f, s) for f, s in supports]).alias("_all")).select(F.inline("_all"))


def top_frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 business pairs held together by the most user baskets.

    Exact without counting every pair: pairs are mined at a threshold that is
    lowered until at least 100 pairs reach it. Any pair below that threshold
    is below all of those pairs, so it cannot be in the top 100.
    """
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    threshold = max(2, support_for(n, USER_DIVISOR))
    while True:
        found = materialize(M.frequent_itemsets(pairs, threshold, max_size=2).where("k = 2"))
        if threshold == 1 or found.count() >= TOP_PAIRS:
            break
        threshold = max(1, threshold // 4)
    top = (found.select(F.element_at(M.ITEMSET, 1).alias("item_a"),
                        F.element_at(M.ITEMSET, 2).alias("item_b"), M.SUPPORT)
           .orderBy(F.col(M.SUPPORT).desc(), "item_a", "item_b").limit(TOP_PAIRS))
    order = Window.orderBy(F.col(M.SUPPORT).desc(), "item_a", "item_b")
    return top.select(F.row_number().over(order).cast("long").alias("position"),
                      "item_a", "item_b", M.SUPPORT)


def top_business_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets that contain the most reviewed business, with share of its support.

    Only baskets holding the anchor can hold such itemsets, so the search runs
    on that projection of the data with the global support.
    """
    pairs, n = _stored_pairs(user_basket_pairs(spark, tables_dir))
    s = support_for(n, USER_DIVISOR)
    ranked = (pairs.groupBy(B.ITEM).agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.col("_n").desc(), B.ITEM).limit(1).collect())
    if not ranked:
        return _itemset_cols(M.frequent_itemsets(pairs, s)).withColumn("share", F.lit(0.0))
    anchor, anchor_support = ranked[0][B.ITEM], int(ranked[0]["_n"])
    holders = pairs.where(F.col(B.ITEM) == F.lit(anchor)).select(B.BASKET)
    projected = pairs.join(holders, B.BASKET, "left_semi")
    found = M.frequent_itemsets(projected, s)
    return found.where(F.array_contains(M.ITEMSET, F.lit(anchor)) & (F.col("k") >= 2)).select(
        M.ITEMSET, F.col("k").cast("long").alias("k"), M.SUPPORT,
        (F.col(M.SUPPORT) / F.lit(anchor_support)).cast("double").alias("share"))


# ---------------------------------------------------------------- probes

def _probe_itemsets(pairs: DataFrame) -> DataFrame:
    """All pairs and triples of the 8 businesses with the most users (ties: lower id)."""
    top = (pairs.groupBy(B.ITEM).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), B.ITEM).limit(PROBE_ITEMS))
    listed = top.agg(F.array_sort(F.collect_list(B.ITEM)).alias("_top"))
    return (array_k_subsets(listed, "_top", 2).select(M.ITEMSET)
            .unionByName(array_k_subsets(listed, "_top", 3).select(M.ITEMSET)))


def containment_join_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each probe itemset with every user whose basket holds all its businesses."""
    pairs, _ = _stored_pairs(user_basket_pairs(spark, tables_dir))
    matches = containment_join(pairs, _probe_itemsets(pairs))
    return matches.select(M.ITEMSET, F.col(B.BASKET).alias("user_id"))


def itemset_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support of each probe itemset over user baskets, zero when absent."""
    pairs, _ = _stored_pairs(user_basket_pairs(spark, tables_dir))
    return count_support(pairs, _probe_itemsets(pairs))


def itemset_support_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe support next to the count the first pass would stop at (cap 3)."""
    pairs, _ = _stored_pairs(user_basket_pairs(spark, tables_dir))
    return count_support(pairs, _probe_itemsets(pairs), cap=3).select(
        M.ITEMSET, M.SUPPORT, "capped_support")


# ---------------------------------------------------------------- variants

def positive_review_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of businesses that the same users all rated four or five stars."""
    liked = reviews(spark, tables_dir).where(F.col("stars") >= 4)
    pairs, n = _stored_pairs(B.basket_pairs(liked, "user_id", "business_id"))
    return _itemset_cols(M.frequent_itemsets(pairs, support_for(n, USER_DIVISOR)))


def yearly_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent business sets per UTC calendar year of review, each year at its own support."""
    rows = reviews(spark, tables_dir).withColumn("year", utc_year("review_ts"))
    pairs = materialize(B.basket_pairs(rows, "user_id", "business_id", ["year"]))
    thresholds = B.group_thresholds(pairs, ["year"], USER_DIVISOR)
    found = M.frequent_itemsets(pairs, thresholds, ["year"])
    return found.select(F.col("year").cast("int").alias("year"), M.ITEMSET, "k", M.SUPPORT)


def region_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent business sets mined separately within each region."""
    located = table(spark, tables_dir, "businesses").where(F.col("region").isNotNull()) \
        .select("business_id", "region")
    rows = review_pairs(spark, tables_dir).join(located, "business_id")
    pairs = materialize(B.basket_pairs(rows, "user_id", "business_id", ["region"]))
    thresholds = B.group_thresholds(pairs, ["region"], USER_DIVISOR)
    return M.frequent_itemsets(pairs, thresholds, ["region"]).select(
        "region", M.ITEMSET, "k", M.SUPPORT)


def category_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of business categories reviewed together by the same users (support N/10)."""
    labels = table(spark, tables_dir, "businesses").select(
        "business_id", F.explode("categories").alias("category"))
    rows = review_pairs(spark, tables_dir).join(labels, "business_id")
    pairs, n = _stored_pairs(B.basket_pairs(rows, "user_id", "category"))
    return _itemset_cols(M.frequent_itemsets(pairs, support_for(n, 10)))


def canonical_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's category list as a canonical itemset (distinct, sorted) and its size."""
    listed = table(spark, tables_dir, "businesses").select(
        "business_id", canonical_itemset("categories").alias(M.ITEMSET))
    return listed.where(F.size(M.ITEMSET) > 0).select(
        "business_id", M.ITEMSET, F.size(M.ITEMSET).cast("long").alias("k"))
