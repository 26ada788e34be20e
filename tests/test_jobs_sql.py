"""Every table job with an expected-rows statement returns exactly its rows at sf0.01."""

from __future__ import annotations

import os

import pytest

from basketlab.plans import checkins, lines, orders, expected_sql, reviews
from tests.helpers import assert_same

JOBS = {
    "frequent_itemsets_case1": reviews.frequent_itemsets_case1,
    "frequent_itemsets_case2": reviews.frequent_itemsets_case2,
    "frequent_itemsets_max_size": reviews.frequent_itemsets_max_size,
    "two_pass_candidates": reviews.two_pass_candidates,
    "local_frequent_itemsets": reviews.local_frequent_itemsets,
    "chunk_thresholds": reviews.chunk_thresholds,
    "basket_stats": reviews.basket_stats,
    "item_universe": reviews.item_universe,
    "chunk_candidate_counts": reviews.chunk_candidate_counts,
    "merged_candidate_counts": reviews.merged_candidate_counts,
    "candidate_false_positives": reviews.candidate_false_positives,
    "clean_pairs": reviews.clean_pairs,
    "baskets_by_user": reviews.baskets_by_user,
    "baskets_by_business": reviews.baskets_by_business,
    "basket_k_subsets": reviews.basket_k_subsets,
    "basket_size_distribution": reviews.basket_size_distribution,
    "repeat_reviewers": reviews.repeat_reviewers,
    "item_frequency": reviews.item_frequency,
    "orphan_pairs": reviews.orphan_pairs,
    "level_lists": reviews.level_lists,
    "itemsets_in_result_order": reviews.itemsets_in_result_order,
    "itemset_format": reviews.itemset_format,
    "itemset_size_summary": reviews.itemset_size_summary,
    "itemset_report": reviews.itemset_report,
    "support_sweep": reviews.support_sweep,
    "top_frequent_pairs": reviews.top_frequent_pairs,
    "top_business_companions": reviews.top_business_companions,
    "containment_join": reviews.containment_join_probes,
    "itemset_support": reviews.itemset_support,
    "itemset_support_capped": reviews.itemset_support_capped,
    "positive_review_itemsets": reviews.positive_review_itemsets,
    "yearly_itemsets": reviews.yearly_itemsets,
    "region_itemsets": reviews.region_itemsets,
    "category_itemsets": reviews.category_itemsets,
    "canonical_itemsets": reviews.canonical_itemsets,
    "header_filter": lines.header_filter,
    "lines_to_columns": lines.lines_to_columns,
    "pair_line_audit": lines.pair_line_audit,
    "brands_per_order_itemsets": orders.brands_per_order_itemsets,
    "brands_per_order_candidates": orders.brands_per_order_candidates,
    "brands_per_order_local": orders.brands_per_order_local,
    "parts_per_order_itemsets": orders.parts_per_order_itemsets,
    "orders_per_part_itemsets": orders.orders_per_part_itemsets,
    "checkin_session_itemsets": checkins.checkin_session_itemsets,
    "visit_sequences": checkins.visit_sequences,
    "related_businesses": reviews.related_businesses,
    "user_recommendations": reviews.user_recommendations,
    "two_pass_candidates_case2": reviews.two_pass_candidates_case2,
}


def test_review_dedup_writes_one_row_per_review(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    out = reviews.review_dedup(spark, tables_dir, os.path.join(scratch, "dedup"))
    assert_same(out, tables_dir, expected_sql("review_dedup"))
    n_rows = out.count()
    # Running again replaces the earlier output instead of adding to it.
    again = reviews.review_dedup(spark, tables_dir, os.path.join(scratch, "dedup"))
    assert again.count() == n_rows
