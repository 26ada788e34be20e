-- Each business's distinct non-null category labels in code-point order, and their number.
SELECT business_id, itemset, CAST(len(itemset) AS BIGINT) AS k FROM (
  SELECT business_id, list_sort(list_distinct(list_filter(categories, lambda x: x IS NOT NULL))) AS itemset
  FROM businesses WHERE categories IS NOT NULL)
WHERE len(itemset) > 0
