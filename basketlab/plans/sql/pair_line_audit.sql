-- Per exported file: lines, headers, malformed lines, pairs and distinct pairs.
WITH t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_headers,
       count(*) FILTER (WHERE NOT is_header AND commas <> 1) AS n_malformed,
       count(*) FILTER (WHERE NOT is_header AND commas = 1) AS n_pairs,
       count(DISTINCT CASE WHEN NOT is_header AND commas = 1 THEN [split_part(v, ',', 1), split_part(v, ',', 2)] END) AS n_distinct_pairs
FROM c GROUP BY file_name
