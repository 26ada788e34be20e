-- Per non-header line: number of comma-separated fields and the first two fields.
WITH t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t)
SELECT file_name, line_no, CAST(commas + 1 AS BIGINT) AS n_fields, split_part(v, ',', 1) AS field_1,
       CASE WHEN commas >= 1 THEN split_part(v, ',', 2) END AS field_2
FROM c WHERE NOT is_header
