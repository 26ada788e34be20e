-- Non-header exported lines that are not well-formed, with reason 'blank' or 'fields'.
WITH t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t)
SELECT file_name, line_no, v AS value, CASE WHEN regexp_matches(v, '^\s*$') THEN 'blank' ELSE 'fields' END AS reason
FROM c WHERE NOT is_header AND commas <> 1
