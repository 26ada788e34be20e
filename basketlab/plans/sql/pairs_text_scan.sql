-- Every well-formed exported line (exactly one comma) as an untrimmed user and business pair.
WITH t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t),
pp AS (SELECT file_name, line_no, split_part(v, ',', 1) AS user_id, split_part(v, ',', 2) AS business_id
       FROM c WHERE NOT is_header AND commas = 1)
SELECT file_name, line_no, user_id, business_id FROM pp
