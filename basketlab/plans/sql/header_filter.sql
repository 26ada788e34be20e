-- Every exported line except exact header lines, with one final carriage return removed.
WITH t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t)
SELECT file_name, line_no, v AS value FROM c WHERE NOT is_header
