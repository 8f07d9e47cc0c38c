-- Deals registered two or more quarters after their transaction.
WITH d AS (SELECT DISTINCT file_path, serial_no, roc_date FROM deal_rows),
l AS (
    SELECT file_path, serial_no, roc_date, CAST((CAST(split_part(regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1), 'S', 1) AS BIGINT) * 4 + CAST(split_part(regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1), 'S', 2) AS BIGINT))
        - ((CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) * 4 + (TRY_CAST(substring(roc_date, length(roc_date) - 3, 2) AS INTEGER) - 1) // 3 + 1) AS INTEGER) AS lag_quarters
    FROM d WHERE (CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) IS NOT NULL AND length(roc_date) > 4 AND regexp_full_match(substring(roc_date, length(roc_date) - 3, 2), '[0-9]{2}') AND CAST(substring(roc_date, length(roc_date) - 3, 2) AS INTEGER) BETWEEN 1 AND 12
)
SELECT * FROM l WHERE lag_quarters >= 2
