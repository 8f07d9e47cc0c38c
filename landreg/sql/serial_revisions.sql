-- Serial numbers with two or more distinct versions, with period and price span.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
k AS (
    SELECT serial_no, file_path, regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1) AS period,
        CAST(split_part(regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1), 'S', 1) AS INTEGER) * 4 + CAST(split_part(regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1), 'S', 2) AS INTEGER) AS q,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS BIGINT) END AS price
    FROM d
)
SELECT serial_no, count(*) AS n_versions, count(DISTINCT file_path) AS n_files,
    arg_min(period, q) AS first_period, arg_max(period, q) AS last_period, min(price) AS min_price, max(price) AS max_price
FROM k GROUP BY serial_no HAVING count(*) >= 2
