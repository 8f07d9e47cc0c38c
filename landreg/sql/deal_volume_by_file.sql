-- Rows, distinct serials, summed prices and unreadable prices per period, city and file kind.
WITH k AS (
    SELECT regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1) AS period, split_part(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '_', 1) AS code,
        right(regexp_replace(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '\.csv$', ''), 1) AS kind,
        serial_no,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS DECIMAL(38,0)) END AS price
    FROM deal_rows
)
SELECT period, c.city_name AS city, kind, count(*) AS n_rows, count(DISTINCT serial_no) AS n_serials,
    CAST(coalesce(sum(price), 0) AS DECIMAL(38,0)) AS total_ntd, count(*) FILTER (WHERE price IS NULL) AS n_bad_price
FROM k LEFT JOIN city_codes c ON c.city_code = k.code
GROUP BY period, c.city_name, kind
