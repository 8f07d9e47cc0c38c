-- Median residential unit price per city and Gregorian year, with change against the previous year.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
priced AS (
    SELECT d.*, c.city_name AS city, CAST(d.unit_price_ntd_m2 AS BIGINT) AS unit_price
    FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE d.main_use = '住家用' AND regexp_full_match(d.unit_price_ntd_m2, '[0-9]+') AND TRY_CAST(d.unit_price_ntd_m2 AS HUGEINT) > 0
),
y AS (
    SELECT city, CAST((CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) + 1911 AS INTEGER) AS year, count(*) AS n,
        CAST(quantile_cont(unit_price, 0.5) AS DOUBLE) AS median_unit_price
    FROM priced WHERE (CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) IS NOT NULL GROUP BY 1, 2
)
SELECT a.city, a.year, a.n, a.median_unit_price, a.median_unit_price / b.median_unit_price - 1 AS yoy
FROM y a LEFT JOIN y b ON a.city IS NOT DISTINCT FROM b.city AND b.year = a.year - 1
