-- Deals whose unit price lies beyond 1.5 interquartile ranges from their district's quartiles.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
k AS (
    SELECT d.serial_no, d.file_path, c.city_name AS city, d.district, CAST(d.unit_price_ntd_m2 AS BIGINT) AS unit_price
    FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE regexp_full_match(d.unit_price_ntd_m2, '[0-9]+') AND TRY_CAST(d.unit_price_ntd_m2 AS HUGEINT) > 0
),
q AS (
    SELECT city, district, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
    FROM k GROUP BY city, district
)
SELECT k.serial_no, k.file_path, k.city, k.district, k.unit_price, q.q1, q.q3
FROM k JOIN q ON k.city IS NOT DISTINCT FROM q.city AND k.district IS NOT DISTINCT FROM q.district
WHERE k.unit_price < q.q1 - 1.5 * (q.q3 - q.q1) OR k.unit_price > q.q3 + 1.5 * (q.q3 - q.q1)
