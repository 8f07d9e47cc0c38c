-- Distinct deals per city and registration quarter with a trailing four-quarter total.
WITH k AS (
    SELECT c.city_name AS city, regexp_extract(replace(r.file_path, '\', '/'), '([^/]*)/[^/]*$', 1) AS period, r.serial_no
    FROM deal_rows r LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(r.file_path, '\', '/'), '[^/]*$'), '_', 1)
),
g AS (
    SELECT city, period, count(DISTINCT serial_no) AS n_deals,
        CAST(split_part(period, 'S', 1) AS INTEGER) * 4 + CAST(split_part(period, 'S', 2) AS INTEGER) AS q
    FROM k GROUP BY city, period
)
SELECT a.city, a.period, a.n_deals, sum(b.n_deals) AS n_last4
FROM g a JOIN g b ON a.city IS NOT DISTINCT FROM b.city AND b.q BETWEEN a.q - 3 AND a.q
GROUP BY a.city, a.period, a.n_deals
