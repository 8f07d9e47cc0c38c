-- Mean and median unit price of residential deals per city and district.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
priced AS (
    SELECT d.*, c.city_name AS city, CAST(d.unit_price_ntd_m2 AS BIGINT) AS unit_price
    FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE d.main_use = '住家用' AND regexp_full_match(d.unit_price_ntd_m2, '[0-9]+') AND TRY_CAST(d.unit_price_ntd_m2 AS HUGEINT) > 0
)
SELECT city, district, count(*) AS n, avg(unit_price) AS avg_unit_price,
    CAST(quantile_cont(unit_price, 0.5) AS DOUBLE) AS median_unit_price
FROM priced GROUP BY city, district
