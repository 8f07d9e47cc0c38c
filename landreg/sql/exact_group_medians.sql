-- Median unit and total prices of the market, of each city and of each building type in a city.
WITH d AS (
    SELECT city_name AS city, building_type, CAST(unit_price_ntd_m2 AS BIGINT) AS unit_price, CAST(total_price_ntd AS BIGINT) AS total_price
    FROM (SELECT DISTINCT * FROM deal_rows)
    LEFT JOIN city_codes ON city_code = split_part(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE regexp_full_match(unit_price_ntd_m2, '[0-9]+') AND regexp_full_match(total_price_ntd, '[0-9]+')
        AND TRY_CAST(unit_price_ntd_m2 AS BIGINT) > 0 AND TRY_CAST(total_price_ntd AS BIGINT) > 0
)
SELECT CASE WHEN grouping(city) = 1 THEN 'market' WHEN grouping(building_type) = 1 THEN 'city' ELSE 'type' END AS level, city, building_type,
    count(*) AS n, CAST(quantile_cont(unit_price, 0.5) AS DOUBLE) AS median_unit_price, CAST(quantile_cont(total_price, 0.5) AS DOUBLE) AS median_total_price
FROM d GROUP BY GROUPING SETS ((), (city), (city, building_type))
HAVING count(*) > 0
