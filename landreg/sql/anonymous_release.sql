-- Prices of deals in their current version, under a road or else a district that at least five deals of the city and year share.
WITH k AS (
    SELECT *, CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 1) AS INTEGER) AS year,
        year * 4 + CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 2) AS INTEGER) AS q,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS BIGINT) END AS price
    FROM deal_rows
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY serial_no ORDER BY q DESC NULLS LAST, price DESC NULLS LAST, note DESC NULLS LAST,
            file_path DESC NULLS LAST, serial_no DESC NULLS LAST, district DESC NULLS LAST, deal_target DESC NULLS LAST, address DESC NULLS LAST, land_area_m2 DESC NULLS LAST, zoning DESC NULLS LAST, roc_date DESC NULLS LAST, deal_units DESC NULLS LAST, transfer_floor DESC NULLS LAST, total_floors DESC NULLS LAST, building_type DESC NULLS LAST, main_use DESC NULLS LAST, main_material DESC NULLS LAST, completed_roc DESC NULLS LAST, building_area_m2 DESC NULLS LAST, rooms DESC NULLS LAST, halls DESC NULLS LAST, baths DESC NULLS LAST, partitioned DESC NULLS LAST, managed DESC NULLS LAST, total_price_ntd DESC NULLS LAST, unit_price_ntd_m2 DESC NULLS LAST, parking_type DESC NULLS LAST, parking_area_m2 DESC NULLS LAST, parking_price_ntd DESC NULLS LAST, note DESC NULLS LAST, main_area_m2 DESC NULLS LAST, aux_area_m2 DESC NULLS LAST, balcony_area_m2 DESC NULLS LAST, elevator DESC NULLS LAST, project_name DESC NULLS LAST, unit_no DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM k
),
deals AS (
    SELECT city_name AS city, year, nullif(regexp_extract(address, '^([^0-9]+)[0-9]', 1), '') AS road, district, total_price_ntd, unit_price_ntd_m2
    FROM r LEFT JOIN city_codes ON city_code = split_part(regexp_extract(file_path, '[^/]*$'), '_', 1)
    WHERE rn = 1
),
roads AS (SELECT *, road IS NOT NULL AND count(*) OVER (PARTITION BY city, year, road) >= 5 AS common FROM deals),
districts AS (SELECT *, count(*) OVER (PARTITION BY city, year, district) AS n FROM roads WHERE NOT common)
SELECT city, year, 'road' AS level, road AS place, total_price_ntd, unit_price_ntd_m2 FROM roads WHERE common
UNION ALL
SELECT city, year, 'district', district, total_price_ntd, unit_price_ntd_m2 FROM districts WHERE n >= 5
