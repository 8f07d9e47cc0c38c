-- Homes sold in ROC year 110 with the five sales of year 109 nearest in area, and their median unit price.
WITH k AS (
    SELECT *, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS period,
        CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 1) AS INTEGER) * 4
          + CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 2) AS INTEGER) AS q,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS BIGINT) END AS price
    FROM deal_rows
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY serial_no ORDER BY q DESC NULLS LAST, price DESC NULLS LAST, note DESC NULLS LAST,
            file_path DESC NULLS LAST, serial_no DESC NULLS LAST, district DESC NULLS LAST, deal_target DESC NULLS LAST, address DESC NULLS LAST, land_area_m2 DESC NULLS LAST, zoning DESC NULLS LAST, roc_date DESC NULLS LAST, deal_units DESC NULLS LAST, transfer_floor DESC NULLS LAST, total_floors DESC NULLS LAST, building_type DESC NULLS LAST, main_use DESC NULLS LAST, main_material DESC NULLS LAST, completed_roc DESC NULLS LAST, building_area_m2 DESC NULLS LAST, rooms DESC NULLS LAST, halls DESC NULLS LAST, baths DESC NULLS LAST, partitioned DESC NULLS LAST, managed DESC NULLS LAST, total_price_ntd DESC NULLS LAST, unit_price_ntd_m2 DESC NULLS LAST, parking_type DESC NULLS LAST, parking_area_m2 DESC NULLS LAST, parking_price_ntd DESC NULLS LAST, note DESC NULLS LAST, main_area_m2 DESC NULLS LAST, aux_area_m2 DESC NULLS LAST, balcony_area_m2 DESC NULLS LAST, elevator DESC NULLS LAST, project_name DESC NULLS LAST, unit_no DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM k
),
priced AS (
    SELECT r.*, city_name AS city, CAST(split_part(period, 'S', 1) AS INTEGER) AS year, CAST(unit_price_ntd_m2 AS BIGINT) AS unit_price
    FROM r LEFT JOIN city_codes ON city_code = split_part(regexp_extract(file_path, '[^/]*$'), '_', 1)
    WHERE rn = 1 AND regexp_full_match(unit_price_ntd_m2, '[0-9]+') AND TRY_CAST(unit_price_ntd_m2 AS BIGINT) > 0
),
homes AS (
    SELECT *, TRY_CAST(building_area_m2 AS DECIMAL(30,8)) AS area FROM priced
    WHERE main_use = '住家用' AND regexp_full_match(building_area_m2, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(building_area_m2 AS DECIMAL(30,8)) > 0
),
pairs AS (
    SELECT s.serial_no, c.serial_no AS other, c.unit_price AS price,
        row_number() OVER (PARTITION BY s.serial_no ORDER BY abs(s.area - c.area), c.serial_no) AS place
    FROM homes s JOIN homes c ON s.city IS NOT DISTINCT FROM c.city AND s.district IS NOT DISTINCT FROM c.district
        AND s.building_type IS NOT DISTINCT FROM c.building_type
    WHERE s.year = 110 AND c.year = 109
),
near AS (
    SELECT serial_no, list(other ORDER BY place) AS comparables, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS estimate
    FROM pairs WHERE place <= 5 GROUP BY serial_no
)
SELECT h.serial_no, coalesce(comparables, []) AS comparables, estimate
FROM homes h LEFT JOIN near n ON n.serial_no = h.serial_no WHERE year = 110
