-- Homes sold again at most 730 days after the sale before, with the gain.
WITH k AS (
    SELECT *, CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 1) AS INTEGER) AS year,
        year * 4 + CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 2) AS INTEGER) AS q,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS BIGINT) END AS price
    FROM resale_rows
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY serial_no ORDER BY q DESC NULLS LAST, price DESC NULLS LAST, note DESC NULLS LAST,
            file_path DESC NULLS LAST, serial_no DESC NULLS LAST, district DESC NULLS LAST, deal_target DESC NULLS LAST, address DESC NULLS LAST, zoning DESC NULLS LAST, roc_date DESC NULLS LAST, transfer_floor DESC NULLS LAST, total_floors DESC NULLS LAST, building_type DESC NULLS LAST, main_use DESC NULLS LAST, main_material DESC NULLS LAST, completed_roc DESC NULLS LAST, building_area_m2 DESC NULLS LAST, rooms DESC NULLS LAST, total_price_ntd DESC NULLS LAST, unit_price_ntd_m2 DESC NULLS LAST, parking_price_ntd DESC NULLS LAST, note DESC NULLS LAST) AS rn
    FROM k
),
sold AS (
    SELECT serial_no, city_name AS city, address, CAST(total_price_ntd AS DOUBLE) AS paid,
        TRY_CAST((CAST(substring(roc_date, 1, length(roc_date) - 4) AS INTEGER) + 1911) || '-' || substring(roc_date, length(roc_date) - 3, 2)
            || '-' || substring(roc_date, length(roc_date) - 1, 2) AS DATE) AS date
    FROM r LEFT JOIN city_codes ON city_code = split_part(regexp_extract(file_path, '[^/]*$'), '_', 1)
    WHERE rn = 1 AND regexp_full_match(main_use, '\s*住家用\s*') AND price > 0 AND address NOT LIKE '%~%' AND regexp_full_match(roc_date, '[0-9]{6,7}')
),
following AS (
    SELECT *, lag(serial_no) OVER home AS bought_serial_no, date - lag(date) OVER home AS days, paid / lag(paid) OVER home - 1 AS gain
    FROM sold WHERE date IS NOT NULL WINDOW home AS (PARTITION BY city, address ORDER BY date, serial_no)
)
SELECT serial_no, bought_serial_no, city, address, CAST(days AS INTEGER) AS days, gain FROM following WHERE days <= 730
