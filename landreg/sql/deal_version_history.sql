-- The best row of each serial number and period, and the serial's next period.
WITH k AS (
    SELECT *, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS period,
        CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 1) AS INTEGER) * 4
          + CAST(split_part(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'S', 2) AS INTEGER) AS q,
        CASE WHEN regexp_full_match(total_price_ntd, '[0-9]+') THEN CAST(total_price_ntd AS BIGINT) END AS price
    FROM deal_rows
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY serial_no, q ORDER BY q DESC NULLS LAST, price DESC NULLS LAST, note DESC NULLS LAST,
            file_path DESC NULLS LAST, serial_no DESC NULLS LAST, district DESC NULLS LAST, deal_target DESC NULLS LAST, address DESC NULLS LAST, land_area_m2 DESC NULLS LAST, zoning DESC NULLS LAST, roc_date DESC NULLS LAST, deal_units DESC NULLS LAST, transfer_floor DESC NULLS LAST, total_floors DESC NULLS LAST, building_type DESC NULLS LAST, main_use DESC NULLS LAST, main_material DESC NULLS LAST, completed_roc DESC NULLS LAST, building_area_m2 DESC NULLS LAST, rooms DESC NULLS LAST, halls DESC NULLS LAST, baths DESC NULLS LAST, partitioned DESC NULLS LAST, managed DESC NULLS LAST, total_price_ntd DESC NULLS LAST, unit_price_ntd_m2 DESC NULLS LAST, parking_type DESC NULLS LAST, parking_area_m2 DESC NULLS LAST, parking_price_ntd DESC NULLS LAST, note DESC NULLS LAST, main_area_m2 DESC NULLS LAST, aux_area_m2 DESC NULLS LAST, balcony_area_m2 DESC NULLS LAST, elevator DESC NULLS LAST, project_name DESC NULLS LAST, unit_no DESC NULLS LAST, cancellation DESC NULLS LAST) AS rn
    FROM k
)
SELECT serial_no, period AS valid_from, lead(period) OVER (PARTITION BY serial_no ORDER BY q) AS valid_to,
    roc_date, total_price_ntd, unit_price_ntd_m2, note
FROM r WHERE rn = 1
