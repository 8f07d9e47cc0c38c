-- Per noted reason, the median ratio of unit prices to the median of deals without a note in the same market.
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
deals AS (
    SELECT city, district, year, unit_price,
        list_distinct(list_filter([trim(part, ' ') FOR part IN string_split(coalesce(note, ''), '；')], lambda part: part <> '')) AS reasons
    FROM priced
),
ordinary AS (
    SELECT city, district, year, quantile_cont(unit_price, 0.5) AS usual FROM deals WHERE len(reasons) = 0 GROUP BY ALL
),
noted AS (
    SELECT unnest(reasons) AS reason, unit_price / usual AS ratio
    FROM deals d JOIN ordinary o ON d.city IS NOT DISTINCT FROM o.city AND d.district IS NOT DISTINCT FROM o.district AND d.year IS NOT DISTINCT FROM o.year
)
SELECT reason, count(*) AS n_deals, quantile_cont(ratio, 0.5) AS median_ratio FROM noted GROUP BY reason
