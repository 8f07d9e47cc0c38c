-- Parking spaces and summed parking price per deal found in both tables.
WITH p AS (SELECT DISTINCT * FROM deal_parking),
s AS (
    SELECT serial_no, count(*) AS n_spaces,
        CAST(coalesce(sum(CASE WHEN regexp_full_match(parking_price_ntd, '[0-9]+') THEN CAST(parking_price_ntd AS BIGINT) END), 0) AS BIGINT) AS detail_price_sum
    FROM p GROUP BY serial_no
),
r AS (SELECT serial_no, count(*) AS n_deal_rows FROM deal_rows GROUP BY serial_no)
SELECT s.serial_no, n_spaces, detail_price_sum, n_deal_rows FROM s JOIN r ON s.serial_no = r.serial_no
